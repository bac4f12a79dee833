"""The n-gram join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from quarry.llm import similarity
from quarry.llm.similarity import similarity_groups

SCHEMA = "doc_id long, text string, source string, set_id string"


def brute_force(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), ids[g]) for r, s, g in zip(rows, sets, group)), key=str)


def made_up_rows(seed, n=260):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = [[draw.choice(words) for _ in range(draw.choice((3, 6, 30, 80, 200)))] for _ in range(25)]
    boilerplate = " ".join(draw.choice(words) for _ in range(12))
    rows = []
    for i in range(n):
        text = list(draw.choice(base))
        for _ in range(draw.choice((0, 0, 1, 2, 3, 5))):
            place = draw.randrange(len(text))
            text[place : place + 1] = draw.choice(([], [draw.choice(words)], [draw.choice(words).upper(), "é"]))
            text = text or ["x"]
        rows.append((i if i % 50 else None, " ".join(text) + (f"\n{boilerplate}" if i % 3 else "")))
    return [*rows, (7, None), (8, ""), (8, " \n"), (9, "One two"), (3, "one TWO"), (10, "z"), (10, "z")]


def compare(spark, rows):
    frame = spark.createDataFrame([(*r, "s", None) for r in rows], SCHEMA).repartition(5)
    assert sorted((tuple(r) for r in similarity_groups(frame).collect()), key=str) == brute_force(rows)


def test_same_groups_as_all_pairs(spark):
    compare(spark, made_up_rows(1))


def test_many_fragments_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "FRAGMENT_NGRAMS", 700)
    monkeypatch.setattr(similarity, "BLOCK_SETS", 4)
    monkeypatch.setattr(similarity, "CELLS", 900)
    compare(spark, made_up_rows(2))


def test_fragment_counts_do_not_depend_on_the_slices(monkeypatch):
    draw = np.random.default_rng(5)
    sets = [np.unique(draw.integers(0, 1 << 64, 900, np.uint64)[draw.integers(0, 900, 300)]) for _ in range(4)]
    sets += [np.unique(np.concatenate([s[: 40 * k], sets[k]])) for k, s in enumerate(sets[1:])]
    ids = np.repeat(np.arange(len(sets)) + 500, [len(s) for s in sets])
    sizes, ngrams = np.repeat([len(s) for s in sets], [len(s) for s in sets]), np.concatenate(sets)
    found = []
    for size in (1 << 19, 70):
        monkeypatch.setattr(similarity, "SLICE_NGRAMS", size)
        for fragment in (0, 1):  # the second one holds common n-grams
            batch = similarity._grouped(np.full(len(ids), fragment), ids, sizes, ngrams)
            rows = [row for out in similarity._count_documents(1)(iter([batch, batch])) for row in out.to_pylist()]
            held = {row["fragment"]: 0 for row in rows}
            for row in rows:
                held[row["fragment"]] += len(row["ngrams"]) // 5
            assert size > 100 or len(rows) > 1
            found.append((fragment, held, sorted(b for r in rows for b in np.frombuffer(r["ngrams"], "V5").tolist())))
    assert found[:2] == found[2:]
    times = np.unique(ngrams, return_counts=True)[1]
    assert len(found[0][2]) == times[times > 1].sum() and len(found[1][2]) == len(ngrams)


def test_common_ngrams_link_sets_of_all_fragments(spark, monkeypatch):
    monkeypatch.setattr(similarity, "FRAGMENT_NGRAMS", 700)
    monkeypatch.setattr(similarity, "COMMON_DOCUMENTS", 5)
    compare(spark, made_up_rows(3))


def test_empty_table(spark):
    assert similarity_groups(spark.createDataFrame([], SCHEMA)).collect() == []
