"""The filter audit against plain Python that applies every order of the filters to every document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from quarry.llm.filter_audit import FILTERS, apply_filters, audit_orders, failing_ids, filter_audit, removals
from quarry.llm.stored import stored

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def brute_force(docs, labels):
    """``docs``: id, language, text. ``labels``: id, quality, toxic."""
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    fails = []
    for i, _, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A"} if len(words) < 100 else set()
        failed |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
        failed |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
        failed |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        copy = i is None and any((t or "") == text and j is not None for j, _, t in docs)
        copy |= i is not None and any(j is not None and j < i and (t or "") == text for j, _, t in docs)
        fails.append(failed | ({"E"} if copy else set()))
    rows = {}
    for part in {lang or "" for _, lang, _ in docs}:
        own = [(i, f) for (i, lang, _), f in zip(docs, fails) if (lang or "") == part]
        shapley = Counter()
        for order in permutations(FILTERS):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone), name]
        for key, row in rows.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    return rows


def found(frame):
    assert frame.columns == ["part", "filter_order", "step", *COLUMNS]
    return {tuple(r)[:3]: list(r)[3:] for r in frame.collect()}


def test_same_counts_as_applying_every_order(spark):
    draw = random.Random(9)
    docs = [(i, draw.choice(["aa", "bb", "", None]), " ".join(
        draw.choice(["x", "#", "WORDS", "é"]) if draw.random() < draw.choice((0, 0.4)) else f"w{draw.randrange(900)}" for _ in range(draw.choice((0, 20, 99, 100, 101, 140)))))
        for i in range(300)]
    docs += [(i + 300, draw.choice(["aa", "cc"]), draw.choice(docs)[2]) for i in range(80)]
    docs += [(900, "aa", None), (901, "bb", ""), (902, None, "  \n"), (903, "aa", "word " * 50000), docs[5], docs[5], (None, "aa", docs[7][2]), (None, "dd", "only here")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 400, 2)] + [(5, 1, 0), (5, 1, 1), (None, 1, 1), (7777, 1, 1)]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, lang string, text string, part string").repartition(5)
    tested = apply_filters(frame)
    assert found(audit_orders(tested, failing_ids(tested, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))) == brute_force(docs, labels)
    none = apply_filters(frame.limit(0))
    assert audit_orders(none, failing_ids(none, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).collect() == []


def test_tables_of_documents_are_not_broadcast(spark, monkeypatch, capsys):
    plans = []

    def kept(rows, label, partition_by=None):
        rows.explain()
        plans.append(capsys.readouterr().out)
        return stored(rows, label, partition_by)

    monkeypatch.setattr("quarry.llm.filter_audit.stored", kept)
    documents = spark.createDataFrame([(1, "aa", "few words"), (2, "aa", "few words")], "doc_id long, lang string, text string")
    failing = failing_ids(apply_filters(documents), spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int"))
    kept(removals(failing), "removals")
    assert all("Broadcast" not in plan for plan in plans) and [plan.count("SortMergeJoin") for plan in plans[:2]] == [0, 2]


def test_all_documents(spark, small_dir):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select(*columns).collect()]
    assert found(filter_audit(spark, small_dir)) == brute_force(read("documents", "doc_id", "lang", "text"), read("labels", "doc_id", "quality", "toxic"))
