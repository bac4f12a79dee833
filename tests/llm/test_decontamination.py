"""Planted copies of test items, exact and edited, are found, and nothing else is."""

from __future__ import annotations

import random

import numpy as np

from quarry.llm.decontamination import GAP, MATCH, MISMATCH, align, leaked_items, without_leaks


def test_align_equals_the_full_table():
    draw = random.Random(1)
    for _ in range(200):
        a, b = ([draw.randrange(5) for _ in range(draw.randrange(1, 12))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (MATCH if x == y else MISMATCH), table[i - 1, j] + GAP, table[i, j - 1] + GAP)
        assert align(np.array(a), np.array(b))[0] == table.max() / (MATCH * len(a))


def test_finds_planted_items(spark):
    draw = random.Random(2)

    def text(n):
        return [f"w{draw.randrange(3000)}" for _ in range(n)]

    phrase = text(6)
    items = {i: text(15) + phrase + text(15) for i in range(10)} | {90: ["two", "words"]}
    rows, planted = [], set()
    for i in range(200):
        words = text(draw.randrange(0, 300)) + phrase + text(5)
        if i % 8 == 0:
            item = list(items[i // 8 % 10])
            for _ in range(i % 5):
                item[draw.randrange(len(item))] = "changed"
            words[5:5] = item
            planted.add((i, i // 8 % 10))
        rows.append((i, " ".join(w.upper() + "," if k % 7 == 0 else w for k, w in enumerate(words)), i))
    rows += [(500, "so, Two  words!", 0), (501, None, 0), (502, "", 0), (None, " ".join(items[3]), 0)]
    planted |= {(500, 90), (None, 3)}
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame([(i, " ".join(w), "x") for i, w in items.items()] + [(91, None, "x"), (92, "", "x"), (3, " ".join(items[3]), "x")], "item_id long, text string, doc_id string")
    assert {(r.doc_id, r.item_id) for r in leaked_items(documents.repartition(4), benchmark).collect()} == planted
    assert {r.doc_id for r in without_leaks(documents, benchmark).collect()} == {r[0] for r in rows} - {i for i, _ in planted}
    assert leaked_items(documents, benchmark.limit(0)).collect() == [] == leaked_items(documents.limit(0), benchmark).collect()


def test_finds_an_edited_item_that_many_documents_hold(spark):
    draw = random.Random(3)
    item = [f"q{k}" for k in range(40)]
    edited = [f"new{k}" if k % 6 == 5 else w for k, w in enumerate(item)]
    rows = [(i, " ".join([f"w{draw.randrange(3000)}" for _ in range(50)] + (edited if i < 30 else item[:5]))) for i in range(200)]
    found = leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(30))
