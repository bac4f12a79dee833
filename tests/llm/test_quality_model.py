"""Quality classifier: unseen texts are told apart, and odd texts and labels have defined results."""

from __future__ import annotations

import random

import pytest

from quarry.llm.quality_model import fit_quality_model, score_quality

WORDS = "river stone market window letter garden winter method answer paper signal bridge".split()


def text(good, draw, n=60):
    """Made-up text: mixed words, or offers shouted over and over."""
    words = draw.choices(WORDS, k=n)
    return " ".join(words) if good else " ".join(w.upper() + "!!!" for w in words[: n // 6] for _ in range(6))


def test_unseen_texts_are_told_apart(spark):
    draw = random.Random(6)
    quality = {i: i % 2 for i in range(400)}
    rows = [(i, text(good, draw), "clash") for i, good in quality.items()]
    odd = [(900, None, "clash"), (901, "", "clash"), (902, "x", "clash"), (902, "x", "clash"), (None, "no id", "clash"),
           (903, text(1, draw, 60000), "clash")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, quality string")
    labels = [(i, good) for i, good in quality.items() if i < 300] + [(1, 1), (5000, 1), (None, 0), (7, None)]
    model = fit_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    found = score_quality(docs, model).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in found)
    scores = {r["doc_id"]: r["score"] for r in found}
    assert all((scores[i] >= 0.5) == bool(quality[i]) for i in range(300, 400))
    assert scores[900] == scores[901] and scores[903] >= 0.5
    assert score_quality(docs.limit(0), model).collect() == []


def test_without_both_labels_all_texts_score_alike(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    for known, expected in ((labels, 0.75), (labels.limit(0), 0.5)):
        found = score_quality(docs, fit_quality_model(docs, known)).collect()
        assert [r["score"] for r in found] == pytest.approx([expected] * 3)
    assert score_quality(docs.limit(0), fit_quality_model(docs.limit(0), labels)).collect() == []
