"""Language identification: code lengths form distributions, and unseen texts of made-up languages are told apart."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from quarry.llm.language import ORDER, SYMBOLS, LanguageModel, _table, code_lengths, fit_language_model, predict_languages

# Invented languages: words drawn from these syllables.
SYLLABLES = {"aa": "ka to mi ne su".split(), "bb": "str ung ech loh".split(), "cc": "éo çu là où".split()}


def text(language, draw, words=30):
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randrange(1, 4))) for _ in range(words))


def test_code_lengths_of_each_context_are_a_distribution():
    draw = np.random.default_rng(2)
    runs = np.unique(draw.integers(0, SYMBOLS ** (ORDER + 1), 5000))
    bits = code_lengths(runs, draw.integers(1, 9, len(runs)))
    assert np.allclose(np.exp2(-bits.reshape(-1, SYMBOLS).astype(float)).sum(1), 1, atol=1e-3)


def test_building_the_table_of_a_model_takes_little_memory_besides_it():
    runs = np.unique(np.random.default_rng(3).integers(0, SYMBOLS ** (ORDER + 1), 50000))
    model = LanguageModel("two", ("aa", "bb"), np.zeros(256, np.uint8), (runs, runs[::2]), (runs % 9 + 1, runs[::2] % 5 + 1), np.ones(2))
    tracemalloc.start()
    try:
        table = _table(model)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.array_equal(table[:, 1], np.rint(code_lengths(runs[::2], runs[::2] % 5 + 1) * 256))
    assert peak - table.nbytes < 60e6


def test_unseen_texts_get_their_language(spark):
    draw = random.Random(4)
    labelled = [(text(x, draw), x) for x in SYLLABLES for _ in range(40)] + [(None, "aa"), ("no label", None)]
    model = fit_language_model(spark.createDataFrame(labelled, "text string, lang string"))
    unseen = [(i, x, text(x, draw)) for i, x in enumerate(list(SYLLABLES) * 20)] + [(90, "bb", text("bb", draw, 60000))]
    odd = [(100, "und", None), (101, "und", ""), (102, "und", " 12 !?\n"), (103, "und", "±≠ 🙂")]
    docs = spark.createDataFrame(unseen + odd + odd, "doc_id long, lang string, text string")
    found = predict_languages(docs, model).collect()
    assert len(found) == len(unseen) + 2 * len(odd)
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in found)
    assert all(r["score"] == 0 for r in found if r["lang"] == "und")
    assert predict_languages(docs.limit(0), model).collect() == []
    with pytest.raises(ValueError, match="already has"):
        predict_languages(docs.withColumnRenamed("lang", "score"), model)


def test_without_labelled_text_no_language_is_known(spark):
    rows = spark.createDataFrame([(None, "aa"), ("some words", None)], "text string, lang string")
    found = predict_languages(rows, fit_language_model(rows)).collect()
    assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0.0)] * 2
    assert predict_languages(rows.limit(0), fit_language_model(rows.limit(0))).collect() == []
