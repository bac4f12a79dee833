"""Packing: ids equal the tokenizer's own, every id has one place, and windows are nearly full."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quarry.llm.packing import fullest, pack_documents, plan_windows
from quarry.llm.tokens import WordTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None, "", " \n\t", "Don't 'tis rock'n'roll it's'", "a,b(c)1234.5e-7 --x--", "É été́ ça va? ¿qué? (¿no?)", "naïve space wide",
    "≠ 1́ é", "<|endoftext|> and <|startoftext|>x", "x" * 5000, "İstanbul ΑΣ, ΑΣ ß", "日本語 text 😀!😀", "a\x1cb \x1f!\x00!", "''s 's't 're",
]


def texts(seed=5, n=60):
    draw = random.Random(seed)
    return [" ".join("".join(draw.choice("aetnios'.,!1é -") for _ in range(draw.randrange(1, 12))) for _ in range(draw.randrange(0, 900))) for _ in range(n)]


def test_ids_equal_the_tokenizer():
    whole, by_word = Tokenizer.from_file(PATH), WordTokenizer(PATH)
    for _ in range(2):  # the second time from memory
        rows = ODD + texts()
        ids, bounds = by_word.encode(pa.array(rows, pa.string()))
        for text, a, b in zip(rows, bounds[:-1], bounds[1:]):
            assert ids[a:b].tolist() == whole.encode(text or "", add_special_tokens=False).ids, text


def test_fullest_is_the_best_sum():
    draw = random.Random(1)
    for _ in range(200):
        lengths = [draw.randrange(1, 40) for _ in range(draw.randrange(1, 9))]
        chosen = fullest({x: lengths.count(x) for x in lengths}, 50)
        rest = list(lengths)
        rest.remove(max(lengths))
        best = max(max(lengths) + sum(c) for k in range(len(rest) + 1) for c in itertools.combinations(rest, k) if max(lengths) + sum(c) <= 50)
        assert sum(x * n for x, n in chosen.items()) == best
        assert all(lengths.count(x) >= n for x, n in chosen.items())


def test_no_plan_for_nothing():
    assert plan_windows({}, 10).shape == (0, 5)


def test_every_id_has_one_place(spark):
    rows = [(i // 2, t, "clash") for i, t in enumerate(ODD + texts(9, 200))] + [(None, "no id", "clash")]
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, task string").repartition(6), PATH).toPandas()
    whole, expected = Tokenizer.from_file(PATH), []
    for doc_id, text, _ in rows:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected += [(doc_id, s, len(ids[s : s + 4096]), zlib.crc32(ids[s : s + 4096]), len(ids)) for s in range(0, len(ids), 4096)]
    got = [(None if d != d else int(d), *map(int, r)) for d, *r in found[["doc_id", "start", "length", "ids_crc32", "doc_tokens"]].itertuples(index=False)]
    assert sorted(got, key=str) == sorted(expected, key=str)
    used = 0
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 4096
        used += 1
    assert used <= found["length"].sum() // 4096 * 1.02 + 2
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []


def test_remembered_words_take_little_memory():
    words = WordTokenizer(PATH)
    assert words._words.nbytes + words._sizes.nbytes + words._ids.nbytes < 32 << 20
