"""Values equal those of the plain patterns, and terms that reveal a value are found. All personal data is made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from quarry.llm.private_data import _WORD, _terms_in, find_private_spans, find_values, passes_luhn, private_data, sanitised
from quarry.llm.textbytes import text_buffers

PATTERNS = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(re.sub("[^0-9]", "", t)) <= 19 and passes_luhn(re.sub("[^0-9]", "", t))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(re.sub("[^0-9]", "", t)) <= 15),
)


def test_values_equal_the_patterns():
    draw = random.Random(1)
    texts = ["a@b.c_d@e.f", "x@y", "1.2.3.4.5.6.7.8", "4111 1111-1111 1111", "+1 (555) 010-99 99 ", "a@@b.c", "é@b.co.", "0001.2.3.256"]
    texts += ["".join(draw.choice("ab@@..-_ +0125  ()é") for _ in range(draw.randrange(60))) for _ in range(4000)]
    texts += ["".join(draw.choice("0123456789 -") for _ in range(draw.randrange(40))) for _ in range(1000)]
    for text in texts:
        expected = [(*m.span(), k) for k, (p, good) in enumerate(PATTERNS) for m in re.finditer(p, text) if good(m[0])]
        assert find_values(text) == sorted(expected, key=lambda x: (x[0], x[2])), text
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert find_values("a." * 300_000 + "1" * 300_000) == []


def test_values_are_counted_by_kind(spark, scratch_dir):
    rows = [(1, "4111 1111 1111 1111"), (2, "+1 555 010 9999 or 10.0.0.1 or 10.0.0.2"), (3, "b@mail.example c@mail.example"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in private_data(spark, scratch_dir).collect()}
    assert {i: (r.n_email, r.n_ip, r.n_card, r.n_phone) for i, r in found.items()} == {
        1: (0, 0, 1, 0), 2: (0, 2, 0, 1), 3: (2, 0, 0, 0), 4: (0, 0, 0, 0)}
    listed = {1: "card:0:19", 2: "phone:0:15,ip:19:27,ip:31:39", 3: "email:0:14,email:15:29", 4: ""}
    assert {i: r.base_sha256 for i, r in found.items()} == {i: hashlib.sha256(s.encode()).hexdigest() for i, s in listed.items()}


def test_terms_that_reveal_a_value(spark):
    draw = random.Random(2)

    def words(n):
        return " ".join(draw.choice(("the", "of", "house", "river", "ünd", "blue")) for _ in range(n))

    rows = [(i, words(30), "x") for i in range(300)]
    rows += [(1000 + i, f"{words(9)} Quillfeather, {words(2)} q.f@mail.example of {words(9)}", "x") for i in range(6)]
    rows += [(2000, f"é {words(5)} quillfeather", "x"), (2001, None, "x"), (2002, "", None), (None, "+1 555 010 9999", "x"), (2001, None, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, terms string").repartition(3)
    found = {r.doc_id: r for r in find_private_spans(documents).collect()}
    assert len(found[None].found) == 1 and found[2001].found == [] and not found[5].terms
    for i in (*range(1000, 1006), 2000):
        text = next(t for d, t, _ in rows if d == i)
        assert [text[s.start : s.end].lower() for s in found[i].terms] == ["quillfeather"]
    clean = {r.doc_id: r.text for r in sanitised(documents).collect()}
    assert clean[None] == "[PHONE]" and clean[2001] is None and clean[5] == rows[5][1]
    assert all("uillfeather" not in clean[i] and "[EMAIL]" in clean[i] for i in range(1000, 1006))
    assert find_private_spans(documents.limit(0)).collect() == []


def test_terms_near_a_value_of_one_text(spark):
    draw = random.Random(5)

    def words(n):
        return " ".join(draw.choice(("the", "of", "house", "river", "blue")) for _ in range(n))

    rows = [(i, f"{words(30)} {'lantern' if i % 5 == 0 else 'of'} {words(9)}") for i in range(300)]
    rows += [(1000, f"{words(9)} Thistlewood, {words(2)} t.w@mail.example lantern {words(9)}"), (1001, f"{words(20)} thistlewood")]
    rows += [(1002 + i, f"{words(9 + i)} Marrowby +1 555 010 9999 {words(9)}") for i in range(2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    texts = dict(rows)
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.terms or []] for r in find_private_spans(documents).collect()}
    assert {i: t for i, t in found.items() if t} == {1000: ["Thistlewood"], 1001: ["thistlewood"], 1002: ["Marrowby"], 1003: ["Marrowby"]}


def test_terms_end_at_the_same_signs_everywhere():
    draw = random.Random(7)
    signs = "aZé9_ -\u00a0«»ßⰀ—“”…、。漢字ー€\u2bff\u3040\U0001f600"
    texts = ["".join(draw.choice(signs) for _ in range(draw.randrange(30))) for _ in range(500)]
    data, offsets = text_buffers(pa.array([*texts, None, "", "—"]))
    _, starts, text = _terms_in(np.full(1 << 23, 255, np.uint8), data, offsets)
    found = [(int(t), int(s - offsets[t])) for s, t in zip(starts, text)]
    assert found == [(i, len(t[: m.start()].encode())) for i, t in enumerate(texts) for m in _WORD.finditer(t)]


def test_terms_beside_typographic_signs(spark):
    draw = random.Random(8)
    plain = [(i, " ".join(draw.choice(("the", "of", "house", "river", "blue")) for _ in range(30))) for i in range(300)]
    told = ["a Wrenfield w.f@mail.example b", "of “Wrenfield” the", "the house—Wrenfield, blue", "of «wrenfield…"]
    documents = spark.createDataFrame([*plain, *((1000 + i, t) for i, t in enumerate(told))], "doc_id long, text string").repartition(3)
    for _ in range(3):  # the same rows always give the same terms
        found = {r.doc_id: [told[r.doc_id - 1000][s.start : s.end].lower() for s in r.terms] for r in find_private_spans(documents).collect() if r.terms and r.doc_id >= 1000}
        assert all("wrenfield" in found.get(1000 + i, ()) for i in range(4)), found
