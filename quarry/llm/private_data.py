"""Find personal data in texts, and the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form. Hiding them isn't enough when
other words of a document point to the same person, so the corpus tells how much a term reveals about a value: the
pointwise mutual information of term and value, from how many documents hold either and both near each other, as a share
of the value's own information. This is estimated for every value, also one in a single text. A term that many other
documents hold is near some value by chance, so as many texts as chance explains are taken off first. A term that reveals
``GENERALISE_FROM`` of any value or more is to be replaced by a general one, and one that reveals ``REMOVE_FROM`` or more
is to be removed, wherever it occurs.

Null and empty texts hold nothing. Repeated rows get equal results. An empty table gives an empty
result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import record_batch, stored
from quarry.llm.textbytes import byte_values, run_hashes, run_starts, slices, text_buffers
from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "generalise", "remove")
NEAR_WORDS = 8  # a term this close to a value occurs with it
GENERALISE_FROM = 0.6
REMOVE_FROM = 0.9
TERM_BUCKETS = 1 << 26
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Terms end at ASCII signs and in the Unicode ranges of signs: U+0080-00BF, U+2000-2BFF and U+3000-303F.
_WORD = re.compile("[^\x00-/:-@\\[-`{-\xbf\u2000-\u2bff\u3000-\u303f]+")
_TERMS = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_values(text: str) -> list[tuple[int, int, int]]:
    """Start, end and kind (a position in ``KINDS``) of the values in ``text``, in the order of their starts."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, domain.end(), 0))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append((*m.span(), 2))
    if "+" in text:
        found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda x: (x[0], x[2]))


def _term_codes(data: np.ndarray) -> np.ndarray:
    """A value for each byte of UTF-8 text, 0 for all bytes of characters that end a term, as ``_WORD`` has them."""
    codes = _TERMS[data]
    after = np.append(data[1:], np.uint8(0))
    two = np.flatnonzero(data == 0xC2)
    three = np.flatnonzero(((data == 0xE2) & (after < 0xB0)) | ((data == 0xE3) & (after == 0x80)))
    for part in (two, two + 1, three, three + 1, three + 2):
        codes[part] = 0
    return codes


def _term_hashes(texts: list[str]) -> np.ndarray:
    """Hashes of single terms."""
    data, offsets = text_buffers(pa.array(texts, pa.string()))
    return run_hashes(_term_codes(data), offsets[:-1])


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The values and the number of terms of each document, and which terms are near which value."""
    for batch in slices(batches):
        data, offsets = text_buffers(batch.column("text"))
        n_terms = np.diff(np.searchsorted(run_starts(_term_codes(data) != 0, offsets), offsets))
        spans, near, words = [], [], []
        for text in batch.column("text").to_pylist():
            found = find_values(text) if text else []
            spans.append([{"start": a, "end": b, "kind": k} for a, b, k in found])
            pairs = set()
            for a, b, kind in found:
                value = (f"{kind}:{text[a:b].lower()}" if kind == 0 else f"{kind}:{_digits(text[a:b]) if kind > 1 else text[a:b]}")
                left = _WORD.findall(text, max(0, a - 40 * NEAR_WORDS), a)[-NEAR_WORDS:]
                right = _WORD.findall(text, b, b + 40 * NEAR_WORDS)[:NEAR_WORDS]
                pairs |= {(value, w) for w in (*left, *right)}
            near.append(len(pairs))
            words += sorted(pairs)
        hashes = _term_hashes([w for _, w in words]).view(np.int64)
        pairs = pa.StructArray.from_arrays([pa.array([v for v, _ in words], pa.string()), pa.array(hashes)], names=["value", "term"])
        yield record_batch(("doc_id", "doc_key", "n_terms", "found", "near"), (
            batch.column("doc_id"), batch.column("doc_key"), n_terms, pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int64())]))),
            pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(near)]), pa.int32()), pairs)))


def _revealed(documents: int, near_share: float) -> Column:
    """The share of a value's information that a term gives, null if chance explains that they are near each other.

    ``near_share``: of all terms, those near a value. So many of the other documents with the term have it near one by
    chance; this number and its standard deviation are taken off the distinct texts that hold both.
    """
    chance = near_share * F.greatest(F.col("with_term") - F.col("both"), F.lit(0))
    both = F.col("both") * (1 - (chance + F.sqrt(chance)) / F.col("texts"))
    return F.log2(both * documents / (F.col("with_value") * F.col("with_term"))) / F.greatest(F.log2(F.lit(documents) / F.col("with_value")), F.lit(1e-9))


def _bucket_set(terms: DataFrame) -> np.ndarray:
    """Which of ``TERM_BUCKETS`` buckets hold a term, as bits: of fixed size, however many terms there are."""
    wanted = np.zeros(TERM_BUCKETS, bool)
    wanted[terms.select(F.pmod("term", F.lit(TERM_BUCKETS)).cast("int").alias("bucket")).distinct().toArrow()["bucket"].to_numpy()] = True
    return np.packbits(wanted, bitorder="little")


def _terms_in(wanted: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and text of each term in one of the ``wanted`` buckets."""
    codes = _term_codes(data)
    starts = run_starts(codes != 0, offsets)
    hashes = run_hashes(codes, starts).view(np.int64)
    bucket = hashes % TERM_BUCKETS
    hit = np.flatnonzero(wanted[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1)
    return hashes[hit], starts[hit], np.searchsorted(offsets, starts[hit], "right") - 1


def _count_documents(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """``term`` and ``with_term``, the number of documents that hold it, for all ``terms`` and some others."""
    shared = documents.sparkSession.sparkContext.broadcast(_bucket_set(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, _, text = _terms_in(shared.value, *text_buffers(batch.column("text")))
            order = np.lexsort((text, hashes))
            hashes, text = hashes[order], text[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
            found, times = np.unique(hashes[new], return_counts=True)
            yield record_batch(("term", "n"), (found, times))

    return documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("with_term"))


def _find_terms(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the ``terms``, and some others, are in each distinct text, in characters."""
    shared = documents.sparkSession.sparkContext.broadcast(_bucket_set(terms))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_buffers(batch.column("text"))
            hashes, starts, text = _terms_in(shared.value, data, offsets)
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            stops = np.append(np.flatnonzero(_term_codes(data) == 0), len(data))
            ends = np.minimum(stops[np.searchsorted(stops, starts)], offsets[text + 1])
            yield record_batch(("doc_key", "term", "start", "end"), (
                batch.column("doc_key").take(pa.array(text)), hashes, characters[starts] - characters[offsets[text]], characters[ends] - characters[offsets[text]]))

    return documents.select("doc_key", "text").mapInArrow(find, "doc_key long, term long, start long, end long").distinct()


def find_private_spans(documents: DataFrame) -> DataFrame:
    """For each row of ``documents(doc_id, text)``: ``doc_id``, ``doc_key``, and ``found`` and ``terms``.

    Both are arrays of ``start``, ``end`` (in characters) and ``kind`` (a position in ``KINDS``). ``terms`` has what the
    values' neighbours reveal, and is null for most. ``doc_key`` is ``xxhash64(text)``.
    """
    keyed = documents.select("doc_id", F.xxhash64("text").alias("doc_key"), "text")
    span = "array<struct<start: long, end: long, kind: long>>"
    found = stored(keyed.mapInArrow(_values, f"doc_id long, doc_key long, n_terms long, found {span}, near array<struct<value: string, term: long>>"), "private-values")
    size = found.agg(F.count("*").alias("documents"), F.sum(F.size("near")).alias("near"), F.sum("n_terms").alias("terms")).first()
    near = found.where(F.size("near") > 0).select("doc_key", F.inline("near"))
    by_text = near.groupBy("value", "term", "doc_key").agg(F.count("*").alias("n"))
    pairs = by_text.groupBy("value", "term").agg(F.sum("n").alias("both"), F.count("*").alias("texts"))
    values = (found.select(F.explode(F.array_distinct(F.transform("near", lambda x: x["value"]))).alias("value"))
              .groupBy("value").agg(F.count("*").alias("with_value")))
    hints = stored(pairs.join(values, "value").select("term", "both", "texts", "with_value"), "term-hints")
    share = F.max(_revealed(size["documents"], (size["near"] or 0) / (size["terms"] or 1)))
    told = stored(hints.join(_count_documents(documents, hints), "term").groupBy("term").agg(share.alias("share")).where(F.col("share") >= GENERALISE_FROM)
                  .select("term", F.when(F.col("share") >= REMOVE_FROM, 5).otherwise(4).cast("long").alias("kind")), "revealing-terms")
    terms = _find_terms(keyed, told).join(told, "term").groupBy("doc_key").agg(F.collect_list(F.struct("start", "end", "kind")).alias("terms"))
    apart = F.filter("terms", lambda t: ~F.exists("found", lambda v: (v["start"] < t["end"]) & (t["start"] < v["end"])))
    return found.drop("near", "n_terms").join(terms, "doc_key", "left").select("doc_id", "doc_key", "found", apart.alias("terms"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return F.concat_ws(",", F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"].cast("int")), s["start"], s["end"])))


def sanitised(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with values and revealing terms replaced by ``[KIND]`` or, for kind ``remove``, left out."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                end = len(texts[i] or "") + 1
                for span in sorted(spans or [], key=lambda s: -s["start"]):
                    mark = "" if span["kind"] == 5 else "[TERM]" if span["kind"] == 4 else f"[{KINDS[span['kind']].upper()}]"
                    texts[i] = texts[i][: span["start"]] + mark + texts[i][min(span["end"], end) if span["end"] <= end else end :]
                    end = span["start"]
            yield record_batch(("doc_id", "text"), (batch.column("doc_id"), pa.array(texts, pa.string())))

    spans = find_private_spans(documents).select("doc_key", F.concat("found", F.coalesce("terms", F.array())).alias("spans")).dropDuplicates(["doc_key"])
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("doc_key")).join(spans, "doc_key", "left")
    return rows.select("doc_id", "text", "spans").mapInArrow(rewrite, "doc_id long, text string")


def private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = find_private_spans(read_table(spark, source_dir, "documents"))
    kinds = F.col("found.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("found")), 256).alias("base_sha256"),
                        _listed(F.concat("found", F.coalesce("terms", F.array()))).alias("spans"))
