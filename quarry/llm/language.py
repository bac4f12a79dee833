"""Language identification by prediction by partial matching.

Each language gets a variable-order tree of byte contexts. A byte that its longest known context has not seen is coded
with an escape to the next shorter context, with the bytes that were already ruled out excluded. The counts are frozen
after training, so the exact code length of a text is a sum of table entries, and the language with the shortest code
wins. Training uses a bounded sample per language; every text is scored whole.

A text without any letter, empty or null, gets the language ``und`` and the score 0. So does every text if there is no
labelled text to learn from. Ties go to the language that sorts first. Rows are independent: repeated rows get equal results, and an empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.textbytes import schema_with, slices, text_buffers
from quarry.sources.tables import read_table

ORDER = 3  # bytes of context at most
SYMBOLS = 48  # bytes told apart: the most frequent ones of the sample; the others share one symbol
BITS_PER_UNIT = 1 / 256  # code lengths are stored as small integers
UNDETERMINED = "und"

# Case is folded, and everything in ASCII that is not a letter counts as a space.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """Frozen counts of the byte runs of each language; a few megabytes, as the training sample is bounded."""

    key: str
    languages: tuple[str, ...]
    symbols: np.ndarray  # symbol of each byte
    runs: tuple[np.ndarray, ...]  # per language: codes of the runs of ORDER + 1 symbols
    counts: tuple[np.ndarray, ...]
    prior_bits: np.ndarray


def _run_codes(symbols: np.ndarray, offsets: np.ndarray, base: int) -> np.ndarray:
    """Code of the run that ends at each byte. A text starts after spaces, which are symbol 0."""
    codes = symbols.astype(np.uint32)
    total = codes.copy()
    for k in range(1, ORDER + 1):
        total[k:] += codes[:-k] * np.uint32(base**k)
    for k in range(ORDER):
        at = offsets[:-1] + k
        at = at[at < offsets[1:]]
        total[at] %= np.uint32(base ** (k + 1))
    return total


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        languages = batch.column("lang").to_pylist()
        data, offsets = text_buffers(batch.column("text"))
        codes = np.zeros(len(data), np.uint32)
        folded = _FOLD[data].astype(np.uint32)
        for k in range(ORDER + 1):  # the run as ORDER + 1 bytes, the last one lowest
            before = np.full(len(data), 32, np.uint32)
            before[k:] = folded[: len(data) - k]
            for head in range(k):
                at = offsets[:-1] + head
                before[at[at < offsets[1:]]] = 32
            codes |= before << np.uint32(8 * k)
        for language in set(languages):
            parts = [codes[offsets[i] : offsets[i + 1]] for i, x in enumerate(languages) if x == language]
            runs, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(runs), pa.string()), "run": runs.astype(np.int64), "n": counts})


def fit_language_model(labelled: DataFrame, max_documents_per_language: int = 1500) -> LanguageModel:
    """Count the byte runs of about ``max_documents_per_language`` rows of each ``lang`` of ``labelled(text, lang)``.

    The sample takes the rows with the lowest text hashes, so it is the same on every run. Rows without text or
    language are left out. Without any row, the model knows no language.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel(uuid.uuid4().hex, (), np.zeros(256, np.uint8), (), (), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_documents_per_language / n))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    found = (sample.mapInArrow(_count_runs, "lang string, run long, n long")
             .groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(sizes))
    runs, counts = found["run"].to_numpy(np.int64), found["n"].to_numpy(np.int64)
    seen = np.bincount(runs & 255, counts, 256)
    seen[32] = np.inf  # a space is always symbol 0
    symbols = np.full(256, SYMBOLS - 1, np.uint8)
    symbols[np.argsort(-seen, kind="stable")[: SYMBOLS - 1]] = np.arange(SYMBOLS - 1)
    coded = sum(symbols[(runs >> (8 * k)) & 255].astype(np.int64) * SYMBOLS**k for k in range(ORDER + 1))
    per_language = []
    for language in languages:
        own = found["lang"].to_numpy() == language
        code, place = np.unique(coded[own], return_inverse=True)
        per_language.append((code, np.bincount(place, counts[own])))
    weight = np.array([sizes[x] for x in languages], float)
    return LanguageModel(uuid.uuid4().hex, languages, symbols[_FOLD], tuple(r for r, _ in per_language),
                         tuple(c for _, c in per_language), -np.log2(weight / weight.sum()))


def _with_escapes(own: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Probabilities of the next symbol per context: from its counts ``own``, or by an escape to the shorter one's ``below``."""
    total, kinds = own.sum(1, keepdims=True), (own > 0).sum(1, keepdims=True)
    left = np.where(own > 0, 0, below).sum(1, keepdims=True)
    escaped = below * (kinds / np.maximum(total + kinds, 1)) / np.maximum(left, 1e-9)
    return np.where(total == 0, below, np.where(own > 0, own / np.maximum(total + kinds, 1), escaped))


def code_length_parts(runs: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """:func:`code_lengths` in SYMBOLS equal parts, one per first symbol of a run, so that few are in memory at once."""
    full = np.zeros(SYMBOLS ** (ORDER + 1), np.float32)
    full[runs] = counts
    shorter = np.full((1, SYMBOLS), 1 / SYMBOLS, np.float32)
    for order in range(ORDER):
        own = full.reshape(-1, SYMBOLS**order, SYMBOLS).sum(0)  # what followed each context of this order
        shorter = _with_escapes(own, np.tile(shorter, (len(own) // len(shorter), 1)))
    for own in full.reshape(SYMBOLS, -1, SYMBOLS):
        yield -np.log2(np.maximum(_with_escapes(own, shorter), 1e-12)).ravel()


def code_lengths(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits of the last symbol of every run of ORDER + 1 symbols, by escapes through ever shorter contexts."""
    return np.concatenate(list(code_length_parts(runs, counts)))


_compiled: dict[str, np.ndarray] = {}  # the last model's table; a Python worker runs many tasks


def _table(model: LanguageModel) -> np.ndarray:
    if model.key not in _compiled:
        _compiled.clear()
        table = np.empty((SYMBOLS ** (ORDER + 1), len(model.languages)), np.int16)
        for k, (runs, counts) in enumerate(zip(model.runs, model.counts)):
            for part, bits in zip(np.split(table, SYMBOLS), code_length_parts(runs, counts)):
                part[:, k] = np.rint(bits / BITS_PER_UNIT)
        _compiled[model.key] = table
    return _compiled[model.key]


def _has_letter(data: np.ndarray, offsets: np.ndarray, texts: pa.Array) -> np.ndarray:
    folded = np.append(_FOLD[data], 0)
    latin = np.concatenate([[0], np.cumsum((folded >= 97) & (folded <= 122))])
    found = latin[offsets[1:]] > latin[offsets[:-1]]
    for i in np.flatnonzero(~found & (offsets[1:] > offsets[:-1])):
        found[i] = any(map(str.isalpha, texts[int(i)].as_py()))
    return found


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``documents`` with ``lang_pred`` and ``score``, the share of the probability of all languages."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = documents.columns
    if {"lang_pred", "score"} & set(names):
        raise ValueError("documents already has a column lang_pred or score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        table = _table(model)
        choices = np.array([*model.languages, UNDETERMINED], object)
        for batch in slices(batches):
            texts = batch.column("text")
            data, offsets = text_buffers(texts)
            codes = _run_codes(model.symbols[data], offsets, SYMBOLS)
            bits = np.empty((len(texts), len(model.languages)))
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                bits[i] = table[codes[a:b]].sum(0, dtype=np.int64)
            if model.languages:
                bits = bits * BITS_PER_UNIT + model.prior_bits
                best = bits.argmin(1)
                sure = 1 / np.exp2(np.minimum(0, bits.min(1, keepdims=True) - bits)).sum(1)
                known = _has_letter(data, offsets, texts)
            else:
                best, sure, known = (np.zeros(len(texts), kind) for kind in (int, float, bool))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(choices[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, sure, 0.0))],
                names=[*names, "lang_pred", "score"])

    return documents.mapInArrow(score, schema_with(documents, "lang_pred string, score double"))


def held_out() -> Column:
    """True for the fifth of the documents, by a checksum of the id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    documents = read_table(spark, source_dir, "documents")
    model = fit_language_model(documents.where(~F.coalesce(held_out(), F.lit(False))))
    return (predict_languages(documents.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score"))
