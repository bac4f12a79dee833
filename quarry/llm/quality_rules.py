"""Rules that tell junk from text, and lines that a host repeats from document to document.

Lines are compared by their words in lower case. A line that more distinct documents of its host hold than the limit
allows is boilerplate; a document that keeps too few words without such lines is rejected. Copies of one text count as
one document of a host.

Null and empty texts have no words and are rejected. Documents without a source share one host. Repeated rows get equal
results, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import record_batch, stored
from quarry.llm.textbytes import WHITESPACE, byte_values, mix, run_hashes, run_starts, slices, text_buffers, windows
from quarry.sources.tables import read_table

REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
LINE_DOCUMENTS = 10  # a host's boilerplate is in more distinct documents than this, however many the host has
KEPT_SHARE = 0.5  # of a document's words must lie outside boilerplate
_EXACT, _FOLDED, _LINES = byte_values(fold_case=False), byte_values(), byte_values(b"\n", fold_case=False)
_INSIDE = np.ones(256, np.int64)
_INSIDE[list(WHITESPACE)] = 0
_INSIDE[0x80:0xC0] = 0  # further bytes of a character
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>")).astype(np.int64)


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _repeated(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does its text have it twice or more, and is this the first time?"""
    _, first, place, times = np.unique(mix(keys + mix(texts.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True)
    return times[place] > 1, first[place] == np.arange(len(keys))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_buffers(batch.column("text"))
        starts = run_starts(_EXACT[data] != 0, offsets)
        bounds = np.searchsorted(starts, offsets)
        n_words = np.diff(bounds)
        _, at, window_bounds = windows(run_hashes(_EXACT[data], starts), bounds, REPEAT_WORDS)
        grams, _, _ = windows(run_hashes(_EXACT[data], starts), bounds, REPEAT_WORDS)
        twice, _ = _repeated(grams, np.repeat(np.arange(len(n_words)), np.diff(window_bounds)))
        covered = np.zeros(len(starts) + 1, np.int64)
        np.add.at(covered, at[twice], 1)
        np.add.at(covered, at[twice] + REPEAT_WORDS, -1)
        line_starts = run_starts(_LINES[data] != 0, offsets)
        words_before = np.searchsorted(starts, np.append(line_starts, len(data)))
        in_line = np.diff(words_before)
        full = np.flatnonzero(in_line)
        text_of = np.searchsorted(offsets, line_starts[full], "right") - 1
        _, first = _repeated(run_hashes(_LINES[data], line_starts)[full], text_of)
        folded = run_hashes(_FOLDED[data], starts)
        place = np.arange(len(folded)) - np.repeat(words_before[:-1][full], in_line[full])
        normal = np.add.reduceat(mix(folded + place.astype(np.uint64)), words_before[:-1][full]).view(np.int64) if len(full) else np.zeros(0, np.int64)
        line_bounds = np.searchsorted(text_of, np.arange(len(n_words) + 1))
        lines = pa.StructArray.from_arrays([pa.array(normal), pa.array(in_line[full])], names=["line", "words"])
        yield record_batch(("doc_id", "host", "text_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"), (
            *(batch.column(c) for c in ("doc_id", "host", "text_id")), n_words, _per_text(_INSIDE[data], offsets), _per_text(_SYMBOL[data], offsets),
            np.bincount(text_of[~first], minlength=len(n_words)), _per_text(np.cumsum(covered[:-1]) > 0, bounds),
            pa.ListArray.from_arrays(pa.array(line_bounds, pa.int32()), lines)))


def judge_documents(documents: DataFrame) -> DataFrame:
    """The measures of each row of ``documents(doc_id, text, source)``, ``base_failed`` and ``kept``.

    ``boilerplate_words`` are the words in lines above the limit.
    """
    rows = documents.select("doc_id", F.xxhash64("source").alias("host"), F.xxhash64("text").alias("text_id"), "text")
    measured = stored(rows.mapInArrow(_measure, (
        "doc_id long, host long, text_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "lines array<struct<line: long, words: long>>")), "measured-documents")
    texts = measured.select("host", "text_id", "lines").dropDuplicates(["host", "text_id"])
    often = (texts.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: x["line"]))).alias("line"))
             .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > LINE_DOCUMENTS).select("host", "line"))
    lost = (texts.select("host", "text_id", F.inline("lines")).join(often, ["host", "line"])
            .groupBy("host", "text_id").agg(F.sum("words").alias("lost")))
    left = F.col("n_words") - F.col("boilerplate_words")
    return (measured.drop("lines").join(lost, ["host", "text_id"], "left")
            .withColumn("boilerplate_words", F.coalesce("lost", F.lit(0)))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (left >= MIN_WORDS) & (left >= KEPT_SHARE * F.col("n_words")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate_words"))


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents the quality rules keep, and why."""
    return judge_documents(read_table(spark, source_dir, "documents"))
