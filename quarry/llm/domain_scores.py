"""Score documents by how much more a target domain's language model likes them than a general one.

Both models are bigram models with the same smoothing over the same vocabulary: a word's hash gives its entry, and a
pair's hash that of the pair. The background model counts all documents, the target model those of the target domain.
A document's score is its cross-entropy under the target model less that under the background model, per word: the
lower, the closer to the target.

The counts of every document are summed per task before they are shuffled. The models have a fixed size, so they can be
broadcast. Null and empty texts have no words and no score. Repeated rows get equal scores, and an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import packed, record_batch, runs, unpacked
from quarry.llm.textbytes import byte_values, mix, slices, text_buffers, word_hashes
from quarry.sources.tables import read_table

WORD_BITS = 18
PAIR_BITS = 21
SMOOTHING = 50.0  # counts that the shorter context adds to each longer one
_RANGE = 1 << 16  # entries whose counts are summed by one task
_WORDS = byte_values()


def _entries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its entry and that of the pair it ends, and the bounds between texts. Entry 0 starts a text."""
    hashes, bounds = word_hashes(*text_buffers(texts), _WORDS)
    words = 1 + (hashes % np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)
    before = np.concatenate([np.zeros(1, np.uint64), hashes[:-1]])[: len(hashes)]
    before[bounds[:-1][bounds[:-1] < bounds[1:]]] = 0
    return words, (mix(before * np.uint64(31) + hashes) >> np.uint64(64 - PAIR_BITS)).astype(np.int64), bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of a whole task, of all documents and of the target's: rows of ranges of entries, without zeros."""
    counts = np.zeros((2, (1 << WORD_BITS) + (1 << PAIR_BITS)), np.uint32)
    for batch in slices(batches):
        words, pairs, bounds = _entries(batch.column("text"))
        sizes = np.diff(bounds)
        target = batch.column("target").to_numpy(zero_copy_only=False)
        for k, use in enumerate((np.ones(len(sizes), bool), target)):
            inside = np.repeat(use, sizes)
            counts[k, : 1 << WORD_BITS] += np.bincount(words[inside], minlength=1 << WORD_BITS).astype(np.uint32)
            np.add.at(counts[k], (1 << WORD_BITS) + pairs[inside], 1)
            counts[k, 0] += (use & (sizes > 0)).sum()
    used = np.flatnonzero(counts[0])
    parts = np.unique(used // _RANGE)
    bounds = np.append(np.searchsorted(used // _RANGE, parts), len(used))
    yield record_batch(("part", "entries", "everything", "target"), (
        parts, packed((used % _RANGE).astype(np.uint16), bounds), packed(counts[0, used], bounds), packed(counts[1, used], bounds)))


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in runs(batches, "part"):
        entries = unpacked(group["entries"], np.uint16)[0]
        sums = [np.bincount(entries, unpacked(group[c], np.uint32)[0], _RANGE).tobytes() for c in ("everything", "target")]
        yield record_batch(("part", "everything", "target"), (group["part"].combine_chunks()[:1], [sums[0]], [sums[1]]))


def fit_domain_models(documents: DataFrame) -> np.ndarray:
    """Counts of all words and pairs of ``documents(text, target boolean)``: row 0 of all texts, row 1 of the target's."""
    parts = ((1 << WORD_BITS) + (1 << PAIR_BITS)) // _RANGE
    summed = (documents.select("text", F.coalesce("target", F.lit(False)).alias("target"))
              .mapInArrow(_count, "part long, entries binary, everything binary, target binary")
              .repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_sum, "part long, everything binary, target binary"))
    counts = np.zeros((2, parts, _RANGE), np.float32)
    for row in summed.toLocalIterator():  # as many rows as the models have ranges
        counts[:, row["part"]] = [np.frombuffer(row[c], float) for c in ("everything", "target")]
    return counts.reshape(2, -1)


def score_domain(documents: DataFrame, counts: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, bits per word under each model, and their difference ``score``."""
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = shared.value[:, 1 : 1 << WORD_BITS].sum(1, dtype=float)
        for batch in slices(batches):
            words, pairs, bounds = _entries(batch.column("text"))
            before = np.concatenate([[0], words[:-1]])[: len(words)]
            before[bounds[:-1][bounds[:-1] < bounds[1:]]] = 0
            sizes = np.diff(bounds)
            bits = []
            for own, n in zip(shared.value, total):
                alone = (own[words] + 1) / (n + (1 << WORD_BITS))
                both = np.minimum(own[(1 << WORD_BITS) + pairs], own[before])  # a pair is no more frequent than its first word
                sums = np.concatenate([[0], np.cumsum(-np.log2((both + SMOOTHING * alone) / (own[before] + SMOOTHING)))])
                bits.append(np.diff(sums[bounds]) / np.maximum(sizes, 1))
            empty = sizes == 0
            yield record_batch(("doc_id", "n_words", "background_bits", "target_bits", "score"), (
                batch.column("doc_id"), sizes, *(pa.array(x, mask=empty) for x in (bits[0], bits[1], bits[1] - bits[0]))))

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, background_bits double, target_bits double, score double")


def closeness_to_good_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with those labelled as good for the target domain."""
    documents = read_table(spark, source_dir, "documents")
    good = read_table(spark, source_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("target")).distinct()
    # Labels grow with the corpus, so they are never broadcast.
    return score_domain(documents, fit_domain_models(documents.select("doc_id", "text").join(good.hint("merge"), "doc_id", "left")))
