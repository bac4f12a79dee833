"""Find copies of test items in training documents, also edited or paraphrased ones.

Runs of ``SEED_WORDS`` words of the test items are looked up in every document. A run that far more documents hold than
is usual for its item is common; the others are rare. Each says where in a document an item may begin. There the item is
aligned with the document's words by Smith-Waterman, and its score is the share of the best possible one. A common run may
be a mere phrase, so it leads to an alignment only if enough of the item's words are near it to reach the lowest score.

Words are compared in lower case and without signs. Null and empty texts hold no item, and null or empty items are in no
document. Equal rows of the test items count once; repeated documents get equal results. An empty table on either side
gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import packed, record_batch, split_by_keys, stored, unpacked
from quarry.llm.textbytes import WHITESPACE, byte_values, slices, text_buffers, windows, word_hashes
from quarry.sources.tables import read_table

SEED_WORDS = 4
COMMON_FACTOR = 8  # a seed is common in more documents than this many times its item's median seed
COMMON_SHARE = 0.001  # and in more than this share of all documents
MATCH, MISMATCH, GAP = 2, -1, -1
MIN_SCORE = 0.5
ITEMS_AT_ONCE = 20_000  # larger benchmarks are searched for in blocks
_WORDS = byte_values(WHITESPACE + string.punctuation.encode())
_BITS = 22


class Items:
    """The words of test items and where each seed occurs in them."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array) -> None:
        words, self.bounds = _short_hashes(texts)
        self.ids, self.words = item_ids, words
        lengths = np.diff(self.bounds)
        parts = []
        for size in range(1, SEED_WORDS + 1):  # an item of fewer words is a seed as a whole
            seeds, at, _ = windows(words.astype(np.uint64), self.bounds, size)
            item = np.searchsorted(self.bounds, at, "right") - 1
            use = (lengths[item] == size) | (size == SEED_WORDS)
            parts.append((seeds[use], item[use], (at - self.bounds[item])[use], np.full(use.sum(), size)))
        self.seeds, self.item, self.at, self.size = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(self.seeds, kind="stable")
        self.seeds, self.item, self.at, self.size = (x[order] for x in (self.seeds, self.item, self.at, self.size))
        self.sizes = np.unique(self.size).tolist()
        self.filter = np.zeros(1 << _BITS, bool)
        self.filter[self.seeds & np.uint64((1 << _BITS) - 1)] = True

    def hits(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Seeds found in texts, and the positions of their first words."""
        found = []
        for size in self.sizes:
            seeds, at, _ = windows(words.astype(np.uint64), bounds, size)
            maybe = np.flatnonzero(self.filter[seeds & np.uint64((1 << _BITS) - 1)])
            place = np.minimum(np.searchsorted(self.seeds, seeds[maybe]), len(self.seeds) - 1)
            maybe = maybe[(self.seeds[place] == seeds[maybe]) & (self.size[place] == size)]
            found.append((seeds[maybe], at[maybe]))
        return tuple(np.concatenate(x) for x in zip(*found))


def _short_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = word_hashes(*text_buffers(texts), _WORDS)
    return (words >> np.uint64(32)).astype(np.uint32), bounds


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """The best local alignment's share of a full match, and the position after its last word."""
    row, steps, best, end = np.zeros(len(words) + 1, np.int64), np.arange(len(words) + 1), 0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(words == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new - GAP * steps) + GAP * steps  # gaps in the item
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best / (MATCH * len(item)), end


def _search(documents: DataFrame, benchmark: DataFrame, rows: int) -> DataFrame:
    items = benchmark.toArrow().combine_chunks()
    items = Items(items["item_id"].combine_chunks(), items["text"].combine_chunks()) if len(items) else None
    schema = "doc_id long, doc_key long, item_id long, score double, end_word long"
    if items is None or not len(items.seeds):
        return documents.sparkSession.createDataFrame([], schema)
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, bounds = _short_hashes(batch.column("text"))
            seeds, at = shared.value.hits(words, bounds)
            owner = np.searchsorted(bounds, at, "right") - 1
            texts = np.unique(owner)
            taken = pa.array(texts)
            yield record_batch(("doc_id", "doc_key", "words", "seeds"), (
                batch.column("doc_id").take(taken), batch.column("doc_key").take(taken),
                pa.array([words[bounds[i] : bounds[i + 1]].tobytes() for i in texts], pa.binary()),
                pa.array([np.unique(seeds[owner == i]).view(np.int64) for i in texts], pa.list_(pa.int64()))))

    found = stored(documents.mapInArrow(find, "doc_id long, doc_key long, words binary, seeds array<long>"), "seeded-documents")
    counts = found.select(F.explode("seeds").alias("seed")).groupBy("seed").agg(F.count("*").alias("n")).toArrow()  # of the items' seeds
    times = dict(zip(counts["seed"].to_numpy().view(np.uint64).tolist(), counts["n"].to_pylist()))
    n = np.array([times.get(s, 0) for s in items.seeds.tolist()])
    usual = np.array([np.median(n[items.item == i]) if (items.item == i).any() else 0 for i in range(len(items.ids))]) if len(n) else n
    rare = documents.sparkSession.sparkContext.broadcast((n <= COMMON_FACTOR * np.maximum(usual[items.item], 1)) | (n <= COMMON_SHARE * rows))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, use = shared.value, rare.value
        for batch in batches:
            words, bounds = unpacked(batch.column("words"), np.uint32)
            seeds, at = items.hits(words, bounds)
            owner = np.searchsorted(bounds, at, "right") - 1
            low, high = np.searchsorted(items.seeds, seeds), np.searchsorted(items.seeds, seeds, "right")
            hit = np.repeat(np.arange(len(seeds)), high - low)
            entry = np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[hit]
            starts = np.unique(np.stack([owner[hit], items.item[entry], at[hit] - items.at[entry], ~use[entry]]), axis=1).T
            best: dict[tuple[int, int], tuple[float, int]] = {}
            last = (-1, -1, 0)
            for text, item, start, common in starts.tolist():
                own = items.words[items.bounds[item] : items.bounds[item + 1]]
                slack = len(own) // 4 + 2
                if (text, item) == last[:2] and start <= last[2]:
                    continue  # within the stretch that was aligned before
                a, b = max(bounds[text], start - slack), min(bounds[text + 1], start + len(own) + 2 * slack)
                if common and np.isin(own, words[a:b]).sum() < MIN_SCORE * len(own):
                    continue
                last = (text, item, start + slack)
                share, end = align(own, words[a:b])
                if share >= MIN_SCORE and share > best.get((text, item), (0, 0))[0]:
                    best[text, item] = share, a + end - bounds[text]
            texts = pa.array([t for t, _ in best], pa.int64())
            yield record_batch(("doc_id", "doc_key", "item_id", "score", "end_word"), (
                batch.column("doc_id").take(texts), batch.column("doc_key").take(texts), items.ids.take(pa.array([i for _, i in best], pa.int64())),
                pa.array([s for s, _ in best.values()], pa.float64()), pa.array([e for _, e in best.values()], pa.int64())))

    return found.select("doc_id", "doc_key", "words").mapInArrow(score, schema)


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document of ``documents(doc_id, text)`` and item of ``benchmark(item_id, text)`` that it holds.

    ``score`` is the share of the item that the document matches, and ``end_word`` the number of the document's words up
    to the end of the match. ``doc_key`` is ``xxhash64(doc_id, text)``.
    """
    keyed = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    rows, blocks = documents.count(), -(-items.count() // ITEMS_AT_ONCE) or 1
    return reduce(DataFrame.unionByName, (
        _search(keyed, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k), rows) for k in range(blocks)))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no item of ``benchmark``."""
    if "doc_key" in documents.columns:
        raise ValueError("documents already has a column doc_key")
    found = stored(leaked_items(documents, benchmark).select("doc_key").distinct(), "leaked-keys")
    touched, clean = split_by_keys(documents.withColumn("doc_key", F.xxhash64("doc_id", "text")), found)
    return touched.join(found, "doc_key", "left_anti").unionByName(clean).select(*documents.columns)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test items that occur in the documents."""
    return leaked_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
