"""Pack the token ids of documents into windows of equal size with minimum bin slack.

A document fills as many whole windows as it can. What remains of it is shorter than a window, so the remainders of a
corpus of any size are described by how many there are of each length. From these counts a subset-sum over bits picks
the lengths that fill a window closest to its capacity; they are read back from the bits of each step, and the same
choice is used for as many windows as the counts allow. Documents are then numbered within their length, and a
document's number decides its window, so nothing but the counts is gathered.

``text`` may be null or empty: such a document is its end token alone. Repeated rows are packed each. An empty table
gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stored import record_batch, stored
from quarry.llm.textbytes import slices
from quarry.llm.tokens import WordTokenizer
from quarry.sources.tables import read_table

WINDOW = 4096
ENCODED_AT_ONCE = 1 << 19  # bytes of text; encoding takes many times as much memory
END_TOKEN = 2
TOKENIZER_FILE = "word_bpe_49k.json"
_tokenizers: dict[str, WordTokenizer] = {}  # a Python worker runs many tasks


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum is as close to ``capacity`` as it gets, the largest included.

    ``counts``: how many there are of each length. Bit ``s`` of a step says that the lengths so far can add up to ``s``.
    """
    largest = max(counts)
    room = capacity - largest
    whole, steps = (1 << (room + 1)) - 1, [(0, 1)]
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, reach, group = min(counts[length] - (length == largest), room // length), steps[-1][1], 1
        while left > 0:
            take = min(group, left)
            reach |= reach << (take * length) & whole
            left, group = left - take, 2 * group
        steps.append((length, reach))
        if reach >> room & 1:
            break
    total, chosen = steps[-1][1].bit_length() - 1, {largest: 1}
    for (length, _), (_, before) in zip(steps[:0:-1], steps[-2::-1]):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan_windows(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows of length, first number, first window, pieces of that length in a window, and offset of the first one."""
    left, used, rows, window = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        chosen = fullest(left, capacity)
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            rows.append((length, used[length], window, n, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        window += times
    return np.array(rows, np.int64).reshape(-1, 5)[np.lexsort(([r[1] for r in rows], [r[0] for r in rows]))]


def _pieces(path: str, window: int, end_token: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _tokenizers:
            _tokenizers[path] = WordTokenizer(path)
        task, seen = TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
        end = np.array([end_token], np.uint32)
        for batch in slices(batches, max_bytes=ENCODED_AT_ONCE):
            ids, bounds = _tokenizers[path].encode(batch.column("text"))
            rows, found = [], []
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                own = np.concatenate([ids[a:b], end]).astype("<u4")
                for start in range(0, len(own), window):
                    piece = own[start : start + window]
                    rows.append(i)
                    found.append((start, len(piece), zlib.crc32(piece), len(own), seen[len(piece)]))
                    seen[len(piece)] += 1
            yield record_batch(("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place", "task"), (
                batch.column("doc_id").take(pa.array(rows, pa.int64())), *np.array(found, np.int64).reshape(-1, 5).T, np.full(len(rows), task)))

    return cut


def pack_documents(documents: DataFrame, tokenizer_path: str, window: int = WINDOW, end_token: int = END_TOKEN) -> DataFrame:
    """Where each piece of each row of ``documents(doc_id, text)`` lies.

    ``start``: the document's ids before the piece; ``doc_tokens``: all of its ids, the end token included;
    ``ids_crc32``: checksum of the piece's ids as little-endian 32-bit integers; ``offset``: in its sequence.
    """
    pieces = stored(documents.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer_path, window, end_token),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, place long, task long"), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    numbered = pieces.join(by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), ["length", "task"])
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one per length
    plan = documents.sparkSession.sparkContext.broadcast(plan_windows(counts, window))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, start, each, offset = plan.value.T
        for batch in batches:
            own, number = batch.column("length").to_numpy(), batch.column("place").to_numpy()
            row = np.searchsorted(length * (1 << 48) + first, own * (1 << 48) + number, "right") - 1
            windows, nth = np.divmod(number - first[row], each[row])
            names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
            yield record_batch((*names, "sequence_id", "offset"), (*map(batch.column, names), start[row] + windows, offset[row] + nth * own))

    return numbered.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("place")).alias("place")).mapInArrow(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences. The tokenizer file lies in the folder ``TOKENIZER_DIR`` names."""
    return pack_documents(read_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
