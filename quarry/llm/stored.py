"""Intermediate tables and Arrow row groups that several corpus jobs share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, fresh_location


def stored(rows: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` once under the shared checkpoint folder and read them back.

    With ``partition_by``, each value of that column has a table of its own in a folder below. This cuts the lineage: a lost executor costs only the tasks it was running, and later steps don't repeat the work.
    """
    spark = rows.sparkSession
    place = fresh_location(checkpoint_root(spark), label)
    rows.write.parquet(place, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(place)


KEY_BUCKETS = 1 << 18


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str = "doc_key") -> tuple[DataFrame, DataFrame]:
    """The ``rows`` that may have one of the ``keys``, and those that have none, without a shuffle of either.

    Only the numbers of the buckets that the keys fall into are broadcast: ``KEY_BUCKETS`` small integers at most. What
    comes next must look up the exact keys of the first part.
    """
    bucket = F.pmod(F.col(key), F.lit(KEY_BUCKETS)).cast("int")
    hit = F.broadcast(stored(keys.select(bucket.alias("key_bucket")).distinct(), "key-buckets"))
    return rows.join(hit, bucket == hit["key_bucket"], "left_semi"), rows.join(hit, bucket == hit["key_bucket"], "left_anti")


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Join the rows that follow each other with the same ``key``, an integer column, into one table per key."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if waiting and keys[start] != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, stop - start))
            last = keys[start]
    if waiting:
        yield pa.Table.from_batches(waiting)


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.Array | pa.ChunkedArray, dtype: type | str) -> tuple[np.ndarray, np.ndarray]:
    """The opposite of :func:`packed`: all values in a row, and the bounds between the rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    size = np.dtype(dtype).itemsize
    if data is None:
        return np.zeros(0, dtype), bounds // size
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    return (raw if size in (1, 5) or raw.ctypes.data % size == 0 else raw.copy()).view(dtype), (bounds - bounds[0]) // size


def record_batch(names: Sequence[str], columns: Sequence[pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=list(names))
