"""Vectorised access to the text of an Arrow batch: words, word windows and their 64-bit hashes.

A batch's texts lie in one buffer of UTF-8 bytes. The functions here work on that buffer as a whole with numpy, so a
task spends a few nanoseconds per byte and creates no Python string per word. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 16, 0xD1342543DE82EF95, np.uint64))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` and the ``len(texts) + 1`` offsets between them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``max_bytes`` at most; a longer text stands alone."""
    for batch in batches:
        _, offsets = text_buffers(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def byte_values(separators: bytes = WHITESPACE, fold_case: bool = True) -> np.ndarray:
    """A random 64-bit value for each byte: 0 for separators, the same for ``A`` and ``a`` if ``fold_case``."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * _FACTOR
    return (x ^ (x >> np.uint64(29))) * _FACTOR


def word_hashes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the ``len(offsets)`` bounds of each text's words among them."""
    codes = values[data]
    starts = run_starts(codes != 0, offsets)
    return run_hashes(codes, starts), np.searchsorted(starts, offsets)


def run_starts(inside: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each run of true bytes begins. Runs end with their text."""
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(inside)]
    first[heads] = inside[heads]
    return np.flatnonzero(first)


def run_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the values from each start to the next one, whatever zeros follow them."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    position = np.arange(starts[0], len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
    position &= len(_POWERS) - 1
    return mix(np.add.reduceat(codes[starts[0] :] * _POWERS[position], starts - starts[0]))


def windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie within one text, their first words' positions, and their bounds."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    total = words[:n].copy()
    for k in range(1, size):
        total = total * _FACTOR + words[k : n + k]
    ends = np.repeat(bounds[1:], np.diff(bounds))[:n]
    starts = np.flatnonzero(np.arange(size, n + size) <= ends)
    return mix(total[starts]), starts, np.searchsorted(starts, bounds)


def schema_with(rows: DataFrame, more: str) -> T.StructType:
    """The schema of ``rows`` followed by the fields of the DDL text ``more``."""
    return T.StructType([*rows.schema.fields, *T.StructType.fromDDL(more).fields])
