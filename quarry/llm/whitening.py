"""Whitening of embeddings: coordinates along the main directions of a corpus, each with variance 1.

Entries are counted in sixty-fourths, as whole numbers, so that the mean and distances from it are exact. Every distinct
vector counts once. Each task reduces its centred vectors block by block to a triangular matrix with a QR
factorisation; the triangular matrices are stacked and reduced in the same way until one is left. It has the singular
values and right singular vectors of the whole centred table, so no covariance matrix, which would square the rounding
errors, is ever formed (see :mod:`quarry.llm.singular`).

Left out are rows whose vector is null, has a null or non-finite entry or one beyond 2**50, or differs in length from most
others. Rows may repeat. Directions in which all vectors agree have no variance and aren't returned, so a table with one
distinct vector, or none, gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.singular import leading_directions
from quarry.llm.stored import packed, record_batch, stored, unpacked
from quarry.sources.tables import read_table

UNITS, OFFSET = 64, 1_000_000
LARGEST_ENTRY = 2.0**50
COMPONENTS = 16
BLOCK_BYTES = 16 << 20
FACTOR_BYTES = 64 << 20  # of triangular matrices that are stacked at once


def whole_vectors(embeddings: DataFrame, width: int) -> DataFrame:
    """``vec_id`` and ``x``, the entries as packed 64-bit whole numbers, for each usable row of
    ``embeddings(vec_id, embedding)`` with ``width`` entries."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            batch = batch.filter(pa.array(vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == width))
            entries = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
            usable = (np.abs(entries) <= LARGEST_ENTRY).all(1)  # false for NaN, which nulls have become
            x = np.floor(UNITS * entries[usable]).astype(np.int64) + OFFSET
            yield record_batch(("vec_id", "x"), (batch.column("vec_id").filter(pa.array(usable)), packed(x.ravel(), np.arange(len(x) + 1) * width)))

    return embeddings.select("vec_id", "embedding").mapInArrow(convert, "vec_id long, x binary")


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    rows = max(1, BLOCK_BYTES // (8 * width))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            piece = batch.slice(start, rows)
            yield piece, unpacked(piece.column("x"), np.int64)[0].reshape(-1, width)


def _summed(rows: DataFrame, values: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """The sum of ``values(vectors)``, an array for each block of vectors, over all rows; Spark adds up the blocks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(values(x) for _, x in _blocks(batches, width))
        if np.ndim(total):
            yield record_batch(("place", "total"), (np.arange(len(total)), total))

    sums = rows.select("x").mapInArrow(add, f"place long, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return sums.orderBy("place").toPandas()["total"].to_numpy()


def triangular_factor(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of the rows ``x - sums / n`` of ``fit``."""
    width = len(sums)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for _, x in _blocks(batches, width):
            factor = np.linalg.qr(np.concatenate([factor, (n * x - sums) / n]), "r")
        if len(factor):
            yield record_batch(("x",), (packed(factor.ravel(), np.array([0, factor.size])),))

    def reduce_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for batch in batches:
            for row in batch.column("x"):
                factor = np.linalg.qr(np.concatenate([factor, np.frombuffer(row.as_py()).reshape(-1, width)]), "r")
        if len(factor):
            yield record_batch(("x",), (packed(factor.ravel(), np.array([0, factor.size])),))

    together = max(2, FACTOR_BYTES // (8 * width * width))
    factors = stored(fit.select("x").mapInArrow(reduce_rows, "x binary"), "triangular-factors")
    while (left := factors.count()) > together:
        factors = stored(factors.repartition(-(-left // together)).mapInArrow(reduce_factors, "x binary"), "triangular-factors")
    stacked = np.concatenate([np.frombuffer(r["x"]).reshape(-1, width) for r in factors.collect()])
    return np.linalg.qr(np.concatenate([stacked, np.zeros((width, width))]), "r")


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``whitened``, the coordinate of each usable row of ``embeddings(vec_id, embedding)`` along each ``component``.

    ``n``: distinct vectors; ``deviation``: the squared distance of ``n`` times the vector from the sum of all distinct
    ones, null if it takes more than 63 bits; ``explained``: the component's share of the variance; ``identity_error``: how
    far the covariance of the distinct vectors' coordinates is from the identity matrix, at most. Components are numbered
    from 1 by falling variance.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    nothing = embeddings.sparkSession.createDataFrame([], schema)
    lengths = embeddings.where("size(embedding) > 0").groupBy(F.size("embedding").alias("width")).count()
    usual = lengths.orderBy(F.desc("count"), "width").first()
    if usual is None:
        return nothing
    width = usual["width"]
    vectors = whole_vectors(embeddings, width)
    fit = stored(vectors.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    if n < 2:
        return nothing
    sums = _summed(fit, lambda x: x.sum(0), width, "long")
    squares, directions = leading_directions(triangular_factor(fit, n, sums), components)
    scaled = directions / np.sqrt(squares[: directions.shape[1]] / n)
    explained = squares[: directions.shape[1]] / squares.sum()

    def with_products(x: np.ndarray) -> np.ndarray:
        found = np.column_stack([(n * x - sums) / n @ scaled, np.ones(len(x))])
        return (found.T @ found).ravel()

    moments = _summed(fit, with_products, width, "double").reshape(len(explained) + 1, -1) / n
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    error = float(np.abs(covariance - np.eye(len(explained))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch, x in _blocks(batches, width):
            centred = n * x - sums
            fits = (centred.astype(float) ** 2).sum(1) < 2.0**63
            rows = np.repeat(np.arange(len(x)), k)
            yield record_batch(("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"), (
                batch.column("vec_id").take(pa.array(rows)), np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(rows), n),
                pa.array((centred**2).sum(1)[rows], mask=~fits[rows]), (centred / n @ scaled).ravel(), np.tile(explained, len(x)), np.full(len(rows), error)))

    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings along their 16 main directions."""
    return whiten(read_table(spark, source_dir, "embeddings"))
