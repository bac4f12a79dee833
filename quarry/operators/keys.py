"""Dense ordered surrogate keys without funnelling a table through one task.

The rows are range-sorted across many partitions and checkpointed once (range bounds come from sampling, so the sorted
layout must not be recomputed differently later). Each row then gets its position inside its partition, and the
partition sizes, one small row per partition, give the offsets. The result equals ``row_number()`` over the same
ordering, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in its lower 33 bits


def assign_dense_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    key_name: str,
    key_type: str = "int",
) -> DataFrame:
    """Prepend ``key_name`` = 1..N in ascending order of ``order_by`` (rows should be distinct on it)."""
    ensure_checkpoint_dir(df.sparkSession)
    columns = df.columns
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    tagged = ordered.select(*columns, F.monotonically_increasing_id().alias("_pos"))
    tagged = tagged.select(
        *columns,
        F.shiftright("_pos", _ROW_BITS).alias("_part"),
        F.col("_pos").bitwiseAND((1 << _ROW_BITS) - 1).alias("_idx"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the checkpointed data: small by construction, so a broadcast is safe.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = tagged.join(F.broadcast(offsets), "_part")
    return keyed.select((F.col("_offset") + F.col("_idx") + 1).cast(key_type).alias(key_name), *columns)
