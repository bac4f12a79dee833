"""Data-quality checks expressed as violation DataFrames.

Every check returns rows describing what is wrong rather than raising inside a lazy plan, where an unused check
column could be pruned away. A job raises once, after one explicit action, through :func:`raise_if_rows`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """Raised when a job's checks find violations; the message lists every failure."""


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Required column names absent from ``df`` (case-sensitive), sorted. Reads only the schema."""
    present = set(df.columns)
    return sorted(set(required) - present)


def require_columns(df: DataFrame, required: Iterable[str], dataset_name: str | None = None) -> None:
    """Fail, naming the sorted missing columns (and the dataset when given), if any required column is absent."""
    missing = missing_columns(df, required)
    if missing:
        where = f"{dataset_name} is missing" if dataset_name else "Missing"
        raise DataQualityError(f"{where} required columns: {', '.join(missing)}")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames with identical column names, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_counts(df: DataFrame, model_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``(model_name, column_name, failing_rows)`` counting nulls, from a single pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    stacked = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("failing_rows")) for i, c in
               enumerate(columns)]
    return counts.select(F.inline(F.array(*stacked))).select(
        F.lit(model_name).alias("model_name"), "column_name", "failing_rows"
    )


def unique_counts(df: DataFrame, model_name: str, column: str) -> DataFrame:
    """``(model_name, column_name, repeated_values, excess_rows)`` for one declared-unique column; nulls ignored.

    ``repeated_values`` counts distinct values occurring more than once; ``excess_rows`` is non-null rows minus
    distinct non-null values. Partial aggregation collapses hot values before the shuffle.
    """
    per_value = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("copies"))
    summary = per_value.agg(
        F.count_if(F.col("copies") > 1).alias("repeated_values"),
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count(F.lit(1))).alias("excess_rows"),
    )
    return summary.select(
        F.lit(model_name).alias("model_name"),
        F.lit(column).alias("column_name"),
        F.col("repeated_values").cast("bigint").alias("repeated_values"),
        F.col("excess_rows").cast("bigint").alias("excess_rows"),
    )


def accepted_value_violations(df: DataFrame, model_name: str, column: str, accepted: Sequence) -> DataFrame:
    """``(model_name, column_name, value, failing_rows)`` per distinct non-null value outside ``accepted``.

    The comparison is exact (case and padding count) and the value is reported as text.
    """
    value = F.col(column)
    return (
        df.where(value.isNotNull() & ~value.isin(list(accepted)))
        .groupBy(value.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("failing_rows"))
        .select(F.lit(model_name).alias("model_name"), F.lit(column).alias("column_name"), "value",
                "failing_rows")
    )


def relationship_violations(
    child: DataFrame, child_column: str, parent: DataFrame, parent_column: str, model_name: str
) -> DataFrame:
    """``(model_name, column_name, value, failing_rows)`` per non-null child key with no parent row.

    Child keys are pre-aggregated before the anti-join, so a hot key travels once per task, not once per row.
    """
    keys = (
        child.where(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("value"))
        .agg(F.count(F.lit(1)).alias("failing_rows"))
    )
    parents = parent.select(F.col(parent_column).alias("value")).where(F.col("value").isNotNull())
    return keys.join(parents, "value", "left_anti").select(
        F.lit(model_name).alias("model_name"), F.lit(child_column).alias("column_name"), "value", "failing_rows"
    )


def raise_if_rows(violations: DataFrame, message: str, sample: int = 20) -> None:
    """Fail with ``message`` and up to ``sample`` example rows when ``violations`` is not empty.

    Only a bounded sample reaches the driver.
    """
    rows = violations.limit(sample).collect()
    if rows:
        examples = "; ".join(", ".join(f"{k}={v}" for k, v in r.asDict().items()) for r in rows)
        raise DataQualityError(f"{message}: {examples}")
