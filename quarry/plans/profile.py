"""Profile of raw tables before they are loaded: missing, blank and distinct values of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strip_outer
from quarry.sources.tables import read_table

RAW_TABLES = ("sales_extract", "shop_customers", "shop_products", "shop_orders", "order_batches", "weather_calls", "app_log_lines", "churn_extract")
SKETCH_BITS = 14  # a sketch has 2**14 registers: a standard error below 1 %


def profile_columns(rows: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``rows``, from a single pass over them.

    Distinct values are estimated with HyperLogLog sketches of their hashes, which each task builds and Spark merges, so no column's
    values are shuffled. Blank values are text that is empty or white space only.
    """
    def counts(name: str, kind: str):
        column = F.col(f"`{name}`")
        return F.struct(
            F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            (F.count_if(strip_outer(column) == "") if kind == "string" else F.lit(0).cast("bigint")).alias("blank_count"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), F.lit(SKETCH_BITS))), F.lit(0)).alias("distinct_count"))

    return rows.agg(F.array(*[counts(name, kind) for name, kind in rows.dtypes]).alias("columns")).select(F.inline("columns"))


def raw_data_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, blank and distinct values in every column of the eight raw tables."""
    return reduce(DataFrame.union, [profile_columns(read_table(spark, source_dir, name), name) for name in RAW_TABLES])
