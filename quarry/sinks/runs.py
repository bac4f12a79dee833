"""Run-partitioned tables: each run (or stream micro-batch) owns one partition that a replay overwrites.

Overwriting the run's own folder makes an append idempotent: rerunning run ``r`` replaces partition ``run_id=r``
instead of adding its rows a second time, also when the rerun has no rows. Readers that need "everything before run ``r``" filter on
the partition column, which prunes the other partitions at planning time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.sinks.tables import table_exists

RUN_COLUMN = "run_id"


def write_run(df: DataFrame, location: str, run_id: int) -> None:
    """Replace this run's partition of the table at ``location`` with ``df``."""
    df.write.mode("overwrite").parquet(f"{location}/{RUN_COLUMN}={run_id}")


def read_runs(spark: SparkSession, location: str, before: int | None = None) -> DataFrame | None:
    """All rows of the table, or only those of runs before ``before``; None when the table does not exist yet."""
    if not table_exists(spark, location):
        return None
    df = spark.read.parquet(location)
    if before is not None:
        df = df.where(F.col(RUN_COLUMN) < before)
    return df


def read_run(spark: SparkSession, location: str, run_id: int, schema: StructType) -> DataFrame:
    """The rows one run wrote, with the schema they were written with (empty when the run wrote none)."""
    full = StructType(list(schema.fields) + [StructField(RUN_COLUMN, LongType())])
    return spark.read.schema(full).parquet(location).where(F.col(RUN_COLUMN) == run_id).drop(RUN_COLUMN)
