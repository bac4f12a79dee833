"""Structured Streaming jobs over application log files that land over time.

``start_log_load`` runs the incremental load (:mod:`quarry.plans.log_load`) once per micro-batch inside
``foreachBatch``, using the micro-batch id as the run id. Files are taken in arrival order, a micro-batch may hold
several arrivals, and the per-arrival mark logic handles that, so the appended table does not depend on how
arrivals are grouped. A micro-batch that fails after its append is replayed with the same id and overwrites its own
partition.

``start_running_counts`` and ``start_running_activity`` keep running aggregates in Spark's state store (no
watermark, so late rows still count). Each micro-batch writes the keys it changed to a change table partitioned by
batch id; the current result is the latest change per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.log_load import load_increment
from quarry.plans.logs import parse_lines
from quarry.sinks.runs import RUN_COLUMN, write_run
from quarry.streaming.sources import LOG_LINES_SCHEMA, landing_stream


def start_log_load(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    after_append: Callable[[int], None] | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental log load as a stream over ``landing``; tables go under ``root``."""

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        load_increment(batch.sparkSession, batch, root, batch_id, after_append=after_append)

    writer = (
        landing_stream(spark, landing, LOG_LINES_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _start_changes(events: DataFrame, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def store(changes: DataFrame, batch_id: int) -> None:
        write_run(changes, table, batch_id)

    writer = events.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_running_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running event counts per log level."""
    events = parse_lines(landing_stream(spark, landing, LOG_LINES_SCHEMA, max_files_per_trigger))
    counts = events.groupBy("log_level").agg(F.count(F.lit(1)).alias("event_count"))
    return _start_changes(counts, table, checkpoint, available_now)


def start_running_activity(spark: SparkSession, landing: str, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running per-user event count and first and last times; a late row can still lower ``first_seen``."""
    events = parse_lines(landing_stream(spark, landing, LOG_LINES_SCHEMA, max_files_per_trigger))
    activity = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.min("log_time").alias("first_seen"),
            F.max("log_time").alias("last_seen"),
        )
    )
    return _start_changes(activity, table, checkpoint, available_now)


def latest_per_key(spark: SparkSession, table: str, key: str) -> DataFrame:
    """The current aggregate per key: the row from the latest micro-batch that changed it."""
    changes = spark.read.parquet(table)
    values = [c for c in changes.columns if c not in (key, RUN_COLUMN)]
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*values), RUN_COLUMN).alias("v"))
    return latest.select(key, *[F.col(f"v.{c}").alias(c) for c in values])
