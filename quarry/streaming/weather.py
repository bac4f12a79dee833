"""Structured Streaming ingestion of weather API responses.

Each micro-batch validates its responses and appends the observations whose request id no earlier micro-batch
stored, into a table partitioned by batch id; a replayed micro-batch overwrites its own partition and compares only
with earlier ones, so no request is stored twice across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.weather import OBSERVATION_COLUMNS, observations, payload_violations
from quarry.sinks.runs import read_runs, write_run
from quarry.streaming.sources import WEATHER_CALLS_SCHEMA, landing_stream


def _new_ids(spark: SparkSession, rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    earlier = read_runs(spark, table, before=batch_id)
    if earlier is None:
        return rows
    return rows.join(earlier.select("request_id"), "request_id", "left_anti")


def start_weather_ingest(spark: SparkSession, landing: str, root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.persist()
        try:
            write_run(_new_ids(session, payload_violations(batch), f"{root}/rejected_requests", batch_id),
                      f"{root}/rejected_requests", batch_id)
            write_run(_new_ids(session, observations(batch), f"{root}/weather_data", batch_id),
                      f"{root}/weather_data", batch_id)
        finally:
            batch.unpersist()

    writer = (
        landing_stream(spark, landing, WEATHER_CALLS_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_observations(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/weather_data").select(*OBSERVATION_COLUMNS)
