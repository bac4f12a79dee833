"""Streaming readers for landing folders that receive the raw tables as files over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_LINES_SCHEMA = "log_file string, line_number bigint, value string, arrived_at timestamp_ntz"
ORDER_BATCHES_SCHEMA = "batch_file string, received_at timestamp_ntz, content string"
WEATHER_CALLS_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, url string, http_status int, body string"
)


def landing_stream(spark: SparkSession, landing: str, schema: str, max_files_per_trigger: int | None = None,
                   format: str = "parquet") -> DataFrame:
    """Files of ``landing`` as a stream, oldest first; each file is taken exactly once (tracked in the checkpoint)."""
    reader = spark.readStream.format(format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)
