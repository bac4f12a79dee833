"""Structured Streaming load of JSON order batch files.

Each micro-batch validates and normalizes its files (as :mod:`quarry.plans.order_docs` does) and writes headers,
items, rejected files and the list of deliveries to tables partitioned by batch id, so a replayed micro-batch
overwrites its own output. A file delivered again later replaces its earlier rows when the tables are read: only
rows of each file's latest delivery are current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.order_docs import HEADER_COLUMNS, ITEM_COLUMNS, headers, items, validate_batches, violations
from quarry.sinks.runs import write_run
from quarry.streaming.sources import ORDER_BATCHES_SCHEMA, landing_stream


def start_order_batch_load(spark: SparkSession, landing: str, root: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # Parse once and keep the result for the four writes of this micro-batch.
        parsed = validate_batches(batch).persist()
        keep = ("received_at",)
        try:
            write_run(batch.select("batch_file", "received_at").distinct(), f"{root}/deliveries", batch_id)
            write_run(violations(parsed, keep), f"{root}/rejected_files", batch_id)
            write_run(headers(parsed, keep), f"{root}/orders", batch_id)
            write_run(items(parsed, keep), f"{root}/order_items", batch_id)
        finally:
            parsed.unpersist()

    writer = (
        landing_stream(spark, landing, ORDER_BATCHES_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rows(spark: SparkSession, root: str, table: str, columns: tuple[str, ...]) -> DataFrame:
    """Rows of ``table`` that belong to each file's latest delivery."""
    latest = (
        spark.read.parquet(f"{root}/deliveries")
        .groupBy("batch_file")
        .agg(F.max("received_at").alias("received_at"))
    )
    rows = spark.read.parquet(f"{root}/{table}")
    return rows.join(latest, ["batch_file", "received_at"], "left_semi").select(*columns).dropDuplicates()


def current_headers(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(spark, root, "orders", HEADER_COLUMNS)


def current_items(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(spark, root, "order_items", ITEM_COLUMNS)
