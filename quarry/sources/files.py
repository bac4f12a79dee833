"""File sources: numbered text lines and whole-file documents.

``read_numbered_lines`` numbers every line of every file from 1, blank lines included, without funnelling a file
through one task. Each split of a file is read by one task in order, so a line's position inside its split comes
from ``monotonically_increasing_id`` (minus the split's first id, since several small splits can share a task).
One row per split, holding its line count, then gives each split's offset within its file. The split layout and
row ids are deterministic for a given file listing, so both branches see the same numbering.

Only CR and LF end a line. Text must be UTF-8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_numbered_lines(spark: SparkSession, path: str, path_glob: str | None = None) -> DataFrame:
    """``(file_path, line_number, value, modified_at)`` for every line of the text files under ``path``."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        "value",
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
    )
    splits = lines.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("lines")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path", "block_start", "first_row_id", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("offset")
    )
    numbered = lines.join(offsets, ["file_path", "block_start"])
    return numbered.select(
        "file_path",
        (F.col("offset") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_number"),
        "value",
        "modified_at",
    )


def read_whole_files(spark: SparkSession, path: str, path_glob: str | None = None) -> DataFrame:
    """``(file_path, modified_at, content)``: one row per file, its whole UTF-8 text (files are not split)."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("content"),
    )


def read_order_batch_files(spark: SparkSession, path: str) -> DataFrame:
    """JSON order batch files as ``(batch_file, received_at, content)``, ready for the order-document jobs."""
    files = read_whole_files(spark, path, "*.json")
    return files.select(
        F.col("file_path").alias("batch_file"), F.col("modified_at").alias("received_at"), "content"
    )


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Log files as numbered lines ``(log_file, line_number, value, arrived_at)``; arrival is the file's mtime."""
    return read_numbered_lines(spark, path).select(
        F.col("file_path").alias("log_file"), "line_number", "value", F.col("modified_at").alias("arrived_at")
    )
