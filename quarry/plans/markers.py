"""Credential-marker scan over log lines and order batch files.

Each text is tested against a short fixed list of case-sensitive markers with plain substring search, inside the
JVM. One row is reported per distinct (source, location, marker), so repeated lines or re-delivered files count
once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.quality import union_all
from quarry.sources.tables import read_table

# Credential markers searched for, as case-sensitive plain substrings.
CREDENTIAL_MARKERS = (
    "AccountKey=",
    "SharedAccessSignature=",
    "encryptedCredential",
    "subscriptionId",
    "tenantId",
    "clientSecret",
)


def markers_found(text: Column, markers: Sequence[str] = CREDENTIAL_MARKERS) -> Column:
    """Array of the markers that occur in ``text`` (empty for null text)."""
    hits = F.array(*[F.when(text.contains(m), F.lit(m)) for m in markers])
    return F.filter(hits, lambda m: m.isNotNull())


def scan_texts(texts: DataFrame, source: str, markers: Sequence[str] = CREDENTIAL_MARKERS) -> DataFrame:
    """``(source, location, marker)`` for a frame of ``(location, text)`` rows, one row per distinct finding."""
    return (
        texts.select(F.lit(source).alias("source"), "location",
                     F.explode(markers_found(F.col("text"), markers)).alias("marker"))
        .distinct()
    )


def scan_logs_and_batches(log_lines: DataFrame, batches: DataFrame,
                          markers: Sequence[str] = CREDENTIAL_MARKERS) -> DataFrame:
    logs = log_lines.select(
        F.concat(F.col("log_file"), F.lit(":"), F.col("line_number").cast("string")).alias("location"),
        F.col("value").alias("text"),
    )
    files = batches.select(F.col("batch_file").alias("location"), F.col("content").alias("text"))
    return union_all([scan_texts(logs, "app_log_lines", markers), scan_texts(files, "order_batches", markers)])


def secret_marker_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credential markers found in log lines and order batch files."""
    return scan_logs_and_batches(read_table(spark, source_dir, "app_log_lines"),
                                 read_table(spark, source_dir, "order_batches"))


SECRET_MARKER_SCAN_SQL = "\nUNION\n".join(
    f"SELECT DISTINCT 'app_log_lines' AS source, log_file || ':' || CAST(line_number AS VARCHAR) AS location, "
    f"'{m}' AS marker FROM app_log_lines WHERE contains(value, '{m}')\nUNION\n"
    f"SELECT DISTINCT 'order_batches', batch_file, '{m}' FROM order_batches WHERE contains(content, '{m}')"
    for m in CREDENTIAL_MARKERS
)
