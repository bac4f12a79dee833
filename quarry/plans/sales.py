"""Store sales exports: strict loading, cleaning with reason-coded quarantine, and file-level failure reports.

Each ``source_file`` is one store-day export and a strict load treats it as one run: a file holding a malformed
date is refused whole. Files are refused with an anti-join against the (small, pre-aggregated) set of bad file
names rather than a window over each file, so a very large file never has to sit in one task.

Deduplication compares all raw columns before any cleaning, so names differing only by padding or case stay apart.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import (
    decimal_or_null,
    is_malformed_decimal,
    is_malformed_timestamp,
    is_negative,
    strict_timestamp,
    timestamp_or_null,
)
from quarry.functions.text import strip_outer
from quarry.operators.quality import require_columns
from quarry.session import default_output_root
from quarry.sinks.delimited import write_csv
from quarry.sinks.tables import read_back, replace_table, write_table
from quarry.sources.tables import read_table

REQUIRED_COLUMNS = ("order_id", "customer_name", "product", "amount", "order_date")
RAW_COLUMNS = ("source_file", "order_id", "customer_name", "product", "category", "amount", "order_date")


def raw_rows(raw: DataFrame) -> DataFrame:
    """The columns of a store export; one without ``category`` gets null there."""
    if "category" not in raw.columns:
        raw = raw.withColumn("category", F.lit(None).cast("string"))
    return raw.select(*RAW_COLUMNS)


def dedup_rows(raw: DataFrame) -> DataFrame:
    """Exact duplicates count once: all columns compared by raw value, null equal to null."""
    return raw.dropDuplicates()


def file_failures(raw: DataFrame) -> DataFrame:
    """Per file with malformed non-null dates or amounts: counts of each (duplicate rows included)."""
    counts = raw.groupBy("source_file").agg(
        F.count_if(is_malformed_timestamp("order_date")).alias("bad_date_rows"),
        F.count_if(is_malformed_decimal("amount")).alias("bad_amount_rows"),
    )
    return counts.where((F.col("bad_date_rows") > 0) | (F.col("bad_amount_rows") > 0))


def rows_of_sound_files(raw: DataFrame, check_amounts: bool) -> DataFrame:
    """Rows of files with no malformed date (and, when asked, no malformed amount)."""
    bad = is_malformed_timestamp("order_date")
    if check_amounts:
        bad = bad | is_malformed_decimal("amount")
    refused = raw.where(bad).select("source_file").distinct()
    return raw.join(refused, "source_file", "left_anti").select(*raw.columns)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Deduplicate, default a null or malformed amount to 0 and type the date; a malformed date fails the query."""
    rows = dedup_rows(raw)
    return rows.select(
        "source_file",
        "order_id",
        "customer_name",
        "product",
        "category",
        F.coalesce(decimal_or_null("amount"), F.lit(0).cast("decimal(18,2)")).alias("amount"),
        strict_timestamp("order_date", "order_date").alias("order_date"),
    )


def malformed_dates(raw: DataFrame) -> DataFrame:
    """Distinct raw rows whose order date is neither null nor valid."""
    return dedup_rows(raw_rows(raw)).where(is_malformed_timestamp("order_date"))


def clean_sound_sales(spark: SparkSession, raw: DataFrame, output_root: str | None = None, dry_run: bool = False,
                      strict: bool = False) -> DataFrame:
    """Cleaned rows; those with a malformed date are stored as ``sales/refused_rows`` instead, or fail a strict run."""
    raw = raw_rows(raw)
    if strict:
        return clean_sales(raw)
    if not dry_run:
        replace_table(malformed_dates(raw), f"{(output_root or default_output_root(spark)).rstrip('/')}/sales/refused_rows")
    return clean_sales(raw.where(~is_malformed_timestamp("order_date")))


def load_ready_sales(raw: DataFrame) -> DataFrame:
    """The sales table of a strict load: rows of files without malformed dates, cleaned as in :func:`clean_sales`."""
    return clean_sales(rows_of_sound_files(raw_rows(raw), check_amounts=False))


def standardize(raw: DataFrame, keep: tuple[Column, ...] = ()) -> DataFrame:
    """Deduplicate, name null customers ``Unknown``, strip text, and turn bad amounts and dates into null."""
    rows = dedup_rows(raw_rows(raw))
    return rows.select(
        "source_file",
        "order_id",
        F.when(F.col("customer_name").isNull(), F.lit("Unknown"))
        .otherwise(strip_outer("customer_name"))
        .alias("customer_name"),
        strip_outer(F.coalesce(F.col("product"), F.lit(""))).alias("product"),
        "category",
        decimal_or_null("amount").alias("amount"),
        timestamp_or_null("order_date").alias("order_date"),
        *keep,
    )


def tag_rejections(raw: DataFrame) -> DataFrame:
    """Standardized rows with ``rejection_reason``: every failed rule joined by ``;`` in rule order, empty when none fails.

    An amount is negative by its text, before it is rounded to cents.
    """
    standardized = standardize(raw, keep=(is_negative("amount").alias("below_zero"),))
    reason = F.concat_ws(
        ";",
        F.when(F.col("order_id").isNull(), F.lit("missing_order_id")),
        F.when(F.col("product") == "", F.lit("missing_product")),
        F.when(F.col("amount").isNull(), F.lit("missing_or_invalid_amount")).when(
            F.col("below_zero"), F.lit("negative_amount")
        ),
        F.when(F.col("order_date").isNull(), F.lit("invalid_order_date")),
    )
    return standardized.withColumn("rejection_reason", reason).drop("below_zero")


def valid_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("rejection_reason") == "").drop("rejection_reason")


def rejected_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("rejection_reason") != "")


def reason_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per individual reason; a row with two reasons counts once for each."""
    return (
        rejected.select(F.explode(F.split("rejection_reason", ";")).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )


# Store export paths look like "pos/YYYY-MM-DD/store_<store>_<sequence>.csv".
STORE_PATTERN = "store_([0-9]+)_"
EXPORT_DAY_PATTERN = "/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def store_daily_totals(raw: DataFrame) -> DataFrame:
    """Per store and export day: rows and revenue the strict load keeps, and rows it refuses with their files.

    Both sides are pre-aggregated per (store, day) and combined with one more aggregation, without a join.
    """
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumns({
            "store": F.regexp_extract("source_file", STORE_PATTERN, 1),
            "export_day": F.regexp_extract("source_file", EXPORT_DAY_PATTERN, 1).try_cast("date"),
        })

    rows = raw_rows(raw)
    loaded = keyed(load_ready_sales(rows)).select(
        "store", "export_day", F.lit(1).alias("loaded"), F.col("amount").alias("revenue"), F.lit(0).alias("refused")
    )
    refused_files = rows.where(is_malformed_timestamp("order_date")).select("source_file").distinct()
    refused = keyed(rows.join(refused_files, "source_file", "left_semi")).select(
        "store", "export_day", F.lit(0).alias("loaded"), F.lit(None).cast("decimal(18,2)").alias("revenue"),
        F.lit(1).alias("refused"),
    )
    return loaded.unionByName(refused).groupBy("store", "export_day").agg(
        F.sum("loaded").cast("bigint").alias("loaded_rows"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("loaded_revenue"),
        F.sum("refused").cast("bigint").alias("refused_rows"),
    )


def load_sales_table(
    spark: SparkSession,
    raw: DataFrame,
    output_root: str | None = None,
    dry_run: bool = False,
    if_exists: str = "replace",
) -> DataFrame:
    """Strict sales load: check columns, refuse files with malformed dates, write the sales table.

    ``if_exists`` says what happens to a table that is there already: ``replace``, ``append`` or ``fail``.

    Refused files are written next to the table as ``refused_files`` (with their malformed counts) so a rerun or
    an operator can see them; the returned rows are the loaded sales.
    """
    require_columns(raw, REQUIRED_COLUMNS)
    loaded = load_ready_sales(raw)
    if not dry_run:
        root = f"{(output_root or default_output_root(spark)).rstrip('/')}/sales"
        write_table(loaded, f"{root}/sales", if_exists)
        write_table(file_failures(raw).where(F.col("bad_date_rows") > 0), f"{root}/refused_files", if_exists)
        return loaded if if_exists == "append" else read_back(spark, f"{root}/sales")
    return loaded


def quarantine_load(
    spark: SparkSession,
    raw: DataFrame,
    clean_location: str | None = None,
    rejected_location: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Clean all rows and overwrite a clean CSV and a reason-coded rejected CSV; returns the clean rows.

    The tagged rows are persisted once and both files are written from them, so the cleaning runs one time.
    """
    require_columns(raw, REQUIRED_COLUMNS)
    tagged = tag_rejections(raw)
    clean = valid_rows(tagged)
    if dry_run:
        return clean
    root = f"{default_output_root(spark)}/sales_quality"
    stored = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_csv(valid_rows(stored), clean_location or f"{root}/clean")
        write_csv(rejected_rows(stored), rejected_location or f"{root}/rejected")
    finally:
        stored.unpersist()
    return clean


# ---------------------------------------------------------------------------------------------------------------
# Queries over the stored sales_extract table


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sales_extract")


def sales_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store sales rows with exact duplicates removed, values unchanged."""
    return dedup_rows(_raw(spark, source_dir).select(*RAW_COLUMNS))


def sales_clean(spark: SparkSession, source_dir: str, output_root: str | None = None, dry_run: bool = False,
                strict: bool = False) -> DataFrame:
    """Deduplicated sales with defaulted amounts and typed dates; rows with a malformed date are set aside."""
    return clean_sound_sales(spark, _raw(spark, source_dir), output_root, dry_run, strict)


def sales_file_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store export files with malformed dates or amounts, with counts of each."""
    return file_failures(_raw(spark, source_dir))


def sales_etl_load(spark: SparkSession, source_dir: str, output_root: str | None = None,
                   dry_run: bool = False, if_exists: str = "replace") -> DataFrame:
    """Strict per-file sales load: refuse files with malformed dates, write the sales table."""
    return load_sales_table(spark, _raw(spark, source_dir), output_root, dry_run, if_exists)


def sales_standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated sales with default names, stripped text and bad values as null."""
    return standardize(_raw(spark, source_dir))


def sales_rejection_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardized sales tagged with every failed quality rule, in rule order."""
    return tag_rejections(_raw(spark, source_dir))


def sales_valid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardized sales that pass every quality rule."""
    return valid_rows(tag_rejections(_raw(spark, source_dir)))


def sales_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardized sales that fail a rule, with the reasons."""
    return rejected_rows(tag_rejections(_raw(spark, source_dir)))


def sales_rejection_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected sales rows per individual reason."""
    return reason_counts(rejected_rows(tag_rejections(_raw(spark, source_dir))))


def sales_store_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and export day: loaded rows and revenue of the strict load, and refused rows."""
    return store_daily_totals(_raw(spark, source_dir))


def sales_cleaning_quarantine_load(spark: SparkSession, source_dir: str, clean_location: str | None = None,
                                   rejected_location: str | None = None, dry_run: bool = False) -> DataFrame:
    """Write a clean CSV and a reason-coded rejected CSV; return the clean rows."""
    return quarantine_load(spark, _raw(spark, source_dir), clean_location, rejected_location, dry_run)
