"""Load delivered store sales CSV files, whose contents are held in a column, into the sales table.

Each file is one row. Its records are split where that row is read, and all of the file's checks run on the resulting
array inside the row, so files are judged and duplicates removed without a shuffle or a join.

A file's first line names its columns, in any order. Quoted cells may hold commas, line breaks and doubled quotes. Lines
without text are skipped, cells missing at the end of a line are null, and cells beyond the header are left out. A file is
refused whole if it lacks a required column or has an unusable order id or date.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import decimal_or_null, is_malformed_timestamp, timestamp_or_null
from quarry.plans.sales import RAW_COLUMNS, REQUIRED_COLUMNS
from quarry.session import default_output_root, ensure_checkpoint_dir
from quarry.sinks.tables import IF_EXISTS_MODES, read_back, table_exists, write_table
from quarry.sources.tables import read_table

# Cells that stand for a missing value.
NULL_CELLS = frozenset(("", "NA", "N/A", "NULL", "null", "NaN"))
CELL_COLUMNS = RAW_COLUMNS[1:]
ROWS_TYPE = pa.list_(pa.struct([(name, pa.string()) for name in CELL_COLUMNS]))
_LONE_RETURN = re.compile("\r(?!\n)")
_STAND_IN = "﷐"  # a code point that is never a character, for carriage returns that end no line


def split_records(content: str) -> list[list[str]]:
    """The cells of each record, the header's first. Lines end in LF or CRLF; those without text are no records."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content) + 1))
    lone = _LONE_RETURN.search(content) is not None
    text = _LONE_RETURN.sub(_STAND_IN, content) if lone else content
    records = [r for r in csv.reader(line + "\n" for line in text.removeprefix("﻿").split("\n")) if len(r) > 1 or r and r[0].strip()]
    return [[cell.replace(_STAND_IN, "\r") for cell in r] for r in records] if lone else records


def distinct_rows(content: str) -> tuple[list[str], list[dict[str, str | None]]]:
    """The header, and each distinct row's cells by column name. Rows count as equal if all their cells are."""
    header, *records = split_records(content) or [[]]
    width = len(header)
    rows = dict.fromkeys(tuple(None if c in NULL_CELLS else c for c in r[:width]) + (None,) * (width - len(r)) for r in records)
    places = [(name, header.index(name)) for name in CELL_COLUMNS if name in header]
    return header, [{name: row[i] for name, i in places} for row in rows]


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column(0), batch.column(1)):
            header, rows = distinct_rows(content.as_py() or "")
            yield pa.RecordBatch.from_arrays([pa.array([name.as_py()], pa.string()), pa.array([header], pa.list_(pa.string())), pa.array([rows], ROWS_TYPE)],
                                             names=["source_file", "header", "sales"])


def _unusable_id(text: Column) -> Column:
    return text.isNotNull() & (~text.rlike("^[+-]?[0-9]+\\z") | text.try_cast("bigint").isNull())


def judged_files(files: DataFrame) -> DataFrame:
    """For each of ``files(csv_file, content)``: ``source_file``, its distinct ``sales`` as text, and ``reason``.

    ``reason`` says why the file is refused, and is null for a file that can be loaded.
    """
    cells = ", ".join(f"{name}: string" for name in CELL_COLUMNS)
    split = files.select("csv_file", "content").mapInArrow(_split_files, f"source_file string, header array<string>, sales array<struct<{cells}>>")
    missing = F.array_sort(F.array_except(F.array(*map(F.lit, REQUIRED_COLUMNS)), "header"))
    reason = (F.when(F.size(missing) > 0, F.concat(F.lit("missing columns: "), F.array_join(missing, ", ")))
              .when(F.exists("sales", lambda s: _unusable_id(s["order_id"])), "malformed order_id")
              .when(F.exists("sales", lambda s: is_malformed_timestamp(s["order_date"])), "malformed order_date"))
    return split.select("source_file", "sales", reason.alias("reason"))


def refused_files(judged: DataFrame) -> DataFrame:
    return judged.where("reason is not null").select("source_file", "reason")


def sales_of_files(judged: DataFrame) -> DataFrame:
    """The typed rows of the files that can be loaded. A null or malformed amount is 0."""
    return judged.where("reason is null").select("source_file", F.inline("sales")).select(
        "source_file",
        F.col("order_id").try_cast("bigint").alias("order_id"),
        "customer_name",
        "product",
        "category",
        F.coalesce(decimal_or_null("amount"), F.lit(0).cast("decimal(18,2)")).alias("amount"),
        timestamp_or_null("order_date").alias("order_date"),
    )


def load_sales_files(spark: SparkSession, files: DataFrame, output_root: str | None = None, table: str = "sales",
                     if_exists: str = "replace", dry_run: bool = False) -> DataFrame:
    """Load ``files(csv_file, content)`` into ``<output_root>/sales_files/<table>`` and return the rows loaded.

    ``if_exists`` says what happens to a table that is there already: ``replace``, ``append`` or ``fail``, which stops
    before anything is written. The refused files and their reasons go to ``<table>_refused_files`` in the same way. The
    split files are written once to the checkpoint folder, and both tables come from there. A dry run writes nothing.
    """
    if if_exists not in IF_EXISTS_MODES:
        raise ValueError(f"if_exists must be one of {sorted(IF_EXISTS_MODES)}, not {if_exists!r}")
    judged = judged_files(files)
    if dry_run:
        return sales_of_files(judged)
    location = f"{(output_root or default_output_root(spark)).rstrip('/')}/sales_files/{table}"
    if if_exists == "fail" and table_exists(spark, location):
        raise FileExistsError(f"the table {location} exists")
    ensure_checkpoint_dir(spark)
    judged = judged.checkpoint(eager=True)
    write_table(refused_files(judged), f"{location}_refused_files", if_exists)
    loaded = sales_of_files(judged)
    write_table(loaded, location, if_exists)
    return read_back(spark, location) if if_exists == "replace" else loaded


def sales_csv_files_load(spark: SparkSession, source_dir: str, output_root: str | None = None, table: str = "sales",
                         if_exists: str = "replace", dry_run: bool = False) -> DataFrame:
    """Load the delivered store sales CSV files into the sales table, and refuse unusable files whole."""
    return load_sales_files(spark, read_table(spark, source_dir, "store_csv_files"), output_root, table, if_exists, dry_run)
