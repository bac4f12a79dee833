"""Delivered sales CSV files against a plain Python reader, and the rules for cells, files and write modes."""

from __future__ import annotations

import csv
import io
import os
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from quarry.plans.sales_files import judged_files, load_sales_files, refused_files, sales_csv_files_load, sales_of_files, split_records

HEADER = "order_id,customer_name,product,amount,order_date"


def plain_load(files: list[tuple[str, str]]) -> tuple[Counter, set[str]]:
    """Rows and refused files as the standard library reads them, one file after the other."""
    loaded, refused = Counter(), set()
    for name, content in files:
        rows = {tuple((k, None if v in ("", "NA", "N/A", "NULL", "null", "NaN") else v) for k, v in r.items())
                for r in csv.DictReader(io.StringIO(content, newline=""))}
        typed = []
        for row in map(dict, rows):
            try:
                day = row["order_date"] and datetime.fromisoformat(re.sub(r"-(\d)(?=\D|$)", r"-0\1", row["order_date"]))
                amount = Decimal(row["amount"]) if re.fullmatch(r"-?\d+(\.\d+)?", row["amount"] or "") else Decimal(0)
                typed.append((name, row["order_id"] and int(row["order_id"]), row["customer_name"], row["product"], row.get("category"), round(amount, 2), day))
            except (KeyError, ValueError):
                refused.add(name)
        if name not in refused:
            loaded.update(typed)
    return loaded, refused


def test_same_as_a_plain_reader(spark, medium_dir, scratch_dir):
    files = duckdb.sql(f"SELECT csv_file, content FROM read_parquet('{medium_dir}/store_csv_files.parquet')").fetchall()
    loaded, refused = plain_load(files)
    found = sales_csv_files_load(spark, medium_dir, scratch_dir)
    assert loaded and refused
    assert Counter(map(tuple, found.collect())) == loaded
    assert {r["source_file"] for r in spark.read.parquet(f"{scratch_dir}/sales_files/sales_refused_files").collect()} == refused


def test_cells_and_refused_files(spark):
    # File contents made up for this test.
    files = {
        "cells": f'﻿{HEADER},till\r\n1," a ""b"", c\r\nd ",x\ry,1.005,2025-1-2,7\r\n\r\n   \n1," a ""b"", c\r\nd ",x\ry,1.005,2025-1-2,8\n2,"NA",null,free\n2,,,free,,\n',
        "no columns": "order_id,Product\n1,2\n",
        "empty": "",
        "bad id": f"{HEADER}\n1.5,a,b,1,2025-01-01\n",
        "huge id": f"{HEADER}\n{'9' * 30},a,b,1,2025-01-01\n",
        "bad date": f"{HEADER}\n1,a,b,1,2025-02-30\n2,a,b,1,2025-02-03\n",
        "header only": HEADER,
        "long": f"{HEADER}\n1,{'é' * 300_000},b,1,\n",
    }
    judged = judged_files(spark.createDataFrame([(*f, "x") for f in files.items()], "csv_file string, content string, reason string"))
    assert {r["source_file"]: r["reason"] for r in refused_files(judged).collect()} == {
        "no columns": "missing columns: amount, customer_name, order_date, product",
        "empty": "missing columns: amount, customer_name, order_date, order_id, product",
        "bad id": "malformed order_id", "huge id": "malformed order_id", "bad date": "malformed order_date"}
    rows = [tuple(r) for r in sales_of_files(judged).collect()]
    sold = ("cells", 1, ' a "b", c\r\nd ', "x\ry", None, Decimal("1.01"), datetime(2025, 1, 2))
    assert Counter(rows) == Counter([sold, sold, ("cells", 2, None, None, None, Decimal("0.00"), None), ("long", 1, "é" * 300_000, "b", None, Decimal("1.00"), None)])
    assert split_records('a\n"b') == [["a"], ["b\n"]]


def test_write_modes(spark, scratch_dir):
    files = spark.createDataFrame([("f", f"{HEADER}\n1,a,b,1,\n")], "csv_file string, content string")
    place = os.path.join(scratch_dir, "sales_files", "till_sales")
    assert load_sales_files(spark, files, scratch_dir, "till_sales", dry_run=True).count() == 1 and os.listdir(scratch_dir) == []
    for mode, size in (("fail", 1), ("append", 2), ("replace", 1), ("append", 2)):
        assert load_sales_files(spark, files, scratch_dir, "till_sales", mode).count() == 1
        assert spark.read.parquet(place).count() == size
    with pytest.raises(FileExistsError):
        load_sales_files(spark, files, scratch_dir, "till_sales", "fail")
    with pytest.raises(ValueError, match="if_exists"):
        load_sales_files(spark, files, scratch_dir, if_exists="merge")
    assert load_sales_files(spark, files.limit(0), scratch_dir).collect() == []
