"""File sources: numbered lines across many splits, whole files, header CSV text and seeds."""

from __future__ import annotations

import os

import pytest
from quarry.sources.files import read_log_files, read_numbered_lines


@pytest.fixture()
def small_splits(spark):
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_line_numbers_hold_across_splits(spark, scratch_dir, small_splits):
    texts = {
        "node-1/app.log": "".join(f"2025-01-10 10:{i // 60:02d}:{i % 60:02d} INFO line {i}\n" for i in range(180)),
        "node-1/blank.log": "first\n\n\nfourth after two blanks\n   \nlast without newline",
        "node-2/crlf.log": "a\r\nb\r\n\r\nd\r\n",
        "node-2/one.log": "only\n",
    }
    for name, text in texts.items():
        path = os.path.join(scratch_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    got = sorted((os.path.relpath(r["file_path"].replace("file:", ""), scratch_dir), r["line_number"], r["value"])
                 for r in read_numbered_lines(spark, scratch_dir).collect())
    expected = sorted((name, i + 1, line) for name, text in texts.items()
                      for i, line in enumerate(text.replace("\r\n", "\n").split("\n")[: text.count("\n") + (0 if text.endswith("\n") else 1)]))
    assert got == expected
    logs = read_log_files(spark, scratch_dir)
    assert logs.columns == ["log_file", "line_number", "value", "arrived_at"]
    assert logs.where("arrived_at IS NULL").count() == 0
