"""Text that only looks like an amount, a date or a log line is refused, whichever columns are selected later."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.parsing import date_or_null, decimal_or_null, is_negative, timestamp_or_null
from quarry.plans import logs, sales


def test_a_final_line_break_is_not_part_of_a_value(spark):
    rows = spark.createDataFrame([("1200\n", "2025-01-10\r", "2025-01-10T10:00\n"), ("1200", "2025-01-10", "2025-01-10T10:00")], "a string, d string, t string")
    got = rows.select(decimal_or_null("a").isNull(), date_or_null("d").isNull(), timestamp_or_null("t").isNull()).collect()
    assert [tuple(r) for r in got] == [(True,) * 3, (False,) * 3]


def test_signs_are_read_before_rounding(spark):
    rows = spark.createDataFrame([("-0.001",), ("-0.000",), ("0.001",), (None,), ("-x",)], "a string")
    assert [r[0] for r in rows.select(is_negative("a")).collect()] == [True, False, False, False, False]
    raw = spark.createDataFrame([("f", 1, "n", "p", "c", "-0.001", "2025-01-10")], "source_file string, order_id long, customer_name string, product string, category string, amount string, order_date string")
    assert sales.tag_rejections(raw).first()["rejection_reason"] == "negative_amount"


def test_log_lines(spark):
    def lines(*texts):
        return spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "log_file string, line_number long, value string").withColumn("arrived_at", F.lit(None).cast("timestamp_ntz"))

    assert logs.parse_lines(lines("2025-01-01 10:00:00\r INFO x", "2025-01-01 10:00:00 INFO\r x", "2025-01-01 10:00:00 INFO x")).count() == 1
    with pytest.raises(Exception, match="impossible log time"):
        logs.level_counts(logs.parse_lines(lines("2025-02-30 10:00:00 INFO x"))).collect()
