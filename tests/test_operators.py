"""Column functions and generic operators: parsing, stripping, cent rounding, dense keys, quality checks."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions.money import mean_to_cents
from quarry.functions.parsing import date_or_null, decimal_or_null, timestamp_or_null
from quarry.functions.text import strip_outer
from quarry.operators.keys import assign_dense_keys
from quarry.operators.quality import DataQualityError, require_columns, unique_counts


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")


def test_timestamp_text_shapes(spark):
    cases = {
        "2025-03-04": dt.datetime(2025, 3, 4),
        "2025-3-4": dt.datetime(2025, 3, 4),
        "2025-03-04 10:11:12": dt.datetime(2025, 3, 4, 10, 11, 12),
        "2025-03-04T10:11": dt.datetime(2025, 3, 4, 10, 11),
        "2025-03-04T10:11:12": dt.datetime(2025, 3, 4, 10, 11, 12),
        "2024-02-29": dt.datetime(2024, 2, 29),
        "2025-02-29": None,
        "2025-04-31": None,
        "2025-03-04T24:00": None,
        "03/09/2025": None,
        "2025-03-04 10:11": None,
        " 2025-03-04": None,
        "yesterday": None,
        None: None,
    }
    df = _one_column(spark, list(cases))
    got = {r["v"]: r["t"] for r in df.select("v", timestamp_or_null("v").alias("t")).collect()}
    assert got == cases


def test_date_text_only_accepts_dates(spark):
    df = _one_column(spark, ["2025-3-7", "2025-03-07 10:00:00", "2025-13-01", None])
    got = [r["d"] for r in df.orderBy("i").select(date_or_null("v").alias("d")).collect()]
    assert got == [dt.date(2025, 3, 7), None, None, None]


def test_amount_text(spark):
    cases = {
        "1200": decimal.Decimal("1200.00"),
        "12.5": decimal.Decimal("12.50"),
        "-80.25": decimal.Decimal("-80.25"),
        "0": decimal.Decimal("0.00"),
        "12,50": None,
        "TBD": None,
        "12.": None,
        ".5": None,
        "1e3": None,
        " 12": None,
        None: None,
    }
    df = _one_column(spark, list(cases))
    got = {r["v"]: r["a"] for r in df.select("v", decimal_or_null("v").alias("a")).collect()}
    assert got == cases


def test_strip_removes_unicode_whitespace_only_at_the_ends(spark):
    df = _one_column(spark, ["\t Ana \r\n", " Bo　", "  ", "in  side", None])
    got = [r["s"] for r in df.orderBy("i").select(strip_outer("v").alias("s")).collect()]
    assert got == ["Ana", "Bo", "", "in  side", None]


def _half_up(total: decimal.Decimal, n: int) -> decimal.Decimal:
    return (total / n).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def test_mean_to_cents_rounds_once_half_up(spark):
    rng = random.Random(7)
    cases = [(decimal.Decimal("0.03"), 2), (decimal.Decimal("-0.03"), 2), (decimal.Decimal("1.005"), 1),
             (decimal.Decimal("10.00"), 3), (decimal.Decimal("0.00"), 5)]
    big_n = 3_000_001
    cases.append((decimal.Decimal(big_n) * decimal.Decimal("0.005") - decimal.Decimal("0.01"), big_n))
    for _ in range(200):
        cents = rng.randint(-10**9, 10**9)
        cases.append((decimal.Decimal(cents) / 100, rng.randint(1, 10**7)))
    df = spark.createDataFrame([(str(t), n) for t, n in cases], "t string, n bigint")
    got = df.select(mean_to_cents(F.col("t").cast("decimal(28,2)"), F.col("n")).alias("m")).collect()
    for (total, n), row in zip(cases, got):
        assert row["m"] == _half_up(total, n), (total, n)


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_dense_keys_match_row_number_under_any_partitioning(spark, partitions):
    names = ["ANA", "Ana", "", "Émile", "zed", "a b", "Zoë", "bob", "Bob", "é", "ab", "a"] + [
        f"name-{i:04d}" for i in range(300)
    ]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(partitions)
    keyed = assign_dense_keys(df, ["name"], "key")
    expected = df.select(F.row_number().over(Window.orderBy("name")).alias("key"), "name")
    assert sorted(tuple(r) for r in keyed.collect()) == sorted(tuple(r) for r in expected.collect())
    assert keyed.schema["key"].dataType.simpleString() == "int"


def test_require_columns_names_missing_sorted(spark):
    df = spark.createDataFrame([(1,)], "order_id int")
    with pytest.raises(DataQualityError, match="orders is missing required columns: amount, customer_name"):
        require_columns(df, ["order_id", "customer_name", "amount"], "orders")


def test_unique_counts_ignore_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,), (3,), (3,)], "k int")
    (row,) = unique_counts(df, "m", "k").collect()
    assert (row["repeated_values"], row["excess_rows"]) == (2, 3)
