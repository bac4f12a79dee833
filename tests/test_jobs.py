"""Jobs that write: loads, quarantine files, the star-schema reload, the marts load, the retail build, log runs."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.quality import DataQualityError
from quarry.plans import commerce, log_load, logs, sales, warehouse

SALES_SCHEMA = (
    "source_file string, order_id bigint, customer_name string, product string, category string, "
    "amount string, order_date string"
)

# Made-up store exports: a clean file with a duplicate row and odd text, and a file with an impossible date.
SALES_ROWS = [
    ("pos/a.csv", 1, " Ana\t", "Lamp", "Home", "1200", "2025-01-10"),
    ("pos/a.csv", 1, " Ana\t", "Lamp", "Home", "1200", "2025-01-10"),
    ("pos/a.csv", 2, 'Bo "B", Jr', " Desk ", "Office", None, "2025-1-11 09:30:00"),
    ("pos/a.csv", 3, None, "Pen", "Office", "-80.25", "2025-01-12T10:00"),
    ("pos/a.csv", None, "Cy", "", "Office", "0", None),
    ("pos/b.csv", 4, "Di", "Lamp", "Home", "TBD", "2025-04-31"),
    ("pos/b.csv", 5, "Ed", "Lamp", "Home", "10", "2025-01-13"),
]


@pytest.fixture()
def raw_sales(spark):
    return spark.createDataFrame(SALES_ROWS, SALES_SCHEMA)


def test_sales_load_refuses_files_with_bad_dates(spark, raw_sales, scratch_dir):
    loaded = sales.load_sales_table(spark, raw_sales, output_root=scratch_dir)
    stored = spark.read.parquet(f"{scratch_dir}/sales/sales")
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, loaded.collect()))
    assert {r["source_file"] for r in stored.collect()} == {"pos/a.csv"}
    assert stored.count() == 4
    amounts = {r["order_id"]: r["amount"] for r in stored.collect() if r["order_id"] is not None}
    assert amounts[2] == decimal.Decimal("0.00") and amounts[3] == decimal.Decimal("-80.25")
    refused = spark.read.parquet(f"{scratch_dir}/sales/refused_files").collect()
    assert [(r["source_file"], r["bad_date_rows"], r["bad_amount_rows"]) for r in refused] == [("pos/b.csv", 1, 1)]


def test_sales_load_checks_columns_and_dry_run_writes_nothing(spark, raw_sales, scratch_dir):
    with pytest.raises(DataQualityError, match="amount, order_date"):
        sales.load_sales_table(spark, raw_sales.drop("amount", "order_date"), output_root=scratch_dir)
    sales.load_sales_table(spark, raw_sales, output_root=scratch_dir, dry_run=True)
    assert os.listdir(scratch_dir) == []


def test_sales_export_without_category_loads(spark, raw_sales, scratch_dir):
    loaded = sales.load_sales_table(spark, raw_sales.drop("category"), output_root=scratch_dir)
    assert loaded.count() == 4 and loaded.where("category is not null").count() == 0


def test_clean_sales_fails_on_any_malformed_date(spark, raw_sales):
    with pytest.raises(Exception, match="malformed order_date"):
        sales.clean_sales(raw_sales).collect()


def test_warehouse_reload_writes_four_tables_with_keys(spark, scratch_dir):
    rows = [
        ("pos/a.csv", 1, " Ana\t", "Lamp", "Home", "1200", "2025-01-10"),
        ("pos/a.csv", 1, " Ana\t", "Lamp", "Home", "1200", "2025-01-10"),
        ("pos/a.csv", 3, "Bo", " Pen", "Office", "-80.25", "2025-01-12T10:00"),
        ("pos/c.csv", 7, "Ana", "Lamp", "Garden", "5", "2025-01-10 18:00:00"),
    ]
    raw = spark.createDataFrame(rows, SALES_SCHEMA)
    fact = warehouse.reload_warehouse(spark, raw, output_root=scratch_dir)
    for name in ("dim_customer", "dim_product", "dim_date", "fact_sales"):
        assert os.path.isdir(f"{scratch_dir}/warehouse/{name}")
    customers = {r["customer_name"]: r["customer_key"] for r in
                 spark.read.parquet(f"{scratch_dir}/warehouse/dim_customer").collect()}
    assert customers == {"Ana": 1, "Bo": 2}
    products = sorted(tuple(r) for r in spark.read.parquet(f"{scratch_dir}/warehouse/dim_product").collect())
    assert products == [(1, "Lamp", "Garden"), (2, "Lamp", "Home"), (3, "Pen", "Office")]
    dates = spark.read.parquet(f"{scratch_dir}/warehouse/dim_date").orderBy("date_key").collect()
    assert [r["date_key"] for r in dates] == [20250110, 20250112]
    got = sorted((r["order_id"], r["customer_key"], r["product_key"], r["date_key"]) for r in fact.collect())
    assert got == [(1, 1, 2, 20250110), (3, 2, 3, 20250112), (7, 1, 1, 20250110)]


def test_warehouse_reload_refuses_to_write_on_violations(spark, raw_sales, scratch_dir):
    with pytest.raises(DataQualityError, match="customer_key_not_null"):
        warehouse.reload_warehouse(spark, raw_sales, output_root=scratch_dir, strict=True)
    assert not os.path.exists(f"{scratch_dir}/warehouse")


def _shop(spark, orders, customers, products):
    return (
        spark.createDataFrame(orders, "order_id bigint, customer_id bigint, product_id bigint, order_date string, "
                                      "quantity bigint"),
        spark.createDataFrame(customers, "customer_id bigint, customer_name string"),
        spark.createDataFrame(products, "product_id bigint, product_name string, unit_price string"),
    )


def test_marts_load_gates_in_order(spark, scratch_dir):
    customers = [(101, "Ann"), (102, "Bob")]
    products = [(1001, "Laptop", "1200"), (1002, "Phone", "800")]
    unknown_both = [(1, 999, 5555, "2025-01-10", 1)]
    o, c, p = _shop(spark, unknown_both, customers, products)
    with pytest.raises(DataQualityError, match="Unknown customer ids: 999"):
        commerce.load_marts(spark, o, c, p, output_root=scratch_dir, strict=True)
    o, c, p = _shop(spark, [(1, 101, 5555, "2025-01-10", 1)], customers, products)
    with pytest.raises(DataQualityError, match="Unknown product ids: 5555"):
        commerce.load_marts(spark, o, c, p, output_root=scratch_dir, strict=True)
    o, c, p = _shop(spark, [(1, 101, 1001, "2025-01-10", 0)], customers, products)
    with pytest.raises(DataQualityError, match="quantity: 1"):
        commerce.load_marts(spark, o, c, p, output_root=scratch_dir, strict=True)
    with pytest.raises(DataQualityError, match="orders is missing required columns: quantity"):
        commerce.load_marts(spark, o.drop("quantity"), c, p, output_root=scratch_dir)
    assert os.listdir(scratch_dir) == []


def test_marts_load_writes_four_marts(spark, scratch_dir):
    orders = [(1, 101, 1001, "2025-01-10", 1), (2, 102, 1002, "2025-01-11", 2), (3, 101, 1002, "2025-1-13", 1)]
    o, c, p = _shop(spark, orders, [(101, "Ann"), (102, "Bob")], [(1001, "Laptop", "1200"), (1002, "Phone", "800")])
    returned = commerce.load_marts(spark, o, c, p, output_root=scratch_dir)
    assert [r["order_id"] for r in returned.collect()] == [1, 2, 3]
    top = spark.read.parquet(f"{scratch_dir}/ecommerce/top_products").collect()
    assert {r["product_id"]: r["revenue"] for r in top} == {1002: decimal.Decimal("2400.00"),
                                                          1001: decimal.Decimal("1200.00")}
    metrics = {r["customer_id"]: (r["order_count"], r["repeat_customer"])
               for r in spark.read.parquet(f"{scratch_dir}/ecommerce/customer_metrics").collect()}
    assert metrics == {101: (2, True), 102: (1, False)}


def _seeds(spark, extra_orders=()):
    # Made-up retail seeds: a non-buyer, an unsold product, an orphan line and a multi-line order.
    customers = spark.createDataFrame(
        [(1, "Ann", "Consumer", "2025-01-01", "US"), (2, "Bob", "SMB", "2025-01-02", "UK"),
         (3, "Cy", "Enterprise", "2025-01-03", "DE")],
        "customer_id bigint, customer_name string, segment string, signup_date string, country string",
    )
    products = spark.createDataFrame(
        [(10, "Lamp", "Home", "40.00"), (11, "Desk", "Office", "250"), (12, "Pen", "Office", "1.5")],
        "product_id bigint, product_name string, category string, unit_price string",
    )
    orders = spark.createDataFrame(
        [(100, 1, 10, "2026-01-03", 2, decimal.Decimal("5.00")), (100, 1, 11, "2026-01-03", 1, None),
         (101, 2, 11, "2026-01-04", 2, decimal.Decimal("0")), (102, 1, 10, "2026-1-5", 1, decimal.Decimal("0")),
         (103, 9, 10, "2026-01-05", 1, decimal.Decimal("0")), *extra_orders],
        "order_id bigint, customer_id bigint, product_id bigint, order_date string, quantity bigint, "
        "unit_discount decimal(12,2)",
    )
    return customers, products, orders


def _log_lines(spark, rows):
    return spark.createDataFrame(rows, "log_file string, line_number bigint, value string, arrived_at timestamp_ntz")


def test_log_run_replay_is_idempotent_and_marks_advance(spark, scratch_dir):
    first = _log_lines(spark, [
        ("a/1.log", 1, "2025-01-10 10:00:00 INFO one user_id=1", dt.datetime(2025, 1, 10, 11)),
        ("a/1.log", 2, "garbage", dt.datetime(2025, 1, 10, 11)),
    ])
    second = _log_lines(spark, [
        ("a/2.log", 1, "2025-01-10 09:00:00 INFO late", dt.datetime(2025, 1, 10, 12)),
        ("a/2.log", 2, "2025-01-10 10:00:00 INFO at mark", dt.datetime(2025, 1, 10, 12)),
        ("a/2.log", 3, "2025-01-10 11:00:00 WARN new product_id=7", dt.datetime(2025, 1, 10, 12)),
    ])
    log_load.load_increment(spark, first, scratch_dir, 0)

    def interrupt(run_id):
        raise RuntimeError("stopped before the mark was saved")

    with pytest.raises(RuntimeError):
        log_load.load_increment(spark, second, scratch_dir, 1, after_append=interrupt)
    log_load.load_increment(spark, second, scratch_dir, 1)
    events = sorted((r["log_file"], r["line_number"]) for r in log_load.appended_events(spark, scratch_dir).collect())
    assert events == [("a/1.log", 1), ("a/2.log", 3)]
    levels = {r["log_level"]: r["event_count"] for r in spark.read.parquet(f"{scratch_dir}/level_counts").collect()}
    assert levels == {"WARN": 1}
    marks = log_load.saved_marks(spark, scratch_dir, 2).collect()
    assert [(r["host"], r["last_log_time"]) for r in marks] == [("a", dt.datetime(2025, 1, 10, 11))]
    rejected = spark.read.parquet(f"{scratch_dir}/rejected_lines").collect()
    assert [(r["line_number"], r["raw_line"]) for r in rejected] == [(2, "garbage")]
    bypass = log_load.load_increment(spark, second, scratch_dir, 2, use_state=False, dry_run=True)
    assert bypass.count() == 3
    log_load.load_increment(spark, second, scratch_dir, 2, use_state=False)
    assert log_load.saved_marks(spark, scratch_dir, 3).collect() == marks


def test_an_arrival_may_be_cut_over_several_log_runs(spark, scratch_dir):
    at = dt.datetime
    rows = [
        ("a/1.log", 1, "2025-01-10 10:00:00 INFO one", at(2025, 1, 10, 11)),
        ("a/2.log", 1, "2025-01-10 11:30:00 INFO two", at(2025, 1, 10, 12)),
        ("a/2.log", 2, "2025-01-10 11:00:00 INFO rest of the arrival", at(2025, 1, 10, 12)),
        ("a/2.log", 3, "2025-01-10 09:00:00 INFO late", at(2025, 1, 10, 12)),
        ("a/3.log", 1, "2025-01-10 11:10:00 INFO late", at(2025, 1, 10, 13)),
        ("a/3.log", 2, "2025-01-10 12:10:00 INFO three", at(2025, 1, 10, 13)),
    ]
    for run, part in enumerate((rows[:2], rows[2:3], rows[3:5], rows[5:])):
        log_load.load_increment(spark, _log_lines(spark, part), scratch_dir, run)
    events = sorted((r["log_file"], r["line_number"]) for r in log_load.appended_events(spark, scratch_dir).collect())
    assert events == [("a/1.log", 1), ("a/2.log", 1), ("a/2.log", 2), ("a/3.log", 2)]


def test_dedup_compares_raw_text_and_only_null_names_become_unknown(spark):
    # Made-up rows: padding and case keep rows apart before stripping; a blank name stays a valid empty name.
    rows = [
        ("pos/d.csv", 1, "Ana", "Lamp", "Home", "5", "2025-01-10"),
        ("pos/d.csv", 1, "Ana ", "Lamp", "Home", "5", "2025-01-10"),
        ("pos/d.csv", 1, "ANA", "Lamp", "Home", "5", "2025-01-10"),
        ("pos/d.csv", 2, " \t ", "Lamp", "Home", "5", "2025-01-10"),
        ("pos/d.csv", 3, None, "\t", "Home", "5", "2025-01-10"),
        ("pos/d.csv", 3, None, "\t", "Home", "5", "2025-01-10"),
    ]
    raw = spark.createDataFrame(rows, SALES_SCHEMA)
    assert sales.dedup_rows(raw).count() == 5
    tagged = {(r["order_id"], r["customer_name"]): r["rejection_reason"]
              for r in sales.tag_rejections(raw).collect()}
    assert tagged == {(1, "Ana"): "", (1, "ANA"): "", (2, ""): "", (3, "Unknown"): "missing_product"}
    assert sales.standardize(raw).where("order_id = 1 AND customer_name = 'Ana'").count() == 2


def test_refused_order_lines_and_sales_are_stored_with_their_reason(spark, medium_dir, scratch_dir):
    orders, customers, products = (spark.read.parquet(f"{medium_dir}/shop_{t}.parquet") for t in ("orders", "customers", "products"))
    commerce.load_marts(spark, orders, customers, products, output_root=scratch_dir)
    tagged = commerce.tag_refusals(orders, customers, products)
    refused = spark.read.parquet(f"{scratch_dir}/ecommerce/refused_orders")
    assert tagged.count() == orders.count() and refused.count() == tagged.where("refusal_reason is not null").count() > 0
    known = {r[0] for r in customers.select("customer_id").collect()} - {None}
    lost = [r for r in refused.collect() if r["refusal_reason"] == "unknown_customer"]
    assert lost and all(r["customer_id"] not in known for r in lost)

    raw = spark.read.parquet(f"{medium_dir}/sales_extract.parquet")
    kept = warehouse.reload_warehouse(spark, raw, output_root=scratch_dir)
    broken = spark.read.parquet(f"{scratch_dir}/warehouse/refused_sales")
    assert kept.count() + broken.count() == warehouse.build_star(raw)["fact_sales"].count()
    assert kept.count() == kept.select("order_id").distinct().count() > 0
    assert broken.where("size(broken_rules) = 0").count() == 0


def test_log_load_reads_and_parses_each_line_once(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    def note(value):
        read.add(1)
        return value

    rows = [("a/x.log", n, f"2025-01-01 10:00:{n:02d} INFO started user_id={n}", dt.datetime(2025, 1, 1, 11)) for n in range(20)]
    rows.append(("a/x.log", 20, "no log line", dt.datetime(2025, 1, 1, 11)))
    lines = _log_lines(spark, rows)
    new = log_load.load_increment(spark, lines.withColumn("value", F.udf(note, "string")("value")), scratch_dir, 0)
    assert new.count() == 20
    assert spark.read.parquet(f"{scratch_dir}/rejected_lines").select("line_number", "raw_line").collect() == [(20, "no log line")]
    assert read.value == len(rows)


def test_marts_of_a_log_run_are_right_and_read_its_events_once(spark, scratch_dir, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def note(level):
        read.add(1)
        return level

    def counted(*args):
        rows = read_run(*args)
        return rows.withColumn("log_level", F.udf(note, "string")("log_level")) if "log_level" in rows.columns else rows

    read_run = log_load.read_run
    monkeypatch.setattr(log_load, "read_run", counted)
    at = dt.datetime(2025, 1, 1, 11)
    texts = ["INFO a user_id=2", "INFO a user_id=2", "WARN b user_id=10 product_id=7", "INFO no ids", "ERROR c user_id=99999999999999999999", "?! no level", None]
    rows = [("a/x.log", n, text and f"2025-01-01 10:00:0{n} {text}", at) for n, text in enumerate(texts)]
    log_load.load_increment(spark, _log_lines(spark, rows + rows[:1]), scratch_dir, 0)
    assert read.value == 6
    events = log_load.appended_events(spark, scratch_dir)
    marts = {"level_counts": logs.level_counts(events), "user_activity": logs.activity_by(events, "user_id"), "product_events": logs.activity_by(events, "product_id")}
    for name, expected in marts.items():
        stored = spark.read.parquet(f"{scratch_dir}/{name}")
        assert stored.dtypes == expected.dtypes and sorted(stored.collect()) == sorted(expected.collect())
    assert [tuple(r)[:2] for r in marts["user_activity"].collect()] == [(2, 3), (10, 1)]

    log_load.load_increment(spark, _log_lines(spark, rows[-1:]), scratch_dir, 1)
    assert [spark.read.parquet(f"{scratch_dir}/{name}").count() for name in marts] == [0, 0, 0]


def test_next_marks_follow_from_the_newest_time_of_each_arrival(spark):
    def at(hour):
        return dt.datetime(2025, 1, 1, hour)

    arrivals = spark.createDataFrame(
        [("a", at(12), at(11)), ("a", at(13), at(10)), ("b", None, at(9)), ("b", at(12), at(8)), ("d", None, at(7)), (None, at(12), at(11))],
        "host string, arrived_at timestamp_ntz, arrival_max timestamp_ntz")
    saved = spark.createDataFrame(
        [("a", at(9), at(13), at(12)), ("b", at(10), at(11), None), ("c", at(5), at(6), at(4))],
        "host string, last_log_time timestamp_ntz, last_arrival timestamp_ntz, mark_before timestamp_ntz")
    first = {("a", at(11), at(13), at(11)), ("b", at(9), at(12), at(9)), ("d", at(7), None, at(7))}
    assert set(map(tuple, log_load.next_marks(arrivals, None).collect())) == first
    later = {("a", at(12), at(13), at(12)), ("b", at(10), at(12), at(10)), ("c", at(5), at(6), at(4)), ("d", at(7), None, at(7))}
    assert set(map(tuple, log_load.next_marks(arrivals, saved).collect())) == later
