"""Price history, order lines at the price of their day, and customer retention, against SQL and by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from support import PROJECT_TABLES, assert_same_rows, duckdb_rows

from quarry.plans import prices, retention


@pytest.mark.parametrize("query, sql", [
    (lambda s, d: prices.price_lists_load(s, d, dry_run=True), prices.PRICE_LISTS_LOAD_SQL),
    (prices.order_lines_at_sale_price, prices.ORDER_LINES_AT_SALE_PRICE_SQL),
    (retention.customer_retention, retention.CUSTOMER_RETENTION_SQL)])
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_same_as_sql(spark, request, query, sql, folder):
    source = request.getfixturevalue(folder)
    expected = duckdb_rows(source, sql, (*PROJECT_TABLES, "price_lists"))
    assert expected
    assert_same_rows(query(spark, source).collect(), expected)


def test_late_repeated_and_refused_prices(spark, scratch_dir):
    def sent(hour, product, price, day, name="a"):
        return name, datetime(2025, 1, 1, hour), product, price, day

    rows = [sent(1, 1, "5", "2025-1-1"), sent(1, 1, "5.00", "2025-02-01"), sent(3, 1, " 7.005\n", "2025-03-01"), sent(2, 1, "9", "2025-03-01"),
            sent(3, 1, "8", "2025-03-01", "A"), sent(1, 1, "5", "2025-1-1"), sent(1, 1, "-0.001", "2025-04-01"), sent(1, 1, None, "2025-02-30"), sent(1, 2, "x", None)]
    lists = spark.createDataFrame(rows, "list_file string, published_at timestamp, product_id long, unit_price string, valid_from string")
    history = prices.load_prices(spark, lists, scratch_dir)
    assert sorted(map(tuple, history.collect())) == [(1, date(2025, 1, 1), date(2025, 3, 1), Decimal("5.00")), (1, date(2025, 3, 1), None, Decimal("7.01"))]
    refused = spark.read.parquet(f"{scratch_dir}/prices/refused_prices")
    assert sorted(r["reason"] for r in refused.collect()) == ["malformed_price;missing_date", "missing_price;malformed_date", "negative_price"]
    orders = spark.createDataFrame([(1, 1, 1, "2024-12-31", 1, None), (2, 1, 1, "2025-2-28", 2, Decimal(1)), (3, None, 1, "2025-03-01", -1, None), (4, 1, None, "x", 1, None)],
                                   "order_id long, customer_id long, product_id long, order_date string, quantity long, unit_discount decimal(12,2)")
    assert {r["order_id"]: r["revenue"] for r in prices.lines_at_sale_price(orders, history).collect()} == {1: None, 2: Decimal("9.00"), 3: Decimal("-7.01"), 4: None}
