"""Retail models and checks against plain Python over the stored seed tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from quarry.plans import retail

CENT = Decimal("0.01")
EARLY = dt.date.min


def total(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def rounded(value):
    return value.quantize(CENT, ROUND_HALF_UP)


class Shop:
    """What the models should hold, one order line at a time."""

    def __init__(self, folder):
        customers, products, orders = (pq.read_table(os.path.join(folder, f"shop_{t}.parquet")).to_pylist() for t in ("customers", "products", "orders"))
        self.customers = [r for r in customers if r["customer_id"] is not None]
        self.products = [r | {"unit_price": None if r["unit_price"] is None else rounded(Decimal(r["unit_price"]))} for r in products if r["product_id"] is not None]
        self.raw_orders = len(orders)
        self.orders = [r for r in orders if r["order_id"] is not None]
        buyers, goods = defaultdict(list), defaultdict(list)
        for r in self.customers:
            buyers[r["customer_id"]].append(r)
        for r in self.products:
            goods[r["product_id"]].append(r)
        self.lines = []
        for o in self.orders:
            date = o["order_date"] and dt.date(*map(int, o["order_date"].split("-")))
            for c in buyers.get(o["customer_id"], []):
                for p in goods.get(o["product_id"], []):
                    known = o["quantity"] is not None and p["unit_price"] is not None
                    revenue = o["quantity"] * p["unit_price"] - (o["unit_discount"] or 0) if known else None
                    self.lines.append({**c, **p, **o, "order_date": date, "revenue": revenue})

    def grouped(self, *keys):
        groups = defaultdict(list)
        for line in self.lines:
            groups[tuple(line[k] for k in keys)].append(line)
        return groups

    def order_facts(self):
        return [(*key, len(g), total(x["quantity"] for x in g), total(x["revenue"] for x in g)) for key, g in self.grouped("order_id", "customer_id", "order_date").items()]

    def customer_facts(self):
        """Id, name, segment, country, sign-up, first and last order, orders, revenue, repeats."""
        groups, found = self.grouped("customer_id"), []
        fields = ("customer_id", "customer_name", "segment", "country", "signup_date")
        for key, copies in Counter(tuple(c[f] for f in fields) for c in self.customers).items():
            own = groups.get(key[:1], [])
            # A line is joined once with each record of its customer, and each record is joined with all of these.
            dates, n = [x["order_date"] for x in own if x["order_date"]], len({x["order_id"] for x in own})
            found.append((*key, min(dates, default=None), max(dates, default=None), n, (total(x["revenue"] for x in own) or Decimal(0)) * copies, int(n > 1)))
        return found

    def product_facts(self):
        groups, found = self.grouped("product_id"), []
        for key, copies in Counter(tuple(p[f] for f in ("product_id", "product_name", "category", "unit_price")) for p in self.products).items():
            own = groups.get(key[:1], [])
            found.append((*key, (total(x["quantity"] for x in own) or 0) * copies, (total(x["revenue"] for x in own) or Decimal(0)) * copies))
        return found

    def days(self):
        groups = defaultdict(list)
        for fact in self.order_facts():
            groups[fact[2]].append(fact)
        found = []
        for day, g in groups.items():
            revenue, known = total(f[5] for f in g), sum(f[5] is not None for f in g)
            found.append((day, len({f[0] for f in g}), total(f[4] for f in g), revenue, rounded(revenue / known) if known else None))
        return found

    def values(self):
        found = []
        for c in self.customer_facts():
            band = "high_value" if c[8] >= 600 else "mid_value" if c[8] >= 300 else "low_value"
            found.append((*c[:3], c[7], c[8], rounded(c[8] / c[7]) if c[7] else Decimal(0), band))
        return found


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def shop(request):
    folder = request.getfixturevalue(request.param)
    return folder, Shop(folder)


def same(frame, expected):
    assert Counter(tuple(r) for r in frame.collect()) == Counter(map(tuple, expected))


def test_models(spark, shop):
    folder, own = shop
    assert retail.stg_customers(spark, folder).count() == len(own.customers)
    same(retail.stg_products(spark, folder), [tuple(p[f] for f in ("product_id", "product_name", "category", "unit_price")) for p in own.products])
    same(retail.stg_orders(spark, folder).select("order_id", "quantity", "unit_discount"), [(o["order_id"], o["quantity"], o["unit_discount"] or Decimal(0)) for o in own.orders])
    same(retail.order_lines_enriched(spark, folder).select("order_id", "country", "unit_price", "gross_revenue"), [(x["order_id"], x["country"], x["unit_price"], x["revenue"]) for x in own.lines])
    same(retail.fct_orders(spark, folder), own.order_facts())
    same(retail.customer_rollup(spark, folder), own.customer_facts())
    same(retail.product_rollup(spark, folder), own.product_facts())
    same(retail.daily_revenue_mart(spark, folder), own.days())
    same(retail.customer_lifetime_value(spark, folder), own.values())


def test_reports(spark, shop):
    folder, own = shop
    days, values, products = own.days(), own.values(), own.product_facts()
    assert [r[0] for r in retail.revenue_trend(spark, folder).collect()] == sorted((d[0] for d in days), key=lambda d: (d is None, d or EARLY))
    assert [r["lifetime_revenue"] for r in retail.highest_value_customers(spark, folder).collect()] == sorted((v[4] for v in values), reverse=True)
    assert [r["product_revenue"] for r in retail.product_performance(spark, folder).collect()] == sorted((p[5] for p in products), reverse=True)
    assert retail.best_revenue_day(spark, folder).first()["revenue"] == max(d[3] for d in days if d[3] is not None)
    assert retail.best_customer(spark, folder).first()["lifetime_revenue"] == max(v[4] for v in values)
    bands = Counter(v[6] for v in values)
    same(retail.value_band_summary(spark, folder), [(b, n, sum(v[4] for v in values if v[6] == b)) for b, n in bands.items()])
    same(retail.segment_country_revenue(spark, folder), [(*k, len({x["order_id"] for x in g}), total(x["quantity"] for x in g), total(x["revenue"] for x in g)) for k, g in own.grouped("segment", "country").items()])


def test_quantiles_fall_within_one_percent_of_rank(spark, shop):
    folder, own = shop
    values = sorted(f[5] for f in own.order_facts() if f[5] is not None)
    got = {r["q"]: r["order_revenue"] for r in retail.order_revenue_quantiles_approx(spark, folder).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, value in got.items():
        ranks = [i + 1 for i, v in enumerate(values) if v == value]
        assert ranks and min(abs(r - math.ceil(q * len(values))) for r in ranks) <= 0.01 * len(values), (q, value)


def test_malformed_order_date_fails_every_model(spark):
    orders = spark.createDataFrame([(1, 1, 1, "not a date", 1, None)], "order_id long, customer_id long, product_id long, order_date string, quantity long, unit_discount decimal(12,2)")
    with pytest.raises(Exception, match="malformed order_date"):
        retail.stage_orders(orders).select("order_id").collect()
