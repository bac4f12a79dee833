"""Skew: a customer holding a third of all order lines must not end up in one join task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import retail

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def sort_merge_only(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_customer_is_split_across_join_tasks(spark, sort_merge_only):
    # Made-up orders: customer 7 places every third line, the rest spread over 5,000 customers.
    n = 300_000
    orders = spark.range(n).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 5000 + 10).alias("customer_id"),
        (F.col("id") % 100 + 1).alias("product_id"),
        F.lit("2025-01-02").alias("order_date"),
        F.lit(1).cast("bigint").alias("quantity"),
        F.lit(None).cast("decimal(12,2)").alias("unit_discount"),
    )
    customers = spark.range(5010).select(
        F.col("id").alias("customer_id"), F.lit("n").alias("customer_name"), F.lit("SMB").alias("segment"),
        F.lit("2025-01-01").alias("signup_date"), F.lit("US").alias("country"),
    )
    products = spark.range(1, 101).select(
        F.col("id").alias("product_id"), F.lit("p").alias("product_name"), F.lit("c").alias("category"),
        F.lit("1.00").alias("unit_price"),
    )
    lines = retail.enrich_order_lines(
        retail.stage_customers(customers), retail.stage_products(products), retail.stage_orders(orders)
    )
    rows = lines.collect()
    assert len(rows) == n
    assert sum(1 for r in rows if r["customer_id"] == 7) == n // 3
    final_plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in final_plan
