"""How many customers buy again in the months after their first purchase.

Each customer's active months are gathered as a set, one entry a month however often they buy, so one shuffle by customer
finds both the first month and all later ones. What follows works on counts per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import date_or_null
from quarry.sources.tables import read_table


def retention(orders: DataFrame) -> DataFrame:
    """Customers active in each month after their first one. Lines without a customer, a valid date or units don't count."""
    month = F.trunc(date_or_null("order_date"), "month")
    customers = (orders.select("customer_id", "quantity", month.alias("month")).where("customer_id is not null and quantity > 0 and month is not null")
                 .groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months")))
    active = (customers.select("cohort_month", F.explode("months").alias("month"))
              .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
              .agg(F.count("*").alias("active_customers")))
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", cohort).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers", (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's new shop customers who buy again in each later month."""
    return retention(read_table(spark, source_dir, "shop_orders"))


# Reference SQL (DuckDB dialect) over shop_orders
CUSTOMER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', TRY_CAST(order_date AS DATE)) AS month FROM shop_orders
  WHERE customer_id IS NOT NULL AND quantity > 0 AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND TRY_CAST(order_date AS DATE) IS NOT NULL
), firsts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY ALL)
SELECT CAST(cohort_month AS DATE), date_diff('month', cohort_month, month) AS months_since, cohort_customers,
       count(*) AS active_customers, count(*) / any_value(cohort_customers) AS retention_rate
FROM active JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_customers
"""
