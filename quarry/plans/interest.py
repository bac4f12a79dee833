"""From interest in a product, seen in the application logs, to orders of it in the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import date_or_null
from quarry.plans.logs import LOG_PARSED_SQL, parse_lines
from quarry.sources.tables import read_table


def interest_conversion(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product: users with an event that names it, and those who ordered it on the day of their first one or later.

    Events and order lines are each reduced to one row per user and product, with the first and the last day. An order
    after the first interest exists exactly when the last one is not before it, so the join needs no range condition.
    """
    pair = ("user_id", "product_id")
    interest = (events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
                .groupBy(*pair).agg(F.to_date(F.min("log_time")).alias("first_interest")))
    bought = (orders.where(F.col("quantity") > 0).groupBy(F.col("customer_id").alias("user_id"), "product_id")
              .agg(F.max(date_or_null("order_date")).alias("last_order")))
    return (
        interest.join(bought, list(pair), "left").groupBy("product_id")
        .agg(F.count("*").alias("interested_users"), F.count_if(F.col("last_order") >= F.col("first_interest")).alias("buying_users"))
        .withColumn("conversion_rate", F.col("buying_users") / F.col("interested_users"))
    )


def product_interest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, how many users who appear with it in the logs go on to order it."""
    return interest_conversion(parse_lines(read_table(spark, source_dir, "app_log_lines")), read_table(spark, source_dir, "shop_orders"))


# Reference SQL (DuckDB dialect)
PRODUCT_INTEREST_ORDERS_SQL = LOG_PARSED_SQL + """
, interest AS (
    SELECT user_id, product_id, CAST(min(log_time) AS DATE) AS first_interest FROM events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
), dated AS (
    SELECT customer_id, product_id, TRY_CAST(order_date AS DATE) AS order_date FROM shop_orders
    WHERE quantity > 0 AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
)
SELECT product_id, count(*) AS interested_users, count(*) FILTER (WHERE buys) AS buying_users, count(*) FILTER (WHERE buys) / count(*) AS conversion_rate
FROM (SELECT product_id, EXISTS (SELECT 1 FROM dated WHERE customer_id = user_id AND dated.product_id = interest.product_id
                                 AND order_date >= first_interest) AS buys FROM interest)
GROUP BY product_id
"""
