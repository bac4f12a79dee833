"""Price history from delivered price lists, and order lines at the price of their day.

A price list sets a product's price from a date on. Lists may arrive late, twice or in any order: for each product and
date the list published last counts, so the history depends only on the set of rows. At most one row a product and date
reaches the windows that turn dates into periods, however often a price was sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import date_or_null, decimal_or_null, decimal_or_null_sql, is_negative
from quarry.functions.text import strip_outer, strip_outer_sql
from quarry.session import default_output_root
from quarry.sinks.tables import read_back, replace_table
from quarry.sources.tables import read_table


def checked_prices(lists: DataFrame) -> DataFrame:
    """``lists`` with ``price``, ``first_day`` and ``reason``: why a row is refused, empty for a usable one."""
    price, day = strip_outer("unit_price"), strip_outer("valid_from")
    reason = F.concat_ws(
        ";",
        F.when(price.isNull(), "missing_price").when(decimal_or_null(price).isNull(), "malformed_price").when(is_negative(price), "negative_price"),
        F.when(day.isNull(), "missing_date").when(date_or_null(day).isNull(), "malformed_date"),
    )
    return lists.select("list_file", "published_at", "product_id", "unit_price", "valid_from",
                        decimal_or_null(price).alias("price"), date_or_null(day).alias("first_day"), reason.alias("reason"))


def refused_prices(checked: DataFrame) -> DataFrame:
    return checked.where("reason != ''").drop("price", "first_day")


def price_history(checked: DataFrame) -> DataFrame:
    """One row per product and period of one price: ``valid_from`` is its first day, ``valid_to`` that of the next period."""
    by_day = checked.where("reason = ''").groupBy("product_id", F.col("first_day").alias("valid_from")).agg(
        F.max_by("price", F.struct("published_at", "list_file")).alias("unit_price"))
    in_order = Window.partitionBy("product_id").orderBy("valid_from")
    changes = by_day.withColumn("before", F.lag("unit_price").over(in_order)).where("before is null or before != unit_price")
    return changes.select("product_id", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "unit_price")


def lines_at_sale_price(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Every order line with the price valid on its date, and its revenue less the line's discount.

    Periods of a product never overlap, so a line finds one at most and none is repeated. The join is on the product, and
    adaptive execution splits the lines of a hot one.
    """
    lines = orders.withColumn("order_date", date_or_null("order_date"))
    prices = history.select(F.col("product_id").alias("priced_product"), "valid_from", "valid_to", "unit_price")
    valid = ((lines["product_id"] == prices["priced_product"]) & (lines["order_date"] >= prices["valid_from"])
             & (prices["valid_to"].isNull() | (lines["order_date"] < prices["valid_to"])))
    revenue = F.col("quantity") * F.col("unit_price") - F.coalesce("unit_discount", F.lit(0))
    return lines.select("order_id", "customer_id", "product_id", "order_date", "quantity", "unit_discount").join(prices, valid, "left").select(
        "order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price", revenue.cast("decimal(18,2)").alias("revenue"))


def load_prices(spark: SparkSession, lists: DataFrame, output_root: str | None = None, dry_run: bool = False) -> DataFrame:
    """Replace the tables ``prices/price_history`` and ``prices/refused_prices``, and return the history."""
    checked = checked_prices(lists)
    if dry_run:
        return price_history(checked)
    root = f"{(output_root or default_output_root(spark)).rstrip('/')}/prices"
    replace_table(refused_prices(checked), f"{root}/refused_prices")
    replace_table(price_history(checked), f"{root}/price_history")
    return read_back(spark, f"{root}/price_history")


def price_lists_load(spark: SparkSession, source_dir: str, output_root: str | None = None, dry_run: bool = False) -> DataFrame:
    """Build every product's price history from the delivered price lists, setting unusable rows aside."""
    return load_prices(spark, read_table(spark, source_dir, "price_lists"), output_root, dry_run)


def order_lines_at_sale_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shop order lines valued at the price that was valid on their order date."""
    history = price_history(checked_prices(read_table(spark, source_dir, "price_lists")))
    return lines_at_sale_price(read_table(spark, source_dir, "shop_orders"), history)


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over price_lists and shop_orders


def _date_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST({expr} AS DATE) END"


PRICE_LISTS_LOAD_SQL = f"""
WITH typed AS (
  SELECT *, {decimal_or_null_sql(strip_outer_sql('unit_price'))} AS price, {_date_sql(strip_outer_sql('valid_from'))} AS day FROM price_lists
), latest AS (
  SELECT product_id, day, price FROM typed
  WHERE price IS NOT NULL AND day IS NOT NULL AND NOT ({strip_outer_sql('unit_price')} LIKE '-%' AND regexp_matches(unit_price, '[1-9]'))
  QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY published_at DESC, list_file DESC) = 1
), changes AS (
  SELECT * FROM latest QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY day)
)
SELECT product_id, day AS valid_from, lead(day) OVER (PARTITION BY product_id ORDER BY day) AS valid_to, price AS unit_price FROM changes
"""

ORDER_LINES_AT_SALE_PRICE_SQL = f"""
WITH history AS ({PRICE_LISTS_LOAD_SQL}), lines AS (SELECT * REPLACE ({_date_sql('order_date')} AS order_date) FROM shop_orders)
SELECT order_id, customer_id, l.product_id, order_date, quantity, unit_price,
       CAST(quantity * unit_price - COALESCE(unit_discount, 0) AS DECIMAL(18,2)) AS revenue
FROM lines l LEFT JOIN history h ON l.product_id = h.product_id AND order_date >= valid_from AND (valid_to IS NULL OR order_date < valid_to)
"""
