"""Retail analytics models: staging, enriched order lines, order facts, customer and product rollups and marts.

Lineage: raw seeds -> staged customers, products, orders -> enriched order lines -> order facts -> daily revenue;
enriched lines + customers -> customer rollup -> lifetime value; enriched lines + products -> product rollup.

Money is exact decimal throughout and rounded half-up to cents at the same points as the model definitions: per
line, per order, per day and per customer. Nothing is deduplicated: a customer or product id that appears twice
repeats the lines joined to it, which the uniqueness checks report.

Scale notes: the two dimension joins are plain equi-joins; adaptive execution turns them into broadcast joins when
a dimension's shuffled size is small and splits skewed partitions (one reseller customer holds a large share of
orders) otherwise. The rollups aggregate lines per id before joining the dimension, so the join sees one row per
id instead of every line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.money import MONEY, mean_to_cents, money
from quarry.functions.parsing import date_or_null, decimal_or_null, is_sound, strict_date, strict_decimal
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import read_table

HIGH_VALUE_THRESHOLD = 600
MID_VALUE_THRESHOLD = 300

# Accepted customer segments.
ACCEPTED_SEGMENTS = ("Consumer", "SMB", "Enterprise")
# Accepted lifetime-value bands.
ACCEPTED_VALUE_BANDS = ("high_value", "mid_value", "low_value")


# ---------------------------------------------------------------------------------------------------------------
# Staging


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Drop customers without an id and type the id; other columns stay exactly as read."""
    return raw_customers.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("customer_name").cast("string").alias("customer_name"),
        F.col("segment").cast("string").alias("segment"),
        F.col("signup_date").cast("string").alias("signup_date"),
        F.col("country").cast("string").alias("country"),
    )


def stage_products(raw_products: DataFrame) -> DataFrame:
    """Drop products without an id; type the unit price as an exact decimal (malformed price text fails)."""
    price = F.col("unit_price").cast("string")
    sound = is_sound(decimal_or_null(price), price, "unit_price")
    return raw_products.where(F.when(F.col("product_id").isNotNull(), sound).otherwise(False)).select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("product_name").cast("string").alias("product_name"),
        F.col("category").cast("string").alias("category"),
        strict_decimal(F.col("unit_price").cast("string"), "unit_price").alias("unit_price"),
    )


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Drop lines without an order id, type the date (malformed text fails) and default a missing discount to 0."""
    date = F.col("order_date").cast("string")
    sound = is_sound(date_or_null(date), date, "order_date")
    return raw_orders.where(F.when(F.col("order_id").isNotNull(), sound).otherwise(False)).select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        strict_date(F.col("order_date").cast("string"), "order_date").alias("order_date"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.coalesce(F.col("unit_discount"), F.lit(0)).cast("decimal(12,2)").alias("unit_discount"),
    )


# ---------------------------------------------------------------------------------------------------------------
# Intermediate and marts


def enrich_order_lines(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner-join staged lines to customers and products and compute gross revenue per line.

    ``gross_revenue = round(quantity * unit_price - unit_discount, 2)``: the discount is taken once per line.
    Orphan lines and null ids drop out; repeated dimension ids repeat the line.
    """
    lines = orders.join(customers, "customer_id", "inner").join(products, "product_id", "inner")
    return lines.select(
        "order_id",
        "customer_id",
        "customer_name",
        "segment",
        "country",
        "product_id",
        "product_name",
        "category",
        "order_date",
        "quantity",
        "unit_price",
        "unit_discount",
        money(F.col("quantity") * F.col("unit_price") - F.col("unit_discount")).alias("gross_revenue"),
    )


def roll_up_orders(lines: DataFrame) -> DataFrame:
    """One row per (order_id, customer_id, order_date): line count, units and revenue rounded to cents."""
    return lines.groupBy("order_id", "customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        money(F.sum("gross_revenue")).alias("order_revenue"),
    )


def roll_up_customers(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every staged customer with first and latest order dates, order count, lifetime revenue and a repeat flag.

    Lines are aggregated per customer id first; each distinct customer row then takes the id's totals, scaled by
    how many identical customer rows there are (a left join would repeat the lines that many times).
    """
    per_id = lines.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("gross_revenue").alias("revenue"),
    )
    # Grouped with map-side pre-aggregation, so even an id repeated across much of the table stays spread.
    members = customers.groupBy("customer_id", "customer_name", "segment", "country", "signup_date").agg(
        F.count(F.lit(1)).alias("copies")
    )
    joined = members.join(per_id, "customer_id", "left")
    order_count = F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "customer_id",
        "customer_name",
        "segment",
        "country",
        "signup_date",
        "first_order_date",
        "most_recent_order_date",
        order_count.alias("order_count"),
        F.coalesce(money(F.col("revenue") * F.col("copies")), F.lit(0).cast(MONEY)).alias("lifetime_revenue"),
        F.when(order_count > 1, 1).otherwise(0).cast("int").alias("is_repeat_customer"),
    )


def product_totals(lines: DataFrame) -> DataFrame:
    """Units and revenue per product id of stored enriched lines."""
    return lines.groupBy("product_id").agg(F.sum("quantity").alias("units"), F.sum("gross_revenue").alias("revenue"))


def product_totals_of_orders(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """:func:`product_totals` straight from the staged tables.

    Quantities and discounts are summed per product before the products are joined, so the lines of a much-sold product
    never meet in one task. A discount counts only with a quantity, and a line once per row of its customer's id.
    """
    buyers = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("buyer_rows"))
    sold = orders.where("quantity is not null").join(buyers, "customer_id").groupBy("product_id").agg(
        F.sum(F.col("quantity") * F.col("buyer_rows")).alias("quantity"),
        F.sum(F.col("unit_discount") * F.col("buyer_rows")).alias("discount"),
    )
    return sold.join(products, "product_id").groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price") - F.col("discount")).alias("revenue"),
    )


def roll_up_products(products: DataFrame, per_id: DataFrame) -> DataFrame:
    """Every staged product with the units and revenue of its id, rounded to cents; unsold products get zeros."""
    members = products.groupBy("product_id", "product_name", "category", "unit_price").agg(
        F.count(F.lit(1)).alias("copies")
    )
    joined = members.join(per_id, "product_id", "left")
    return joined.select(
        "product_id",
        "product_name",
        "category",
        "unit_price",
        F.coalesce(F.col("units") * F.col("copies"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(money(F.col("revenue") * F.col("copies")), F.lit(0).cast(MONEY)).alias("product_revenue"),
    )


def daily_revenue(fct_orders: DataFrame) -> DataFrame:
    """Per order date (null date is one group): distinct orders, units, revenue and mean order revenue."""
    return fct_orders.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("total_units").cast("bigint").alias("units_sold"),
        money(F.sum("order_revenue")).alias("revenue"),
        mean_to_cents(F.sum("order_revenue"), F.count("order_revenue")).alias("average_order_value"),
    )


def lifetime_value(
    customer_rollup: DataFrame, high: float = HIGH_VALUE_THRESHOLD, mid: float = MID_VALUE_THRESHOLD
) -> DataFrame:
    """Average order value and value band per customer; customers without orders get 0 and ``low_value``."""
    revenue = F.col("lifetime_revenue")
    return customer_rollup.select(
        "customer_id",
        "customer_name",
        "segment",
        "order_count",
        "lifetime_revenue",
        F.when(F.col("order_count") == 0, F.lit(0).cast(MONEY))
        .otherwise(mean_to_cents(revenue, F.col("order_count")))
        .alias("average_order_value"),
        F.when(revenue >= F.lit(high), "high_value")
        .when(revenue >= F.lit(mid), "mid_value")
        .otherwise("low_value")
        .alias("value_band"),
    )


@dataclass(frozen=True)
class RetailModels:
    """The nine retail models, lazily defined over the same raw seeds."""

    stg_customers: DataFrame
    stg_products: DataFrame
    stg_orders: DataFrame
    int_order_items_enriched: DataFrame
    fct_orders: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    mart_daily_revenue: DataFrame
    mart_customer_lifetime_value: DataFrame

    def named(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MODEL_NAMES}


# Model names in build order.
MODEL_NAMES = (
    "stg_customers",
    "stg_products",
    "stg_orders",
    "int_order_items_enriched",
    "fct_orders",
    "dim_customers",
    "dim_products",
    "mart_daily_revenue",
    "mart_customer_lifetime_value",
)


def build_models(
    raw_customers: DataFrame,
    raw_products: DataFrame,
    raw_orders: DataFrame,
    high: float = HIGH_VALUE_THRESHOLD,
    mid: float = MID_VALUE_THRESHOLD,
    materialize_lines: bool = False,
) -> RetailModels:
    """Define the nine models. With ``materialize_lines`` the enriched lines are checkpointed once (to the shared
    checkpoint folder) so that a query touching many models joins the seeds one time instead of once per model."""
    customers = stage_customers(raw_customers)
    products = stage_products(raw_products)
    orders = stage_orders(raw_orders)
    lines = enrich_order_lines(customers, products, orders)
    if materialize_lines:
        ensure_checkpoint_dir(lines.sparkSession)
        lines = lines.checkpoint(eager=True)
    fct = roll_up_orders(lines)
    dim_customers = roll_up_customers(customers, lines)
    totals = product_totals(lines) if materialize_lines else product_totals_of_orders(customers, products, orders)
    dim_products = roll_up_products(products, totals)
    return RetailModels(
        stg_customers=customers,
        stg_products=products,
        stg_orders=orders,
        int_order_items_enriched=lines,
        fct_orders=fct,
        dim_customers=dim_customers,
        dim_products=dim_products,
        mart_daily_revenue=daily_revenue(fct),
        mart_customer_lifetime_value=lifetime_value(dim_customers, high, mid),
    )


def read_seeds(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw retail seeds: customers, products and order lines."""
    return (
        read_table(spark, source_dir, "shop_customers"),
        read_table(spark, source_dir, "shop_products"),
        read_table(spark, source_dir, "shop_orders"),
    )


def models_from_tables(spark: SparkSession, source_dir: str) -> RetailModels:
    return build_models(*read_seeds(spark, source_dir))


# ---------------------------------------------------------------------------------------------------------------
# Dashboard queries


def order_by_revenue_trend(mart: DataFrame) -> DataFrame:
    return mart.orderBy(F.col("order_date").asc_nulls_last())


def order_by_lifetime_revenue(clv: DataFrame) -> DataFrame:
    """Customers by lifetime revenue, highest first, ties by id; the id itself is not shown."""
    return clv.orderBy(
        F.col("lifetime_revenue").desc(), F.col("customer_id").asc_nulls_last(),
        F.col("customer_name").asc_nulls_first(), F.col("segment").asc_nulls_first(),
    ).select(
        "customer_name", "segment", "order_count", "lifetime_revenue", "average_order_value", "value_band"
    )


def order_by_product_revenue(dim_products: DataFrame) -> DataFrame:
    return dim_products.orderBy(
        F.col("product_revenue").desc(), F.col("product_id").asc_nulls_last(),
        F.col("product_name").asc_nulls_first(), F.col("category").asc_nulls_first(),
        F.col("unit_price").asc_nulls_first(),
    ).select(
        "product_name", "category", "units_sold", "product_revenue"
    )


def top_revenue_day(mart: DataFrame) -> DataFrame:
    """The day with the largest non-null revenue; ties go to the earliest date and a null date loses ties."""
    return (
        mart.where(F.col("revenue").isNotNull())
        .orderBy(F.col("revenue").desc(), F.col("order_date").asc_nulls_last())
        .limit(1)
    )


def top_customer(clv: DataFrame) -> DataFrame:
    """The customer with the largest lifetime revenue; ties go to the smallest id."""
    return clv.orderBy(
        F.col("lifetime_revenue").desc(), F.col("customer_id").asc(),
        F.col("customer_name").asc_nulls_first(), F.col("segment").asc_nulls_first(),
    ).limit(1)


def summarize_value_bands(clv: DataFrame) -> DataFrame:
    return clv.groupBy("value_band").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("lifetime_revenue").cast(MONEY).alias("band_revenue"),
    )


def revenue_by_segment_country(lines: DataFrame) -> DataFrame:
    return lines.groupBy("segment", "country").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("gross_revenue").cast(MONEY).alias("revenue"),
    )


# Percentiles reported by the order-revenue quantile summary.
REVENUE_QUANTILES = (0.5, 0.9, 0.99)


def order_revenue_quantiles(fct_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of order revenue with Spark's mergeable quantile sketch (rank error ~ n/accuracy)."""
    qs = list(REVENUE_QUANTILES)
    sketch = fct_orders.where(F.col("order_revenue").isNotNull()).agg(
        F.percentile_approx("order_revenue", qs, accuracy).alias("values")
    )
    return sketch.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("v")))
    ).select(F.col("q").cast("double").alias("q"), F.col("v").cast(MONEY).alias("order_revenue"))


# ---------------------------------------------------------------------------------------------------------------
# Queries over the stored seed tables


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retail customers with an id, id typed, other columns as read."""
    return stage_customers(read_table(spark, source_dir, "shop_customers"))


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retail products with an id, unit price as an exact decimal (malformed price text fails)."""
    return stage_products(read_table(spark, source_dir, "shop_products"))


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retail order lines with an order id, date typed (malformed text fails), missing discount 0."""
    return stage_orders(read_table(spark, source_dir, "shop_orders"))


def order_lines_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines joined to customers and products with gross revenue per line."""
    return models_from_tables(spark, source_dir).int_order_items_enriched


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order: line count, units and revenue rounded to cents."""
    return models_from_tables(spark, source_dir).fct_orders


def customer_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer with first and latest order dates, order count, lifetime revenue and repeat flag."""
    return models_from_tables(spark, source_dir).dim_customers


def product_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product with units sold and revenue; unsold products get zeros."""
    return models_from_tables(spark, source_dir).dim_products


def daily_revenue_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order date: orders, units, revenue and average order value."""
    return models_from_tables(spark, source_dir).mart_daily_revenue


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: order count, lifetime revenue, average order value and value band."""
    return models_from_tables(spark, source_dir).mart_customer_lifetime_value


def revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily revenue mart in date order, null date last."""
    return order_by_revenue_trend(models_from_tables(spark, source_dir).mart_daily_revenue)


def highest_value_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by lifetime revenue, highest first, without ids."""
    return order_by_lifetime_revenue(models_from_tables(spark, source_dir).mart_customer_lifetime_value)


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products by revenue, highest first."""
    return order_by_product_revenue(models_from_tables(spark, source_dir).dim_products)


def best_revenue_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order date with the highest revenue."""
    return top_revenue_day(models_from_tables(spark, source_dir).mart_daily_revenue)


def best_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer with the highest lifetime revenue."""
    return top_customer(models_from_tables(spark, source_dir).mart_customer_lifetime_value)


def value_band_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and lifetime revenue per value band."""
    return summarize_value_bands(models_from_tables(spark, source_dir).mart_customer_lifetime_value)


def segment_country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units and revenue per customer segment and country."""
    return revenue_by_segment_country(models_from_tables(spark, source_dir).int_order_items_enriched)


def order_revenue_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order revenue."""
    return order_revenue_quantiles(models_from_tables(spark, source_dir).fct_orders)
