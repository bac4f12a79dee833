"""E-commerce job: reference and value checks, enriched orders, and four analytics marts.

Every order line is kept and left-joined to the customer and product tables (repeated dimension ids repeat the
line; unmatched ids give null names and price). Revenue is ``quantity * price`` in exact decimals. The marts drop
groups whose key or name is null and report 0 for an all-null sum.

The checks run before anything is written, in a fixed order, and the first failing one stops the job. Unknown ids
are found with a distinct-then-anti-join, so each id crosses the network once per task however often it repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.money import MONEY
from quarry.functions.parsing import date_or_null, is_malformed_decimal, is_negative, strict, strict_decimal
from quarry.operators.quality import DataQualityError, require_columns, union_all
from quarry.session import default_output_root
from quarry.sinks.tables import read_back, replace_table, replace_tables
from quarry.sources.tables import read_table

ORDER_COLUMNS = ("order_id", "customer_id", "product_id", "quantity", "order_date")
CUSTOMER_COLUMNS = ("customer_id", "customer_name")
PRODUCT_COLUMNS = ("product_id", "product_name", "unit_price")


def order_timestamp(text: F.Column) -> F.Column:
    """Midnight of year-month-day text (unpadded allowed); other non-null text fails the query."""
    day = date_or_null(text.cast("string"))
    return strict(day.cast("timestamp_ntz"), text, "order_date")


def enrich_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join every order line to customers and products; ``revenue = quantity * price``."""
    cust = customers.select("customer_id", "customer_name")
    prod = products.select(
        "product_id", "product_name", strict_decimal(F.col("unit_price").cast("string"), "unit_price").alias("price")
    )
    lines = orders.select(
        "order_id",
        order_timestamp(F.col("order_date")).alias("order_date"),
        "customer_id",
        "product_id",
        F.col("quantity").cast("bigint").alias("quantity"),
    )
    joined = lines.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    return joined.select(
        "order_id",
        "order_date",
        "customer_id",
        "customer_name",
        "product_id",
        "product_name",
        "quantity",
        "price",
        (F.col("quantity") * F.col("price")).cast(MONEY).alias("revenue"),
    )


def sort_orders(enriched: DataFrame) -> DataFrame:
    """Order-id order (nulls last); the remaining columns only break ties, so equal rows are the only ties left."""
    ties = ("product_id", "customer_id", "order_date", "quantity", "price", "customer_name", "product_name")
    return enriched.orderBy(F.col("order_id").asc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ties])


def unknown_ids(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``(kind, id)``: distinct order customer and product ids missing from their tables; null counts as unknown."""

    def missing(kind: str, key: str, dim: DataFrame) -> DataFrame:
        ids = orders.select(F.col(key).alias("id")).distinct()
        known = dim.select(F.col(key).alias("id")).where(F.col("id").isNotNull()).distinct()
        return ids.join(known, "id", "left_anti").select(F.lit(kind).alias("kind"), "id")

    return union_all([missing("customer", "customer_id", customers), missing("product", "product_id", products)])


def value_guard_rows(orders: DataFrame, products: DataFrame) -> DataFrame:
    """``(kind, id, value)``: order lines with quantity <= 0 and products priced below 0; nulls pass."""
    quantity = orders.where(F.col("quantity") <= 0).select(
        F.lit("quantity").alias("kind"), F.col("order_id").alias("id"), F.col("quantity").cast(MONEY).alias("value")
    )
    price = strict_decimal(F.col("unit_price").cast("string"), "unit_price")
    below = is_negative(F.col("unit_price").cast("string"))
    prices = products.where(below).select(F.col("product_id").alias("id"), price.alias("value"))
    return union_all([quantity, prices.select(F.lit("price").alias("kind"), "id", "value")])


def daily_order_revenue(enriched: DataFrame) -> DataFrame:
    """Per calendar date: distinct orders and revenue (0 when all null); rows without a date are dropped."""
    return (
        enriched.where(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("order_date"))
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        )
    )


def _by_product(priced: DataFrame) -> DataFrame:
    return (
        priced.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("product_id", "product_name")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_sold"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        )
        .orderBy(F.col("revenue").desc(), F.col("units_sold").desc(), F.col("product_id").asc(),
                 F.col("product_name").asc())
    )


def product_sales(enriched: DataFrame) -> DataFrame:
    """Units and revenue per known product, highest revenue first, then units, then id; no limit."""
    return _by_product(enriched)


def product_sales_of_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`product_sales` straight from the source tables.

    Quantities are summed per product before prices are joined, so the lines of a much-sold product never meet in one
    task. A line counts once for each row of its customer's id, as in the enriched orders.
    """
    buyers = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("buyer_rows"))
    lines = orders.select("customer_id", "product_id", F.col("quantity").cast("bigint").alias("quantity"))
    sold = lines.join(buyers, "customer_id", "left").groupBy("product_id").agg(
        F.sum(F.col("quantity") * F.coalesce("buyer_rows", F.lit(1))).alias("quantity"))
    priced = products.select("product_id", "product_name",
                             strict_decimal(F.col("unit_price").cast("string"), "unit_price").alias("price"))
    return _by_product(sold.join(priced, "product_id").withColumn("revenue", F.col("quantity") * F.col("price")))


def buyer_metrics(enriched: DataFrame) -> DataFrame:
    """Per known, named buyer: distinct orders, total revenue and whether they ordered more than once."""
    return (
        enriched.where(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull())
        .groupBy("customer_id", "customer_name")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        )
        .withColumn("repeat_customer", F.col("order_count") > 1)
        .orderBy(F.col("total_revenue").desc(), F.col("customer_id").asc(), F.col("customer_name").asc())
    )


def check_inputs(orders: DataFrame, customers: DataFrame, products: DataFrame, sample: int = 50) -> None:
    """Run the job's gates in order and raise at the first failure.

    1. required columns per dataset; 2. unknown customer ids; 3. unknown product ids; 4. malformed dates,
    quantities or prices; 5. quantity <= 0 or price < 0. Id lists are sorted and capped at ``sample`` entries in the
    message, with the full count stated.
    """
    require_columns(orders, ORDER_COLUMNS, "orders")
    require_columns(customers, CUSTOMER_COLUMNS, "customers")
    require_columns(products, PRODUCT_COLUMNS, "products")
    unknown = unknown_ids(orders, customers, products)
    for kind in ("customer", "product"):
        ids = unknown.where(F.col("kind") == kind)
        listed = [r["id"] for r in ids.orderBy(F.col("id").asc_nulls_first()).limit(sample).collect()]
        if listed:
            total = ids.count()
            more = f" (first {len(listed)} of {total})" if total > len(listed) else ""
            raise DataQualityError(f"Unknown {kind} ids{more}: {', '.join(str(i) for i in listed)}")
    malformed = orders.agg(
        F.count_if(F.col("order_date").isNotNull() & date_or_null(F.col("order_date").cast("string")).isNull())
        .alias("dates"),
        F.count_if(is_malformed_decimal(F.col("quantity").cast("string"))).alias("quantities"),
    ).first()
    bad_prices = products.where(is_malformed_decimal(F.col("unit_price").cast("string"))).count()
    if malformed["dates"] or malformed["quantities"] or bad_prices:
        raise DataQualityError(
            f"Malformed values: {malformed['dates']} order dates, {malformed['quantities']} quantities, "
            f"{bad_prices} prices"
        )
    guards = value_guard_rows(orders, products).groupBy("kind").count().collect()
    if guards:
        counts = ", ".join(f"{r['kind']}: {r['count']}" for r in sorted(guards, key=lambda r: r["kind"]))
        raise DataQualityError(f"Value guards failed (quantity <= 0 or price < 0): {counts}")


def tag_refusals(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with ``refusal_reason``, the first check that they fail, or null.

    The ids of both tables are made distinct before the joins, so no order line is repeated.
    """
    price = F.col("unit_price").cast("string")
    buyers = customers.where("customer_id is not null").select("customer_id").distinct().withColumn("_buyer", F.lit(True))
    goods = products.where("product_id is not null").groupBy("product_id").agg(
        F.max(is_malformed_decimal(price) | is_negative(price)).alias("_bad_price"))
    date = F.col("order_date").cast("string")
    reason = (
        F.when(F.col("_buyer").isNull(), "unknown_customer")
        .when(F.col("_bad_price").isNull(), "unknown_product")
        .when(date.isNotNull() & date_or_null(date).isNull(), "bad_order_date")
        .when(F.col("quantity") <= 0, "bad_quantity")
        .when(F.col("_bad_price"), "bad_price")
    )
    return (orders.join(buyers, "customer_id", "left").join(goods, "product_id", "left")
            .select(*orders.columns, reason.alias("refusal_reason")))


def load_marts(
    spark: SparkSession,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    output_root: str | None = None,
    dry_run: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Check inputs, enrich, and replace the orders, daily revenue, top products and customer metrics tables.

    Order lines that fail a check are stored as ``refused_orders`` with the reason, and the others are loaded; with
    ``strict`` the first failing check stops the job instead.

    The enriched orders are written first and the three marts are computed from that table, so the joins run
    once. Returns the enriched orders in order-id order. Nothing is written when a strict check fails or on a dry run.
    """
    root = f"{(output_root or default_output_root(spark)).rstrip('/')}/ecommerce"
    if strict:
        check_inputs(orders, customers, products)
    else:
        require_columns(orders, ORDER_COLUMNS, "orders")
        require_columns(customers, CUSTOMER_COLUMNS, "customers")
        require_columns(products, PRODUCT_COLUMNS, "products")
        tagged = tag_refusals(orders, customers, products)
        if not dry_run:
            replace_table(tagged.where("refusal_reason is not null"), f"{root}/refused_orders")
        orders = tagged.where("refusal_reason is null").drop("refusal_reason")
        products = products.where(~is_malformed_decimal(F.col("unit_price").cast("string")))
    enriched = enrich_orders(orders, customers, products)
    if dry_run:
        return sort_orders(enriched)
    replace_table(enriched, f"{root}/orders")
    stored = read_back(spark, f"{root}/orders")
    replace_tables(
        {
            "daily_revenue": daily_order_revenue(stored),
            "top_products": product_sales(stored),
            "customer_metrics": buyer_metrics(stored),
        },
        root,
    )
    return sort_orders(stored)


# ---------------------------------------------------------------------------------------------------------------
# Queries over the stored tables


def _tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, source_dir, "shop_orders"),
        read_table(spark, source_dir, "shop_customers"),
        read_table(spark, source_dir, "shop_products"),
    )


def ecommerce_orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with customer and product names, price and revenue."""
    return enrich_orders(*_tables(spark, source_dir))


def ecommerce_orders_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched orders in order-id order."""
    return sort_orders(enrich_orders(*_tables(spark, source_dir)))


def unknown_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order customer and product ids missing from their tables."""
    return unknown_ids(*_tables(spark, source_dir))


def value_guard_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with quantity <= 0 and products priced below zero."""
    orders, _, products = _tables(spark, source_dir)
    return value_guard_rows(orders, products)


def ecommerce_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar date: distinct orders and revenue."""
    return daily_order_revenue(enrich_orders(*_tables(spark, source_dir)))


def ecommerce_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per product, highest revenue first, no limit."""
    return product_sales_of_orders(*_tables(spark, source_dir))


def ecommerce_customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buying customer: distinct orders, revenue and repeat flag."""
    return buyer_metrics(enrich_orders(*_tables(spark, source_dir)))


def ecommerce_marts_load(spark: SparkSession, source_dir: str, output_root: str | None = None,
                         dry_run: bool = False, strict: bool = False) -> DataFrame:
    """Check references and values, then replace the orders table and three marts."""
    return load_marts(spark, *_tables(spark, source_dir), output_root=output_root, dry_run=dry_run, strict=strict)


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over shop_orders, shop_customers and shop_products

ECOMMERCE_ENRICHED_SQL = """
WITH enriched AS (
    SELECT o.order_id, CAST(strptime(o.order_date, '%Y-%m-%d') AS TIMESTAMP) AS order_date, o.customer_id,
           c.customer_name, o.product_id, p.product_name, o.quantity, CAST(p.unit_price AS DECIMAL(18,2)) AS price,
           CAST(o.quantity * CAST(p.unit_price AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS revenue
    FROM shop_orders o
    LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
    LEFT JOIN shop_products p ON o.product_id = p.product_id
)
"""
ECOMMERCE_ORDERS_ENRICHED_SQL = ECOMMERCE_ENRICHED_SQL + "SELECT * FROM enriched"
ECOMMERCE_ORDERS_SORTED_SQL = ECOMMERCE_ENRICHED_SQL + """
SELECT * FROM enriched
ORDER BY order_id NULLS LAST, product_id NULLS FIRST, customer_id NULLS FIRST, order_date NULLS FIRST,
         quantity NULLS FIRST, price NULLS FIRST, customer_name NULLS FIRST, product_name NULLS FIRST
"""
ECOMMERCE_DAILY_REVENUE_SQL = ECOMMERCE_ENRICHED_SQL + """
SELECT CAST(order_date AS DATE) AS order_date, count(DISTINCT order_id) AS order_count,
       CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM enriched WHERE order_date IS NOT NULL GROUP BY 1
"""
ECOMMERCE_TOP_PRODUCTS_SQL = ECOMMERCE_ENRICHED_SQL + """
SELECT product_id, product_name, CAST(COALESCE(sum(quantity), 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM enriched WHERE product_id IS NOT NULL AND product_name IS NOT NULL
GROUP BY product_id, product_name ORDER BY revenue DESC, units_sold DESC, product_id, product_name
"""
ECOMMERCE_CUSTOMER_METRICS_SQL = ECOMMERCE_ENRICHED_SQL + """
SELECT customer_id, customer_name, count(DISTINCT order_id) AS order_count,
       CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,2)) AS total_revenue,
       count(DISTINCT order_id) > 1 AS repeat_customer
FROM enriched WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
GROUP BY customer_id, customer_name ORDER BY total_revenue DESC, customer_id, customer_name
"""
UNKNOWN_REFERENCES_SQL = """
SELECT DISTINCT 'customer' AS kind, customer_id AS id FROM shop_orders
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'product', product_id FROM shop_orders
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
"""
VALUE_GUARD_VIOLATIONS_SQL = """
SELECT 'quantity' AS kind, order_id AS id, CAST(quantity AS DECIMAL(18,2)) AS value FROM shop_orders WHERE quantity <= 0
UNION ALL
SELECT 'price', product_id, CAST(unit_price AS DECIMAL(18,2)) FROM shop_products
WHERE CAST(unit_price AS DECIMAL(18,2)) < 0
"""
