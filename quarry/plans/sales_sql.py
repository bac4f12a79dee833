"""Reference SQL (DuckDB dialect) for the store sales and star-schema jobs, used by the tests.

Each constant reads the raw ``sales_extract`` table and applies the same parsing rules as the Spark jobs.
"""

from quarry.functions.parsing import decimal_or_null_sql, timestamp_or_null_sql
from quarry.functions.text import strip_outer_sql

_BAD_DATE = f"(order_date IS NOT NULL AND ({timestamp_or_null_sql('order_date')}) IS NULL)"
_BAD_AMOUNT = "(amount IS NOT NULL AND NOT regexp_full_match(amount, '-?[0-9]+([.][0-9]+)?'))"

SALES_DEDUP_SQL = "SELECT DISTINCT * FROM sales_extract"

SALES_FILE_FAILURES_SQL = f"""
SELECT source_file, count(*) FILTER (WHERE {_BAD_DATE}) AS bad_date_rows,
       count(*) FILTER (WHERE {_BAD_AMOUNT}) AS bad_amount_rows
FROM sales_extract GROUP BY source_file
HAVING count(*) FILTER (WHERE {_BAD_DATE}) > 0 OR count(*) FILTER (WHERE {_BAD_AMOUNT}) > 0
"""

SALES_ETL_LOAD_SQL = f"""
SELECT source_file, order_id, customer_name, product, category,
       CAST(COALESCE({decimal_or_null_sql('amount')}, 0) AS DECIMAL(18,2)) AS amount,
       {timestamp_or_null_sql('order_date')} AS order_date
FROM (SELECT DISTINCT * FROM sales_extract
      WHERE source_file NOT IN (SELECT source_file FROM sales_extract WHERE {_BAD_DATE}))
"""

SALES_STORE_DAILY_TOTALS_SQL = f"""
WITH loaded AS (
    {SALES_ETL_LOAD_SQL}
), refused AS (
    SELECT * FROM sales_extract
    WHERE source_file IN (SELECT source_file FROM sales_extract WHERE {_BAD_DATE})
), tagged AS (
    SELECT source_file, 1 AS loaded, amount AS revenue, 0 AS refused FROM loaded
    UNION ALL
    SELECT source_file, 0, NULL, 1 FROM refused
)
SELECT regexp_extract(source_file, 'store_([0-9]+)_', 1) AS store,
       TRY_CAST(regexp_extract(source_file, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS export_day,
       CAST(sum(loaded) AS BIGINT) AS loaded_rows,
       CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,2)) AS loaded_revenue,
       CAST(sum(refused) AS BIGINT) AS refused_rows
FROM tagged GROUP BY 1, 2
"""

_STANDARDIZED = f"""
WITH standardized AS (
    SELECT source_file, order_id,
           CASE WHEN customer_name IS NULL THEN 'Unknown' ELSE {strip_outer_sql('customer_name')} END
               AS customer_name,
           {strip_outer_sql("COALESCE(product, '')")} AS product,
           category,
           {decimal_or_null_sql('amount')} AS amount,
           {timestamp_or_null_sql('order_date')} AS order_date
    FROM (SELECT DISTINCT * FROM sales_extract)
), tagged AS (
    SELECT *, concat_ws(';',
        CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
        CASE WHEN product = '' THEN 'missing_product' END,
        CASE WHEN amount IS NULL THEN 'missing_or_invalid_amount' WHEN amount < 0 THEN 'negative_amount' END,
        CASE WHEN order_date IS NULL THEN 'invalid_order_date' END) AS rejection_reason
    FROM standardized
)
"""

SALES_STANDARDIZE_SQL = _STANDARDIZED + "SELECT * FROM standardized"
SALES_REJECTION_REASONS_SQL = _STANDARDIZED + "SELECT * FROM tagged"
SALES_VALID_ROWS_SQL = _STANDARDIZED + "SELECT * EXCLUDE (rejection_reason) FROM tagged WHERE rejection_reason = ''"
SALES_REJECTED_ROWS_SQL = _STANDARDIZED + "SELECT * FROM tagged WHERE rejection_reason <> ''"
SALES_REJECTION_REASON_COUNTS_SQL = _STANDARDIZED + """
SELECT reason, count(*) AS rejected_rows
FROM (SELECT unnest(string_split(rejection_reason, ';')) AS reason FROM tagged WHERE rejection_reason <> '')
GROUP BY reason
"""

_WAREHOUSE = f"""
WITH source AS (
    SELECT source_file, order_id,
           {strip_outer_sql('customer_name')} AS customer_name,
           {strip_outer_sql('product')} AS product,
           {strip_outer_sql('category')} AS category,
           {decimal_or_null_sql('amount')} AS amount,
           {timestamp_or_null_sql('order_date')} AS order_date
    FROM (SELECT DISTINCT * FROM sales_extract
          WHERE source_file NOT IN (SELECT source_file FROM sales_extract WHERE {_BAD_DATE} OR {_BAD_AMOUNT}))
), dim_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY customer_name) AS INTEGER) AS customer_key, customer_name
    FROM (SELECT DISTINCT customer_name FROM source WHERE customer_name IS NOT NULL)
), dim_product AS (
    SELECT CAST(row_number() OVER (ORDER BY category, product) AS INTEGER) AS product_key, product, category
    FROM (SELECT DISTINCT product, category FROM source WHERE product IS NOT NULL AND category IS NOT NULL)
), dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
           CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
    FROM (SELECT DISTINCT CAST(order_date AS DATE) AS d FROM source WHERE order_date IS NOT NULL)
), fact_sales AS (
    SELECT s.order_id, c.customer_key, p.product_key,
           CAST(year(s.order_date) * 10000 + month(s.order_date) * 100 + day(s.order_date) AS INTEGER) AS date_key,
           s.amount
    FROM source s
    LEFT JOIN dim_customer c ON s.customer_name = c.customer_name
    LEFT JOIN dim_product p ON s.product = p.product AND s.category = p.category
)
"""

WAREHOUSE_SOURCE_CLEAN_SQL = _WAREHOUSE + "SELECT * FROM source"
WAREHOUSE_DIM_CUSTOMER_SQL = _WAREHOUSE + "SELECT * FROM dim_customer"
WAREHOUSE_DIM_PRODUCT_SQL = _WAREHOUSE + "SELECT * FROM dim_product"
WAREHOUSE_DIM_DATE_SQL = _WAREHOUSE + "SELECT * FROM dim_date"
WAREHOUSE_FACT_SALES_SQL = _WAREHOUSE + "SELECT * FROM fact_sales"


def _repeated(table: str, rule: str, cols: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST(COALESCE(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)"
        f" AS violating_rows FROM (SELECT count(*) AS n FROM {table} WHERE "
        + " AND ".join(f"{c} IS NOT NULL" for c in cols.split(", "))
        + f" GROUP BY {cols})"
    )


def _nulls(table: str, rule: str, cond: str) -> str:
    return f"SELECT '{table}', '{rule}', CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) FROM {table}"


WAREHOUSE_CONSTRAINT_VIOLATIONS_SQL = _WAREHOUSE + "\nUNION ALL\n".join(
    [
        _repeated("dim_customer", "customer_name_unique", "customer_name"),
        _nulls("dim_customer", "customer_name_not_null", "customer_name IS NULL"),
        _nulls("dim_product", "product_not_null", "product IS NULL"),
        _nulls("dim_product", "category_not_null", "category IS NULL"),
        _repeated("dim_product", "product_category_unique", "product, category"),
        _repeated("dim_date", "full_date_unique", "full_date"),
        _nulls("fact_sales", "order_id_not_null", "order_id IS NULL"),
        _repeated("fact_sales", "order_id_unique", "order_id"),
        _nulls("fact_sales", "customer_key_not_null", "customer_key IS NULL"),
        _nulls("fact_sales", "product_key_not_null", "product_key IS NULL"),
        _nulls("fact_sales", "date_key_not_null", "date_key IS NULL"),
        _nulls("fact_sales", "amount_not_null", "amount IS NULL"),
        _nulls("fact_sales", "amount_fits_12_2", "abs(amount) >= 10000000000"),
    ]
)
