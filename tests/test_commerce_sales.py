"""E-commerce, store sales and star-schema jobs against reference SQL over the stored tables."""

from __future__ import annotations

import pytest

from quarry.plans import commerce, sales, sales_sql, warehouse

CASES = [
    (commerce.ecommerce_orders_enriched, commerce.ECOMMERCE_ORDERS_ENRICHED_SQL, False),
    (commerce.ecommerce_orders_sorted, commerce.ECOMMERCE_ORDERS_SORTED_SQL, tuple(range(9))),
    (commerce.unknown_references, commerce.UNKNOWN_REFERENCES_SQL, False),
    (commerce.value_guard_violations, commerce.VALUE_GUARD_VIOLATIONS_SQL, False),
    (commerce.ecommerce_daily_revenue, commerce.ECOMMERCE_DAILY_REVENUE_SQL, False),
    (commerce.ecommerce_top_products, commerce.ECOMMERCE_TOP_PRODUCTS_SQL, tuple(range(4))),
    (commerce.ecommerce_customer_metrics, commerce.ECOMMERCE_CUSTOMER_METRICS_SQL, tuple(range(5))),
    (sales.sales_dedup, sales_sql.SALES_DEDUP_SQL, False),
    (sales.sales_file_failures, sales_sql.SALES_FILE_FAILURES_SQL, False),
    (lambda spark, d: sales.load_ready_sales(spark.read.parquet(f"{d}/sales_extract.parquet")),
     sales_sql.SALES_ETL_LOAD_SQL, False),
    (sales.sales_store_daily_totals, sales_sql.SALES_STORE_DAILY_TOTALS_SQL, False),
    (sales.sales_standardize, sales_sql.SALES_STANDARDIZE_SQL, False),
    (sales.sales_rejection_reasons, sales_sql.SALES_REJECTION_REASONS_SQL, False),
    (sales.sales_valid_rows, sales_sql.SALES_VALID_ROWS_SQL, False),
    (sales.sales_rejected_rows, sales_sql.SALES_REJECTED_ROWS_SQL, False),
    (sales.sales_rejection_reason_counts, sales_sql.SALES_REJECTION_REASON_COUNTS_SQL, False),
    (warehouse.warehouse_source_clean, sales_sql.WAREHOUSE_SOURCE_CLEAN_SQL, False),
    (warehouse.warehouse_dim_customer, sales_sql.WAREHOUSE_DIM_CUSTOMER_SQL, False),
    (warehouse.warehouse_dim_product, sales_sql.WAREHOUSE_DIM_PRODUCT_SQL, False),
    (warehouse.warehouse_dim_date, sales_sql.WAREHOUSE_DIM_DATE_SQL, False),
    (warehouse.warehouse_fact_sales, sales_sql.WAREHOUSE_FACT_SALES_SQL, False),
    (warehouse.warehouse_constraint_violations, sales_sql.WAREHOUSE_CONSTRAINT_VIOLATIONS_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[getattr(c[0], "__name__", "load_ready_sales").replace("<lambda>", "load_ready_sales") for c in CASES])
def test_matches_reference_sql(spark, medium_dir, matches_sql, query, sql, ordered):
    matches_sql(query(spark, medium_dir), medium_dir, sql, ordered)


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[getattr(c[0], "__name__", "load_ready_sales").replace("<lambda>", "load_ready_sales") for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, matches_sql, query, sql, ordered):
    matches_sql(query(spark, odd_dir), odd_dir, sql, ordered)
