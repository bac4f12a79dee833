"""Raw table profile, silent hours, churn rates and orders after interest, against SQL over the same tables."""

from __future__ import annotations

import duckdb
import pytest
from support import PROJECT_TABLES, assert_same_rows, duckdb_rows

from quarry.functions.text import strip_outer_sql
from quarry.plans import hosts, interest, profile

TABLES = (*PROJECT_TABLES, "service_log_lines")


@pytest.mark.parametrize("query, sql", [
    (hosts.log_host_silent_hours, hosts.LOG_HOST_SILENT_HOURS_SQL),
    (interest.product_interest_orders, interest.PRODUCT_INTEREST_ORDERS_SQL)])
def test_same_as_sql(spark, medium_dir, query, sql):
    expected = duckdb_rows(medium_dir, sql, TABLES)
    assert expected
    assert_same_rows(query(spark, medium_dir).collect(), expected)


def test_profile_of_every_raw_column(spark, medium_dir):
    found = {(r["table_name"], r["column_name"]): r for r in profile.raw_data_profile(spark, medium_dir).collect()}
    assert len(found) == 55
    for (table, column), row in found.items():
        source = f"read_parquet('{medium_dir}/{table}.parquet')"
        kind = duckdb.sql(f'SELECT typeof("{column}") FROM {source} LIMIT 1').fetchall()[0][0]
        blank = f"""count(*) FILTER (WHERE {strip_outer_sql(f'"{column}"')} = '')""" if kind == "VARCHAR" else "0"
        n, nulls, blanks, distinct = duckdb.sql(f'SELECT count(*), count(*) - count("{column}"), {blank}, count(DISTINCT "{column}") FROM {source}').fetchall()[0]
        assert (row["row_count"], row["null_count"], row["blank_count"]) == (n, nulls, blanks), (table, column)
        assert abs(row["distinct_count"] - distinct) <= 0.05 * distinct, (table, column)
    empty = profile.profile_columns(spark.createDataFrame([], "a string, b long"), "none").collect()
    assert [tuple(r)[2:] for r in empty] == [(0, 0, 0, 0)] * 2
