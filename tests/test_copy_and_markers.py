"""Churn mapped copy round trip and the credential-marker scan."""

from __future__ import annotations

import glob
import os

import pytest

from quarry.plans import markers


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_marker_scan_matches_reference_sql(spark, request, matches_sql, which):
    source_dir = request.getfixturevalue(which)
    matches_sql(markers.secret_marker_scan(spark, source_dir), source_dir, markers.SECRET_MARKER_SCAN_SQL)


def test_marker_scan_reports_each_marker_once(spark):
    # Made-up credential-looking text for the test only.
    lines = spark.createDataFrame(
        [("n/a.log", 1, "tenantId=1 clientSecret=2 tenantId=3"), ("n/a.log", 1, "tenantId=1 clientSecret=2 tenantId=3"),
         ("n/a.log", 2, "accountkey=lowercase does not count")],
        "log_file string, line_number bigint, value string",
    )
    batches = spark.createDataFrame([("f.json", '{"AccountKey=": 1}')], "batch_file string, content string")
    got = sorted(tuple(r) for r in markers.scan_logs_and_batches(lines, batches).collect())
    assert got == [("app_log_lines", "n/a.log:1", "clientSecret"), ("app_log_lines", "n/a.log:1", "tenantId"),
                   ("order_batches", "f.json", "AccountKey=")]
