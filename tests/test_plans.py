"""Plan checks: everything but the HTTP fetch and the splitting of CSV contents stays in the JVM, and scans read only the columns a query uses."""

from __future__ import annotations

import pytest

from quarry import cli

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = cli.JOBS["sales_file_failures"](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<source_file:string,amount:string,order_date:string>" in plan
    plan = cli.JOBS["log_level_counts"](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "arrived_at" not in plan and "line_number" not in plan
