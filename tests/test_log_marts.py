"""Cumulative log marts: any split into runs, and repeats of any run, give one count over all appended events."""

from __future__ import annotations

from support import assert_same_rows, duckdb_rows

from pyspark.sql import functions as F
from quarry.plans import log_load
from quarry.sources.tables import read_table


def test_marts_equal_one_count_over_all_appended_events(spark, small_dir):
    assert_same_rows(log_load.log_marts_cumulative(spark, small_dir).collect(), duckdb_rows(small_dir, log_load.LOG_MARTS_CUMULATIVE_SQL))


def test_runs_may_be_repeated_in_any_order(spark, small_dir, scratch_dir):
    lines = read_table(spark, small_dir, "app_log_lines")
    lowest, highest = lines.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    cuts = [lowest + (highest - lowest) * k / 3 for k in (1, 2)]
    arrived = F.col("arrived_at")
    parts = [lines.where(arrived <= cuts[0]), lines.where((arrived > cuts[0]) & (arrived <= cuts[1])), lines.where(arrived > cuts[1])]
    expected = duckdb_rows(small_dir, log_load.LOG_MARTS_CUMULATIVE_SQL)
    for run in (0, 1, 2, 0, 1):  # the last two are repeats of runs that others have followed
        log_load.load_increment(spark, parts[run], scratch_dir, run, cumulative=True)
    assert_same_rows(log_load.cumulative_totals(spark, scratch_dir).collect(), expected)
    assert log_load.next_run_id(spark, scratch_dir) == 3
    levels = spark.read.parquet(f"{scratch_dir}/level_counts")
    assert_same_rows(levels.collect(), [(item, n) for mart, item, n, *_ in expected if mart == "log_level_counts"])
