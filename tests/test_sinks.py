"""Table sinks: replace, append and refuse-when-present, and run-partitioned tables."""

from __future__ import annotations

import os

import pytest

from quarry.sinks.runs import read_run, read_runs, write_run


def test_run_partitions_are_replaced_not_duplicated(spark, scratch_dir):
    location = os.path.join(scratch_dir, "events")
    rows = spark.createDataFrame([(1,), (2,)], "id int")
    write_run(rows, location, 0)
    write_run(rows, location, 1)
    write_run(rows, location, 1)
    assert read_runs(spark, location).count() == 4
    assert read_runs(spark, location, before=1).count() == 2
    assert read_run(spark, location, 1, rows.schema).count() == 2
    assert read_run(spark, location, 7, rows.schema).count() == 0
    write_run(rows.limit(0), location, 1)
    assert read_runs(spark, location).count() == 2


def test_scale_settings_apply_and_restore(spark):
    from quarry.session import SCALE_SETTINGS, apply_scale_settings

    previous = apply_scale_settings(spark, shuffle_partitions=64)
    try:
        assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == SCALE_SETTINGS[
            "spark.sql.autoBroadcastJoinThreshold"]
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
