"""Streaming jobs over small landing folders: same results as batch, however files group into micro-batches."""

from __future__ import annotations

import datetime as dt
import os
import time

from quarry.plans import log_load, logs
from quarry.streaming import logs as log_streams
from quarry.streaming.sources import LOG_LINES_SCHEMA


def _land(spark, rows, schema, landing):
    """Write one file into the landing folder (a new file per call, later calls land later)."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
    time.sleep(0.05)


def _log_arrivals():
    # Made-up log files of two hosts arriving over three hours, with a late row and a row at the mark.
    t = dt.datetime
    return [
        [("a/1.log", 1, "2025-01-10 10:00:00 INFO one user_id=1", t(2025, 1, 10, 11)),
         ("b/1.log", 1, "2025-01-10 10:10:00 ERROR two user_id=2", t(2025, 1, 10, 11))],
        [("a/2.log", 1, "2025-01-10 09:00:00 INFO late user_id=1", t(2025, 1, 10, 12)),
         ("a/2.log", 2, "2025-01-10 10:00:00 INFO at mark", t(2025, 1, 10, 12)),
         ("a/2.log", 3, "2025-01-10 11:30:00 WARN three product_id=5", t(2025, 1, 10, 12)),
         ("a/2.log", 4, "not a log line", t(2025, 1, 10, 12))],
        [("b/2.log", 1, "2025-01-10 10:05:00 INFO late for b", t(2025, 1, 10, 13)),
         ("b/2.log", 2, "2025-01-10 12:00:00 INFO four user_id=2", t(2025, 1, 10, 13))],
    ]


def test_log_stream_load_equals_batch_replay(spark, scratch_dir):
    landing, root, checkpoint = (os.path.join(scratch_dir, x) for x in ("landing", "tables", "checkpoint"))
    arrivals = _log_arrivals()
    _land(spark, arrivals[0], LOG_LINES_SCHEMA, landing)
    log_streams.start_log_load(spark, landing, root, checkpoint).awaitTermination()
    for rows in arrivals[1:]:
        _land(spark, rows, LOG_LINES_SCHEMA, landing)
    log_streams.start_log_load(spark, landing, root, checkpoint, max_files_per_trigger=None).awaitTermination()
    streamed = sorted(map(repr, log_load.appended_events(spark, root).collect()))
    everything = spark.createDataFrame([r for rows in arrivals for r in rows], LOG_LINES_SCHEMA)
    batch = logs.incremental_appends(logs.parse_lines(everything, keep=("arrived_at",)))
    assert streamed == sorted(map(repr, batch.collect()))
    assert len(streamed) == 4


def test_running_counts_survive_a_restart(spark, scratch_dir):
    landing, table, checkpoint = (os.path.join(scratch_dir, x) for x in ("landing", "changes", "checkpoint"))
    arrivals = _log_arrivals()
    _land(spark, arrivals[0], LOG_LINES_SCHEMA, landing)
    log_streams.start_running_counts(spark, landing, table, checkpoint).awaitTermination()
    for rows in arrivals[1:]:
        _land(spark, rows, LOG_LINES_SCHEMA, landing)
    log_streams.start_running_counts(spark, landing, table, checkpoint).awaitTermination()
    counts = {r["log_level"]: r["event_count"] for r in log_streams.latest_per_key(spark, table, "log_level").collect()}
    assert counts == {"INFO": 5, "ERROR": 1, "WARN": 1}
