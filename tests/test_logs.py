"""Log parsing, marts and the incremental load against reference SQL and hand-built lines."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.plans import log_load, logs

CASES = [
    (logs.log_parse, logs.LOG_PARSE_SQL, False),
    (logs.log_rejects, logs.LOG_REJECTS_SQL, False),
    (logs.log_level_counts, logs.LOG_LEVEL_COUNTS_SQL, (0, 1)),
    (logs.log_user_activity, logs.LOG_USER_ACTIVITY_SQL, (0, 1)),
    (logs.log_product_events, logs.LOG_PRODUCT_EVENTS_SQL, (0, 1)),
    (logs.log_daily_level_counts, logs.LOG_DAILY_LEVEL_COUNTS_SQL, False),
    (logs.log_daily_active_users_approx, logs.LOG_DAILY_ACTIVE_USERS_SQL, False),
    (logs.log_incremental_filter, logs.LOG_INCREMENTAL_FILTER_SQL, False),
    (logs.log_watermark_advance, logs.LOG_WATERMARK_ADVANCE_SQL, False),
    (log_load.log_incremental_load, logs.LOG_INCREMENTAL_LOAD_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, matches_sql, query, sql, ordered):
    matches_sql(query(spark, medium_dir), medium_dir, sql, ordered)


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, matches_sql, query, sql, ordered):
    matches_sql(query(spark, odd_dir), odd_dir, sql, ordered)


def _lines(spark, values, files=None):
    files = files or ["node-001/app-20250110-10.log"] * len(values)
    rows = [(f, i + 1, v, dt.datetime(2025, 1, 10, 11)) for i, (f, v) in enumerate(zip(files, values))]
    return spark.createDataFrame(rows, "log_file string, line_number bigint, value string, arrived_at timestamp_ntz")


def test_parse_edge_cases(spark):
    lines = _lines(
        spark,
        [
            "2025-01-10 10:00:01 INFO Login ok user_id=101",
            "\t 2025-01-10 10:05:15 error Payment failed user_id=102 product_id=7 \r",
            "2025-01-10 10:06:00 WARN Two users user_id=5 user_id=6 session_user_id=9",
            "2025-01-10 10:07:00 INFO Huge id user_id=123456789012345678901234",
            "2025-01-10T10:08:00 INFO wrong separator",
            "[2025-01-10 10:09:00] INFO bracketed",
            "2025-01-10 10:10:00 INFO",
            "",
            "   ",
            "2025-01-10 10:11:00 Info  spaced   message  ",
        ],
    )
    parsed = {r["line_number"]: r for r in logs.parse_lines(lines).collect()}
    assert sorted(parsed) == [1, 2, 3, 4, 10]
    assert parsed[1]["user_id"] == 101 and parsed[1]["message"] == "Login ok"
    assert parsed[2]["log_level"] == "ERROR" and parsed[2]["product_id"] == 7
    assert parsed[2]["message"] == "Payment failed"
    assert parsed[3]["user_id"] == 5 and parsed[3]["message"] == "Two users   session_"
    assert parsed[4]["user_id"] is None
    assert parsed[10]["log_level"] == "INFO" and parsed[10]["message"] == "spaced   message"
    rejected = {r["line_number"]: r for r in logs.reject_lines(lines).collect()}
    assert sorted(rejected) == [5, 6, 7, 8, 9]
    assert rejected[9]["raw_line"] == ""
    assert {r["rejection_reason"] for r in rejected.values()} == {"unparseable_log_line"}


def test_impossible_time_fails_the_run(spark):
    lines = _lines(spark, ["2025-02-30 10:00:00 INFO impossible day"])
    with pytest.raises(Exception, match="impossible log time"):
        logs.parse_lines(lines).collect()


def test_incremental_appends_match_sequential_runs(spark):
    # Two hosts, three arrivals; host a has a late row and a row exactly at the mark.
    rows = [
        ("a/x.log", 1, "2025-01-10 10:00:00 INFO one", dt.datetime(2025, 1, 10, 11)),
        ("a/x.log", 2, "2025-01-10 10:30:00 INFO two", dt.datetime(2025, 1, 10, 11)),
        ("a/y.log", 1, "2025-01-10 10:30:00 INFO at mark", dt.datetime(2025, 1, 10, 12)),
        ("a/y.log", 2, "2025-01-10 09:00:00 INFO late", dt.datetime(2025, 1, 10, 12)),
        ("a/y.log", 3, "2025-01-10 11:00:00 INFO new", dt.datetime(2025, 1, 10, 12)),
        ("b/z.log", 1, "2025-01-10 08:00:00 INFO other host", dt.datetime(2025, 1, 10, 12)),
        ("a/w.log", 1, "2025-01-10 10:45:00 INFO before mark", dt.datetime(2025, 1, 10, 13)),
        ("a/w.log", 2, "2025-01-10 11:00:01 INFO after", dt.datetime(2025, 1, 10, 13)),
    ]
    lines = spark.createDataFrame(rows, "log_file string, line_number bigint, value string, arrived_at timestamp_ntz")
    appended = logs.incremental_appends(logs.parse_lines(lines, keep=("arrived_at",)))
    got = sorted((r["log_file"], r["line_number"]) for r in appended.collect())
    assert got == [("a/w.log", 2), ("a/x.log", 1), ("a/x.log", 2), ("a/y.log", 3), ("b/z.log", 1)]


def test_watermark_advance_keeps_mark_when_nothing_is_new(spark):
    lines = _lines(spark, ["2025-01-10 10:00:01 INFO a"])
    events = logs.parse_lines(lines)
    later = dt.datetime(2025, 2, 1)
    assert logs.next_mark(events, later).collect()[0]["last_log_time"] == later
    assert logs.next_mark(events, None).collect()[0]["last_log_time"] == dt.datetime(2025, 1, 10, 10, 0, 1)


def test_sketch_estimates_stay_within_five_percent_on_busy_days(spark):
    # Below about a hundred users a one-user miss already exceeds 5%, which is why exact counting is the default.
    from pyspark.sql import functions as F

    sizes = {dt.date(2025, 1, 1): 150, dt.date(2025, 1, 2): 800, dt.date(2025, 1, 3): 5000}
    frames = [
        spark.range(n * 3).select(
            F.lit(dt.datetime.combine(day, dt.time(12))).cast("timestamp_ntz").alias("log_time"),
            (F.col("id") % n + 10_000).alias("user_id"),
        )
        for day, n in sizes.items()
    ]
    events = frames[0].unionByName(frames[1]).unionByName(frames[2])
    approx = {r["log_date"]: r["active_users"] for r in logs.daily_active_users(events, 0.01).collect()}
    exact = {r["log_date"]: r["active_users"] for r in logs.daily_active_users(events).collect()}
    assert exact == sizes
    assert all(abs(approx[d] - n) <= 0.05 * n for d, n in sizes.items())


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_hourly_error_rate_matches_reference_sql(spark, request, matches_sql, which):
    source_dir = request.getfixturevalue(which)
    matches_sql(logs.log_hourly_error_rate(spark, source_dir), source_dir, logs.LOG_HOURLY_ERROR_RATE_SQL)


def test_mark_does_not_move_with_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        (row,) = spark.range(1).select(logs.mark_literal(dt.datetime(2025, 7, 1)).alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["m"] == dt.datetime(2025, 7, 1)


def test_missing_and_oversized_ids_are_null_and_a_missing_one_is_never_cast(spark):
    texts = ["no ids", "user_id=", "user_id=007 product_id=99999999999999999999", "product_id=5 user_id=x user_id=3 user_id=4"]
    lines = spark.createDataFrame(
        [("a/1.log", n, f"2025-01-10 10:00:00 INFO {text}", None) for n, text in enumerate(texts)],
        "log_file string, line_number bigint, value string, arrived_at timestamp_ntz")
    for parsed in (logs.parse_lines(lines), logs.tag_lines(lines)):
        ids = parsed.select("line_number", "user_id", "product_id")
        assert sorted(map(tuple, ids.collect())) == [(0, None, None), (1, None, None), (2, 7, None), (3, 3, 5)]
        assert "try_cast(regexp_extract" not in parsed._jdf.queryExecution().analyzed().toString()
