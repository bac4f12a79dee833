"""Application log analytics: line parsing, rejects, event marts, and the incremental high-water-mark load.

A line parses when, stripped of outer whitespace, it starts with ``YYYY-MM-DD HH:MM:SS``, one space, a level word,
one space and a non-empty message. Ids come from the first ``user_id=<digits>`` / ``product_id=<digits>`` in the
message (also inside longer tokens such as ``session_user_id=``); every such token is then removed from the
message. Parsing is pure column expressions, so it runs in whole-stage code generation for batch and stream alike.

Incremental loading keeps one high-water mark per host (the folder before the first ``/`` of the log file). A run
handles one arrival; a row is appended when its time is strictly after the host's mark, and the mark then becomes
the largest time seen. Replaying all runs at once needs no loop: the mark before an arrival is the running maximum
of the per-arrival maxima before it, computed over one small row per (host, arrival).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import split_host, strip_outer
from quarry.sources.tables import read_table

# Stripped line: "YYYY-MM-DD HH:MM:SS", one space, a level of letters, digits or underscores, one space, the rest.
TIME_TEXT_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"
LEVEL_PATTERN = "^[\\p{L}\\p{N}_]+\\z"
USER_TOKEN = "user_id=([0-9]+)"
PRODUCT_TOKEN = "product_id=([0-9]+)"
REJECTION_REASON = "unparseable_log_line"

DEFAULT_MARK = dt.datetime(2025, 7, 1)

PARSED_COLUMNS = ("log_file", "line_number", "log_time", "log_level", "message", "user_id", "product_id")


def parse_columns(value: Column) -> dict[str, Column]:
    """Column expressions for a raw line: ``matched`` and the parsed fields (meaningful when matched).

    The stripped line is split at its first three single spaces into date, clock, level and the rest, so the only
    regular expressions are a check of the 19 time characters and of the level word; the cast to a timestamp
    rejects impossible times.
    """
    line = strip_outer(value)
    return _fields(line, F.split(line, " ", 4))


def _id_in(message: Column, token: str) -> Column:
    """The first id that ``token`` finds; null when there is none or it does not fit a bigint."""
    # Casting the empty text of a missing id would raise and catch an error for each such line.
    return F.nullif(F.regexp_extract(message, token, 1), F.lit("")).try_cast("bigint")


def _fields(line: Column, parts: Column) -> dict[str, Column]:
    date, clock, level, message = (F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3, 4))
    head = F.concat(date, F.lit(" "), clock)
    matched = (F.size(parts) == 4) & head.rlike(TIME_TEXT_PATTERN) & level.rlike(LEVEL_PATTERN)
    ts = head.try_cast("timestamp_ntz")
    log_time = F.when(ts.isNull(), F.raise_error(F.concat(F.lit("impossible log time: "), head))).otherwise(ts)
    without_ids = F.regexp_replace(F.regexp_replace(message, "user_id=[0-9]+", ""), "product_id=[0-9]+", "")
    cleaned = strip_outer(F.when(message.contains("_id="), without_ids).otherwise(message))
    return {
        "line": line,
        "matched": F.coalesce(matched, F.lit(False)),
        "log_time": log_time,
        "log_level": F.upper(level),
        "message": cleaned,
        "user_id": _id_in(message, USER_TOKEN),
        "product_id": _id_in(message, PRODUCT_TOKEN),
    }


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed events of the lines that match, one row per input row; ``keep`` carries extra input columns."""
    cols = parse_columns(F.col("value"))
    # The time is checked in the filter, so an impossible one fails the query even if no later step uses the time.
    matched = lines.where(F.when(cols["matched"], cols["log_time"].isNotNull()).otherwise(False))
    return matched.select(
        "log_file",
        "line_number",
        cols["log_time"].alias("log_time"),
        cols["log_level"].alias("log_level"),
        cols["message"].alias("message"),
        cols["user_id"].alias("user_id"),
        cols["product_id"].alias("product_id"),
        *keep,
    )


def reject_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse (blank ones included) with their position and the rejection reason."""
    cols = parse_columns(F.col("value"))
    return lines.where(~cols["matched"]).select(
        "log_file", "line_number", cols["line"].alias("raw_line"), F.lit(REJECTION_REASON).alias("rejection_reason")
    )


def tag_lines(lines: DataFrame) -> DataFrame:
    """All lines with their parsed fields and whether they ``matched``: :func:`parse_lines` and :func:`reject_lines` in one
    pass, for callers that keep the result. An impossible time fails the query.

    Log text compresses so well that a few small files can hold very many lines, so lines that would leave cores idle are
    spread first. Each step is a column of its own, so it runs once per line.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        lines = lines.repartition(2 * cores, "log_file", "line_number")
    steps = lines.withColumn("line", strip_outer("value")).withColumn("parts", F.split("line", " ", 4))
    cols = _fields(F.col("line"), F.col("parts"))
    steps = steps.withColumn("matched", cols["matched"])
    return steps.select(
        "log_file", "line_number", F.when(F.col("matched"), cols["log_time"]).alias("log_time"),
        *[cols[c].alias(c) for c in ("log_level", "message", "user_id", "product_id")], "arrived_at", "matched",
        F.when(~F.col("matched"), F.col("line")).alias("raw_line"))


def level_counts(events: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Event count per level, most frequent first. ``totals``: the same rows in any order, if the caller has them already."""
    if totals is None:
        totals = events.groupBy("log_level").agg(F.count(F.lit(1)).alias("event_count"))
    return totals.orderBy(F.col("event_count").desc(), F.col("log_level").asc())


def activity_by(events: DataFrame, key: str, totals: DataFrame | None = None) -> DataFrame:
    """Per non-null ``key``: event count and first and last event time, busiest first. ``totals``: the same rows in any
    order, if the caller has them already."""
    if totals is None:
        totals = events.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("event_count"),
            F.min("log_time").alias("first_seen"),
            F.max("log_time").alias("last_seen"),
        )
    return totals.orderBy(F.col("event_count").desc(), F.col(key).asc())


def daily_level_counts(events: DataFrame) -> DataFrame:
    return events.groupBy(F.to_date("log_time").alias("log_date"), "log_level").agg(
        F.count(F.lit(1)).alias("event_count")
    )


def daily_active_users(events: DataFrame, relative_error: float | None = None) -> DataFrame:
    """Distinct users per day.

    By default the count is exact: a two-phase distinct aggregation shuffles one row per (day, user) and map-side
    pre-aggregation collapses a very active user before the shuffle. A HyperLogLog++ sketch (``relative_error``)
    keeps memory per day constant instead, but guaranteeing a 5% bound on every day needs a standard error near
    1%, whose sketches (about 13 KB per day per task) cost more than the exact pairs at these cardinalities.
    """
    users = events.where(F.col("user_id").isNotNull()).groupBy(F.to_date("log_time").alias("log_date"))
    if relative_error is None:
        return users.agg(F.count_distinct("user_id").alias("active_users"))
    return users.agg(F.approx_count_distinct("user_id", relative_error).alias("active_users"))


def start_of_hour(ts: Column) -> Column:
    """The hour a zone-free timestamp falls in, still zone-free (``date_trunc`` would go through the session zone)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_error_share(events: DataFrame, error_levels: tuple[str, ...] = ("ERROR",)) -> DataFrame:
    """Per host and hour: events, error events and their share, to spot failing nodes.

    Partial aggregation collapses a busy host's hour on each task before the shuffle.
    """
    return (
        events.groupBy(split_host("log_file").alias("host"), start_of_hour(F.col("log_time")).alias("log_hour"))
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(F.col("log_level").isin(list(error_levels))).alias("error_count"),
        )
        .withColumn("error_share", F.col("error_count") / F.col("event_count"))
    )


def mark_literal(mark: dt.datetime | None) -> Column:
    """A zone-free timestamp literal. Built from ISO text, so neither the Python process's zone nor the session
    zone can shift it."""
    if mark is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(mark.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def after_mark(events: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Events strictly after ``mark``; all events when there is no mark."""
    if mark is None:
        return events
    return events.where(F.col("log_time") > mark_literal(mark))


def next_mark(events: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """One row ``last_log_time``: the largest time after ``mark``, or ``mark`` itself when there is none."""
    newest = after_mark(events, mark).agg(F.max("log_time").alias("newest"))
    return newest.select(F.coalesce(F.col("newest"), mark_literal(mark)).alias("last_log_time"))


def marks_before_each_arrival(events: DataFrame, host: Column) -> DataFrame:
    """``(host, arrived_at, arrival_max, prior_mark)``: the newest time of each arrival of a host, and the host's high-water
    mark before it.

    One row per (host, arrival) is aggregated first; the running maximum then runs over those small rows only.
    """
    per_arrival = events.groupBy(host.alias("host"), "arrived_at").agg(F.max("log_time").alias("arrival_max"))
    earlier = Window.partitionBy("host").orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    return per_arrival.select("host", "arrived_at", "arrival_max", F.max("arrival_max").over(earlier).alias("prior_mark"))


def incremental_appends(events: DataFrame, start_marks: DataFrame | None = None, arrival_marks: DataFrame | None = None) -> DataFrame:
    """Rows each per-host incremental run appends, for every arrival at once.

    ``events`` are parsed rows carrying ``arrived_at``. ``start_marks`` optionally gives ``(host, last_log_time)``
    saved by earlier runs, and ``last_arrival`` and ``mark_before`` for lines of an arrival that an earlier run has
    begun (see :mod:`quarry.plans.log_load`). A row is kept when its time is after both the saved mark and every time
    of its host's earlier arrivals; rows of one arrival are not compared with each other. ``arrival_marks``: the result of
    :func:`marks_before_each_arrival` for ``events``, if the caller has it already.
    """
    with_host = events.withColumn("host", split_host("log_file"))
    marks = marks_before_each_arrival(with_host, F.col("host")) if arrival_marks is None else arrival_marks
    joined = with_host.join(marks, ["host", "arrived_at"], "left")
    mark = F.col("prior_mark")
    if start_marks is not None:
        joined = joined.join(start_marks, "host", "left")
        begun = F.col("arrived_at") <= F.col("last_arrival")
        mark = F.greatest(F.col("prior_mark"), F.when(begun, F.col("mark_before")).otherwise(F.col("last_log_time")))
    return joined.where(mark.isNull() | (F.col("log_time") > mark)).select(*PARSED_COLUMNS, "arrived_at")


# ---------------------------------------------------------------------------------------------------------------
# Queries over the stored app_log_lines table


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "app_log_lines")


def log_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed application log events: time, level, message and ids."""
    return parse_lines(_lines(spark, source_dir))


def log_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log lines that do not parse, with their position."""
    return reject_lines(_lines(spark, source_dir))


def log_level_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per level, most frequent first."""
    return level_counts(parse_lines(_lines(spark, source_dir)))


def log_user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: event count and first and last event times."""
    return activity_by(parse_lines(_lines(spark, source_dir)), "user_id")


def log_product_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: event count and first and last event times."""
    return activity_by(parse_lines(_lines(spark, source_dir)), "product_id")


def log_daily_level_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per calendar day and level."""
    return daily_level_counts(parse_lines(_lines(spark, source_dir)))


def log_daily_active_users_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users per day (exact by default)."""
    return daily_active_users(parse_lines(_lines(spark, source_dir)))


def log_hourly_error_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per host and hour: events, error events and their share."""
    return hourly_error_share(parse_lines(_lines(spark, source_dir)))


def log_incremental_filter(spark: SparkSession, source_dir: str, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """Events strictly after a saved high-water mark."""
    return after_mark(parse_lines(_lines(spark, source_dir)), mark)


def log_watermark_advance(spark: SparkSession, source_dir: str, mark: dt.datetime | None = None) -> DataFrame:
    """The next high-water mark after loading events past the current one."""
    return next_mark(parse_lines(_lines(spark, source_dir)), mark)


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over app_log_lines

_WS = (
    "[\\t\\n\\x0b\\f\\r\\x1c-\\x20\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}"
    "\\x{3000}]"
)
_LINE_RE2 = "^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) ([\\pL\\pN_]+) ((?s:.+))$"

LOG_PARSED_SQL = f"""
WITH stripped AS (
    SELECT log_file, line_number, arrived_at, regexp_replace(value, '^{_WS}+|{_WS}+$', '', 'g') AS line
    FROM app_log_lines
), parsed AS (
    SELECT log_file, line_number, arrived_at,
           CAST(regexp_extract(line, '{_LINE_RE2}', 1) AS TIMESTAMP) AS log_time,
           upper(regexp_extract(line, '{_LINE_RE2}', 2)) AS log_level,
           regexp_extract(line, '{_LINE_RE2}', 3) AS raw_message
    FROM stripped WHERE regexp_matches(line, '{_LINE_RE2}')
), events AS (
    SELECT log_file, line_number, log_time, log_level,
           regexp_replace(regexp_replace(regexp_replace(raw_message, 'user_id=[0-9]+', '', 'g'),
               'product_id=[0-9]+', '', 'g'), '^{_WS}+|{_WS}+$', '', 'g') AS message,
           TRY_CAST(NULLIF(regexp_extract(raw_message, 'user_id=([0-9]+)', 1), '') AS BIGINT) AS user_id,
           TRY_CAST(NULLIF(regexp_extract(raw_message, 'product_id=([0-9]+)', 1), '') AS BIGINT) AS product_id,
           arrived_at
    FROM parsed
)
"""
LOG_PARSE_SQL = LOG_PARSED_SQL + "SELECT * EXCLUDE (arrived_at) FROM events"
LOG_REJECTS_SQL = f"""
SELECT log_file, line_number, regexp_replace(value, '^{_WS}+|{_WS}+$', '', 'g') AS raw_line,
       'unparseable_log_line' AS rejection_reason
FROM app_log_lines
WHERE NOT regexp_matches(regexp_replace(value, '^{_WS}+|{_WS}+$', '', 'g'), '{_LINE_RE2}')
"""
LOG_LEVEL_COUNTS_SQL = LOG_PARSED_SQL + """
SELECT log_level, count(*) AS event_count FROM events GROUP BY log_level ORDER BY event_count DESC, log_level
"""
LOG_USER_ACTIVITY_SQL = LOG_PARSED_SQL + """
SELECT user_id, count(*) AS event_count, min(log_time) AS first_seen, max(log_time) AS last_seen
FROM events WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY event_count DESC, user_id
"""
LOG_PRODUCT_EVENTS_SQL = LOG_PARSED_SQL + """
SELECT product_id, count(*) AS event_count, min(log_time) AS first_seen, max(log_time) AS last_seen
FROM events WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY event_count DESC, product_id
"""
LOG_DAILY_LEVEL_COUNTS_SQL = LOG_PARSED_SQL + """
SELECT CAST(log_time AS DATE) AS log_date, log_level, count(*) AS event_count FROM events GROUP BY 1, 2
"""
LOG_DAILY_ACTIVE_USERS_SQL = LOG_PARSED_SQL + """
SELECT CAST(log_time AS DATE) AS log_date, count(DISTINCT user_id) AS active_users
FROM events WHERE user_id IS NOT NULL GROUP BY 1
"""
LOG_HOURLY_ERROR_RATE_SQL = LOG_PARSED_SQL + """
SELECT split_part(log_file, '/', 1) AS host, date_trunc('hour', log_time) AS log_hour, count(*) AS event_count,
       count(*) FILTER (WHERE log_level = 'ERROR') AS error_count,
       count(*) FILTER (WHERE log_level = 'ERROR') / count(*) AS error_share
FROM events GROUP BY 1, 2
"""
LOG_INCREMENTAL_FILTER_SQL = LOG_PARSED_SQL + """
SELECT * EXCLUDE (arrived_at) FROM events WHERE log_time > TIMESTAMP '2025-07-01 00:00:00'
"""
LOG_WATERMARK_ADVANCE_SQL = LOG_PARSED_SQL + "SELECT max(log_time) AS last_log_time FROM events"
LOG_INCREMENTAL_LOAD_SQL = LOG_PARSED_SQL + """
, per_arrival AS (
    SELECT split_part(log_file, '/', 1) AS host, arrived_at, max(log_time) AS arrival_max
    FROM events GROUP BY 1, 2
), marks AS (
    SELECT host, arrived_at,
           max(arrival_max) OVER (PARTITION BY host ORDER BY arrived_at
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mark
    FROM per_arrival
)
SELECT e.log_file, e.line_number, e.log_time, e.log_level, e.message, e.user_id, e.product_id, e.arrived_at
FROM events e JOIN marks m ON split_part(e.log_file, '/', 1) = m.host AND e.arrived_at = m.arrived_at
WHERE m.prior_mark IS NULL OR e.log_time > m.prior_mark
"""
