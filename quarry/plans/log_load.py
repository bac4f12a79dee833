"""The incremental log load as a job: one run per arrival (or per stream micro-batch).

A run parses its lines, appends the events that are newer than their host's saved mark, stores its rejected lines,
replaces the level, user and product marts, and only then saves the marks. The marts cover the run's own new rows or, if
asked, all rows that were ever appended: each run stores its own totals, and cumulative marts add these up.

Events, rejects, totals and marks have one partition per run, and a run starts from the marks of the run before it. So
repeating any run, a failed one or one that others have followed, gives the same tables as running it once.

A host's mark also tells when its latest lines arrived and what its mark was before them. Lines of one arrival are not
compared with each other, so the rest of an arrival may come with a later run. A run reads the marks of one earlier run:
one row per host, however many runs came before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import split_host
from quarry.plans.logs import (
    LOG_INCREMENTAL_LOAD_SQL,
    PARSED_COLUMNS,
    REJECTION_REASON,
    activity_by,
    incremental_appends,
    level_counts,
    marks_before_each_arrival,
    parse_lines,
    tag_lines,
)
from quarry.session import default_output_root, fresh_location
from quarry.sinks.runs import RUN_COLUMN, read_run, read_runs, write_run
from quarry.sinks.tables import replace_table
from quarry.sources.tables import read_table

EVENTS = "events"
REJECTED = "rejected_lines"
MARKS = "marks"
TOTALS = "run_totals"
MARTS = {"log_level_counts": "log_level", "user_activity": "user_id", "product_events": "product_id"}
MART_TABLES = {"log_level_counts": "level_counts", "user_activity": "user_activity", "product_events": "product_events"}


def saved_marks(spark: SparkSession, root: str, before_run: int) -> DataFrame | None:
    """``(host, last_log_time, last_arrival, mark_before)`` after the last run before ``before_run``; None before the
    first run. ``mark_before`` is the host's mark without the lines that arrived at ``last_arrival``."""
    earlier = read_runs(spark, f"{root}/{MARKS}", before=before_run)
    last = None if earlier is None else earlier.agg(F.max(RUN_COLUMN)).first()[0]
    return None if last is None else earlier.where(F.col(RUN_COLUMN) == last).drop(RUN_COLUMN)


def next_run_id(spark: SparkSession, root: str) -> int:
    """The number after that of the last run under ``root`` that stored anything; 0 before the first one."""
    stored = [read_runs(spark, f"{root}/{table}") for table in (EVENTS, REJECTED, MARKS)]
    last = [rows.agg(F.max(RUN_COLUMN)).first()[0] for rows in stored if rows is not None]
    return max([-1, *(run for run in last if run is not None)]) + 1


def run_totals(events: DataFrame) -> DataFrame:
    """Events and first and last time per level, user and product, as ``(mart, item, event_count, first_seen, last_seen)``."""
    keys = F.array(*[F.struct(F.lit(mart).alias("mart"), F.col(column).cast("string").alias("item")) for mart, column in MARTS.items()])
    return (events.select("log_time", F.inline(keys)).where("item is not null").groupBy("mart", "item")
            .agg(F.count("*").alias("event_count"), F.min("log_time").alias("first_seen"), F.max("log_time").alias("last_seen")))


def cumulative_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals of all runs under ``root`` added up, in the columns of :func:`run_totals`."""
    return read_runs(spark, f"{root}/{TOTALS}").groupBy("mart", "item").agg(
        F.sum("event_count").alias("event_count"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def _mart_rows(totals: DataFrame, mart: str) -> DataFrame:
    """The rows of one mart in ``totals``, in the columns of its table."""
    column = MARTS[mart]
    rows = totals.where(F.col("mart") == mart)
    if column == "log_level":
        return rows.select(F.col("item").alias(column), "event_count")
    return rows.select(F.col("item").cast("bigint").alias(column), "event_count", "first_seen", "last_seen")


def replace_marts(new_rows: DataFrame, totals: DataFrame, root: str) -> None:
    """Replace the marts with those of ``new_rows``, taken from their ``totals`` (see :func:`run_totals`)."""
    totals = totals.persist()  # sorting a mart reads its rows twice
    try:
        replace_table(level_counts(new_rows, _mart_rows(totals, "log_level_counts")), f"{root}/level_counts")
        replace_table(activity_by(new_rows, "user_id", _mart_rows(totals, "user_activity")), f"{root}/user_activity")
        replace_table(activity_by(new_rows, "product_id", _mart_rows(totals, "product_events")), f"{root}/product_events")
    finally:
        totals.unpersist()


def next_marks(arrivals: DataFrame, marks: DataFrame | None) -> DataFrame:
    """The marks after ``arrivals`` (see :func:`quarry.plans.logs.marks_before_each_arrival`), in the columns of
    :func:`saved_marks`."""
    times = arrivals.select("host", "arrived_at", F.col("arrival_max").alias("newest"))
    if marks is not None:
        times = times.union(marks.select("host", "last_arrival", "last_log_time")).union(
            marks.where("mark_before is not null").select("host", F.lit(None).cast("timestamp_ntz"), "mark_before"))
    last_arrival = F.max("arrived_at").over(Window.partitionBy("host"))
    earlier = F.col("arrived_at").isNull() | (F.col("arrived_at") < F.col("last_arrival"))
    return times.where("host is not null").withColumn("last_arrival", last_arrival).groupBy("host").agg(
        F.max("newest").alias("last_log_time"), F.max("last_arrival").alias("last_arrival"),
        F.max(F.when(earlier, F.col("newest"))).alias("mark_before"))


def load_increment(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    run_id: int,
    use_state: bool = True,
    dry_run: bool = False,
    after_append: Callable[[int], None] | None = None,
    cumulative: bool = False,
) -> DataFrame:
    """Run the load for ``lines`` (columns ``log_file, line_number, value, arrived_at``) as run ``run_id``.

    Runs must be numbered in arrival order; one arrival may be cut over several runs. With ``use_state=False`` the saved
    marks are neither read nor changed (every new row is appended, still ordered by arrival within the run).
    With ``cumulative``, the marts cover all runs instead of this one. ``after_append`` is called between the append and the mark write. Returns the rows this run appended.
    """
    marks = saved_marks(spark, root, run_id) if use_state else None
    if dry_run:
        return incremental_appends(parse_lines(lines, keep=("arrived_at",)), marks)
    # Every table below needs the parsed lines, so they are kept until all are written.
    parsed = tag_lines(lines).persist()
    events = parsed.where("matched").select(*PARSED_COLUMNS, "arrived_at")
    arrival_marks = marks_before_each_arrival(events, split_host("log_file")).persist()
    try:
        arrival_marks.count()  # once its size is known, Spark can join this small table without moving the events
        appended = incremental_appends(events, marks, arrival_marks)
        write_run(appended, f"{root}/{EVENTS}", run_id)
        rejected = parsed.where("not matched").select("log_file", "line_number", "raw_line", F.lit(REJECTION_REASON).alias("rejection_reason"))
        write_run(rejected, f"{root}/{REJECTED}", run_id)
        new_rows = read_run(spark, f"{root}/{EVENTS}", run_id, appended.schema)
        totals = run_totals(new_rows)
        write_run(totals, f"{root}/{TOTALS}", run_id)
        if cumulative:
            for mart in MARTS:
                replace_table(_mart_rows(cumulative_totals(spark, root), mart), f"{root}/{MART_TABLES[mart]}")
        else:
            replace_marts(new_rows, read_run(spark, f"{root}/{TOTALS}", run_id, totals.schema), root)
        if after_append is not None:
            after_append(run_id)
        if use_state:
            write_run(next_marks(arrival_marks, marks), f"{root}/{MARKS}", run_id)
    finally:
        arrival_marks.unpersist()
        parsed.unpersist()
    return new_rows


def appended_events(spark: SparkSession, root: str) -> DataFrame:
    """Every row appended so far, across runs."""
    return spark.read.parquet(f"{root}/{EVENTS}").select(*PARSED_COLUMNS, "arrived_at")


def log_incremental_load(spark: SparkSession, source_dir: str, root: str | None = None, run_id: int | None = None,
                         use_state: bool = True, dry_run: bool = False) -> DataFrame:
    """Load the stored log lines as one run into the tables under ``root`` (a new folder by default) and return the
    events that the run appends. ``run_id``: the next free number by default."""
    root = root or fresh_location(default_output_root(spark), "log-load")
    run_id = next_run_id(spark, root) if run_id is None else run_id
    return load_increment(spark, read_table(spark, source_dir, "app_log_lines"), root, run_id, use_state, dry_run)


def log_marts_cumulative(spark: SparkSession, source_dir: str, root: str | None = None, run_id: int | None = None) -> DataFrame:
    """Load the stored log lines as one run, and return the level, user and product marts over all runs so far."""
    root = root or fresh_location(default_output_root(spark), "log-load")
    run_id = next_run_id(spark, root) if run_id is None else run_id
    load_increment(spark, read_table(spark, source_dir, "app_log_lines"), root, run_id, cumulative=True)
    return cumulative_totals(spark, root)


# Reference SQL (DuckDB dialect)
LOG_MARTS_CUMULATIVE_SQL = f"WITH appended AS ({LOG_INCREMENTAL_LOAD_SQL})" + " UNION ALL ".join(
    f"""
SELECT '{mart}' AS mart, CAST({column} AS VARCHAR) AS item, count(*) AS event_count, min(log_time) AS first_seen, max(log_time) AS last_seen
FROM appended WHERE {column} IS NOT NULL GROUP BY ALL""" for mart, column in MARTS.items())
