"""Hours in which a host that usually logs was silent, to spot outages and stopped hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import split_host
from quarry.plans.logs import LOG_PARSED_SQL, parse_lines, start_of_hour
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import read_table

USUAL_SHARE = 0.5  # of the hours from a host's first one on, in which it must have lines

def silent_hours(events: DataFrame, usual_share: float = USUAL_SHARE) -> DataFrame:
    """``host`` and ``silent_hour`` for each hour without events of each host that usually logs.

    A host's span runs from its first hour with events to the last hour of any host. Events are reduced to one row per
    host and hour before a host's rows meet, so a busy host costs no more than a quiet one; gaps then lie between an hour
    and the next one with events.
    """
    ensure_checkpoint_dir(events.sparkSession)
    one_hour = F.expr("interval 1 hour")
    hours = events.select(split_host("log_file").alias("host"), start_of_hour(F.col("log_time")).alias("hour")).distinct().checkpoint()
    end = hours.agg(F.max("hour").cast("string")).first()[0]
    after_end = F.lit(end).cast("timestamp_ntz") + one_hour
    host = Window.partitionBy("host")
    span = F.timestamp_diff("HOUR", F.min("hour").over(host), after_end)
    return (
        hours.select("host", "hour", F.coalesce(F.lead("hour").over(host.orderBy("hour")), after_end).alias("next_hour"),
                     (F.count("*").over(host) >= usual_share * span).alias("usual"))
        .where(F.col("usual") & (F.col("next_hour") > F.col("hour") + one_hour))
        .select("host", F.explode(F.sequence(F.col("hour") + one_hour, F.col("next_hour") - one_hour, one_hour)).alias("silent_hour"))
    )


def log_host_silent_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours without parsed lines of hosts that usually log, over both log tables."""
    columns = ("log_file", "line_number", "value", "arrived_at")
    lines = [read_table(spark, source_dir, name).select(*columns) for name in ("app_log_lines", "service_log_lines")]
    return silent_hours(parse_lines(lines[0].union(lines[1])))


# Reference SQL (DuckDB dialect)
LOG_HOST_SILENT_HOURS_SQL = LOG_PARSED_SQL.replace(
    "FROM app_log_lines", "FROM (SELECT log_file, line_number, arrived_at, value FROM app_log_lines UNION ALL "
    "SELECT log_file, line_number, arrived_at, value FROM service_log_lines)") + """
, hours AS (SELECT DISTINCT split_part(log_file, '/', 1) AS host, date_trunc('hour', log_time) AS hour FROM events)
, spans AS (SELECT host, min(hour) AS first_hour, count(*) AS busy, (SELECT max(hour) FROM hours) AS last_hour FROM hours GROUP BY host)
SELECT host, silent_hour
FROM (SELECT host, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS silent_hour FROM spans
      WHERE busy >= 0.5 * (date_diff('hour', first_hour, last_hour) + 1)) AS span
WHERE NOT EXISTS (SELECT 1 FROM hours WHERE hours.host = span.host AND hours.hour = silent_hour)
"""
