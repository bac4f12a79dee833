"""Weather API responses: validate each stored payload, flatten current weather, and append new observations.

Each request is one run. A response is unusable at its first violation: a non-2xx status, a body that is not a JSON
object, no ``current_weather`` object, missing required fields (an explicit null counts as present), or a time that
is not a date-time. Valid responses give one row each. The weather table only grows: a rerun appends only request
ids the table does not already hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import timestamp_or_null
from quarry.operators.quality import DataQualityError, raise_if_rows
from quarry.session import default_output_root, ensure_checkpoint_dir
from quarry.sinks.tables import append_table, read_back, table_exists
from quarry.sources.http import DEFAULT_TIMEOUT_SECONDS, Transport, failed_responses, fetch, urllib_transport
from quarry.sources.tables import read_table

# Fields required inside current_weather, in sorted order.
REQUIRED_FIELDS = ("temperature", "time", "winddirection", "windspeed")

OBSERVATION_COLUMNS = ("request_id", "requested_at", "temperature", "windspeed", "winddirection", "observation_time")


def distinct_requests(calls: DataFrame) -> DataFrame:
    """One row per request id (rows sharing an id are copies)."""
    return calls.dropDuplicates(["request_id"])


def classify(calls: DataFrame) -> DataFrame:
    """Add ``violation`` (null when usable), ``missing_fields`` and the ``current_weather`` VARIANT value."""
    body = F.try_parse_json("body")
    is_object = F.try_variant_get(body, "$", "map<string,variant>").isNotNull()
    current = F.try_variant_get(body, "$.current_weather", "variant")
    current_keys = F.map_keys(F.try_variant_get(body, "$.current_weather", "map<string,variant>"))
    missing = F.array_sort(F.array_except(F.array(*[F.lit(k) for k in REQUIRED_FIELDS]), current_keys))
    time_text = F.try_variant_get(body, "$.current_weather.time", "string")
    status_ok = (F.col("http_status") >= 200) & (F.col("http_status") <= 299)
    violation = (
        F.when(~F.coalesce(status_ok, F.lit(False)), F.lit("http_error"))
        .when(F.col("body").isNull() | ~F.coalesce(is_object, F.lit(False)), F.lit("invalid_json"))
        .when(current_keys.isNull(), F.lit("missing_current_weather"))
        .when(F.size(missing) > 0, F.lit("missing_fields"))
        .when(time_text.isNotNull() & timestamp_or_null(time_text).isNull(), F.lit("bad_time"))
    )
    return calls.select(
        "*",
        violation.alias("violation"),
        F.when(violation == "missing_fields", missing).otherwise(F.array().cast("array<string>")).alias(
            "missing_fields"
        ),
        current.alias("current"),
    )


def classified_requests(calls: DataFrame) -> DataFrame:
    """Classify every stored response where it is read, then keep one row per request id (copies agree)."""
    return distinct_requests(classify(calls))


def payload_violations(calls: DataFrame) -> DataFrame:
    return (
        classified_requests(calls)
        .where(F.col("violation").isNotNull())
        .select("request_id", "violation", "missing_fields")
    )


def observations(calls: DataFrame) -> DataFrame:
    """One flattened row per usable request: the three measurements as doubles and the observation time."""
    usable = classified_requests(calls).where(F.col("violation").isNull())
    return usable.select(
        "request_id",
        F.col("requested_at").cast("timestamp_ntz").alias("requested_at"),
        F.try_variant_get("current", "$.temperature", "double").alias("temperature"),
        F.try_variant_get("current", "$.windspeed", "double").alias("windspeed"),
        F.try_variant_get("current", "$.winddirection", "double").alias("winddirection"),
        timestamp_or_null(F.try_variant_get("current", "$.time", "string")).alias("observation_time"),
    )


def latest_by_station(calls: DataFrame) -> DataFrame:
    """Per station URL, its most recent usable observation (ties on request time go to the larger request id)."""
    usable = classified_requests(calls).where(F.col("violation").isNull())
    reading = F.struct(
        F.col("requested_at").cast("timestamp_ntz").alias("requested_at"),
        F.col("request_id").alias("request_id"),
        F.try_variant_get("current", "$.temperature", "double").alias("temperature"),
        F.try_variant_get("current", "$.windspeed", "double").alias("windspeed"),
        F.try_variant_get("current", "$.winddirection", "double").alias("winddirection"),
        timestamp_or_null(F.try_variant_get("current", "$.time", "string")).alias("observation_time"),
    )
    latest = usable.groupBy("url").agg(
        F.max_by(reading, F.struct(F.col("requested_at"), F.col("request_id"))).alias("r")
    )
    return latest.select("url", "r.*")


def station_daily_summary(calls: DataFrame) -> DataFrame:
    """Per station URL and observation day: usable readings and the range and mean of temperature and windspeed."""
    usable = classified_requests(calls).where(F.col("violation").isNull()).select(
        "url",
        timestamp_or_null(F.try_variant_get("current", "$.time", "string")).alias("observation_time"),
        F.try_variant_get("current", "$.temperature", "double").alias("temperature"),
        F.try_variant_get("current", "$.windspeed", "double").alias("windspeed"),
    )
    return (
        usable.where(F.col("observation_time").isNotNull())
        .groupBy("url", F.to_date("observation_time").alias("observation_day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("temperature").alias("mean_temperature"),
            F.min("windspeed").alias("min_windspeed"),
            F.max("windspeed").alias("max_windspeed"),
            F.avg("windspeed").alias("mean_windspeed"),
        )
    )


def ingest(spark: SparkSession, calls: DataFrame, output_root: str | None = None, dry_run: bool = False) -> DataFrame:
    """Validate every payload, store failing requests, and append new observations to the weather table.

    Only request ids absent from the table are appended, so rerunning the same requests adds nothing. Returns the
    observations of this input.
    """
    rows = observations(calls)
    if dry_run:
        return rows
    root = f"{(output_root or default_output_root(spark)).rstrip('/')}/weather"
    table = f"{root}/weather_data"
    ensure_checkpoint_dir(spark)
    rejected = f"{root}/rejected_requests"
    # Materialize each increment before appending: the anti-join reads the table being appended to.
    new_rejects = _not_yet_in(spark, payload_violations(calls), rejected).checkpoint(eager=True)
    new_rows = _not_yet_in(spark, rows, table).checkpoint(eager=True)
    append_table(new_rejects, rejected)
    append_table(new_rows, table)
    return rows


def _not_yet_in(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Rows whose request id the stored table does not hold yet."""
    if not table_exists(spark, table):
        return rows
    return rows.join(read_back(spark, table).select("request_id"), "request_id", "left_anti")


def fetch_current_weather(requests: DataFrame, transport: Transport | None = None,
                          timeout: float = DEFAULT_TIMEOUT_SECONDS, fail_on_error: bool = True) -> DataFrame:
    """Fetch current-weather JSON for each URL; fail naming the first bad responses when any is not 2xx."""
    responses = fetch(requests, transport, timeout)
    # Keep the responses so that checking them and using them does not fetch twice.
    ensure_checkpoint_dir(requests.sparkSession)
    responses = responses.checkpoint(eager=True)
    if fail_on_error:
        raise_if_rows(failed_responses(responses).select("url", "status", "error"), "HTTP errors")
    return responses


def fetch_weather_requests(requests: DataFrame, transport: Transport | None = None,
                           timeout: float = DEFAULT_TIMEOUT_SECONDS, strict: bool = False) -> DataFrame:
    """One row per distinct ``request_id``: the status, the body as ``payload``, and an ``error`` if there is one.

    ``error``: ``no_answer`` for a request that got no status, ``http_error`` from status 400, ``invalid_json`` for a body
    that isn't JSON. A failed request doesn't stop the others; with ``strict`` the job fails after all of them.
    """
    send = transport or urllib_transport

    def run(batches):
        for batch in batches:
            answers = send(batch, timeout).reset_index(drop=True)
            yield answers[["url", "status", "body"]].astype({"status": "Int32"}).assign(request_id=batch["request_id"].to_numpy())

    ensure_checkpoint_dir(requests.sparkSession)
    answers = (requests.dropDuplicates(["request_id"]).mapInPandas(run, "url string, status int, body string, request_id long")
               .checkpoint(eager=False))  # so that no later step fetches again
    error = (F.when(F.col("status").isNull(), "no_answer").when(F.col("status") >= 400, "http_error")
             .when(F.try_parse_json("body").isNull(), "invalid_json"))
    rows = answers.select("request_id", "url", F.col("status").alias("http_status"), error.alias("error"), F.when(error.isNull(), F.col("body")).alias("payload"))
    failed = rows.where("error is not null").count() if strict else 0
    if failed:
        raise DataQualityError(f"{failed} weather requests failed")
    return rows


# ---------------------------------------------------------------------------------------------------------------
# Queries over the stored weather_calls table


def weather_payload_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each unusable stored weather response is unusable."""
    return payload_violations(read_table(spark, source_dir, "weather_calls"))


def weather_station_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station URL, its most recent usable observation."""
    return latest_by_station(read_table(spark, source_dir, "weather_calls"))


def weather_station_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and observation day: readings and temperature and windspeed range and mean."""
    return station_daily_summary(read_table(spark, source_dir, "weather_calls"))


def weather_api_ingest(spark: SparkSession, source_dir: str, output_root: str | None = None,
                       dry_run: bool = False) -> DataFrame:
    """Append new flattened observations of usable weather responses."""
    return ingest(spark, read_table(spark, source_dir, "weather_calls"), output_root, dry_run)
