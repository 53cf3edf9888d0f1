"""Classify quote API responses and report on failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    floor,
    lit,
    size,
    struct,
    unix_micros,
    when,
)

from tickerlake.functions.binding import let, pushdown_barrier
from tickerlake.functions.identifiers import quote_snapshot_path
from tickerlake.functions.payloads import has_key, series_length, trade_dates
from tickerlake.functions.strict_json import object_members
from tickerlake.functions.web import fetch_succeeded
from tickerlake.operators.ordered import SlicedRows
from tickerlake.operators.quotes import decode_snapshots
from tickerlake.schemas import ERROR_KEY, SERIES_KEY

ERROR_STATUSES = ("http_error", "malformed", "api_error")
NO_DATA_STATUSES = ("empty", "no_series")
ADMITTED_STATUSES = ("ok", "no_series")

ARRIVAL_ORDER = ("fetched_at", "response_id")


def classify_responses(responses: DataFrame, count_days: bool = True) -> DataFrame:
    """Add ``status``, ``admitted`` and ``series_days`` to every response, including duplicates.

    A rate-limit notice has status "no_series" and is admitted to bronze like an "ok" response.
    ``series_days`` is null for the error statuses. If ``count_days`` is false it is always null,
    which avoids parsing each body twice.
    """
    is_http_success = fetch_succeeded(col("http_status"))

    def classify(members: Column) -> Column:
        has_api_error = has_key(members, ERROR_KEY)
        status = (
            when(~is_http_success, "http_error")
            .when(members.isNull(), "malformed")
            .when(has_api_error, "api_error")
            .when(size(members) == 0, "empty")
            .when(~has_key(members, SERIES_KEY), "no_series")
            .otherwise("ok")
        )
        series_days = when(lit(count_days) & ~has_api_error, series_length(col("body")))
        return struct(status.alias("status"), series_days.alias("series_days"))

    classification = let(object_members(when(is_http_success, col("body"))), classify)
    return (
        responses.withColumn("verdict", pushdown_barrier(classification))
        .select(*responses.columns, "verdict.*")
        .withColumn("admitted", col("status").isin(*ADMITTED_STATUSES))
    )


def get_response_statuses(responses: DataFrame, count_days: bool = True) -> DataFrame:
    """Classify and deduplicate responses, dropping bodies before the shuffle."""
    return (
        classify_responses(responses, count_days).drop("body", "http_status").distinct()
    )


def to_snapshots(admitted: DataFrame) -> DataFrame:
    """Convert responses to bronze snapshots, using ``fetched_at`` as ``landed_at``."""
    return admitted.select(
        quote_snapshot_path(col("symbol"), col("ingest_date")).alias("path"),
        "ingest_date",
        col("fetched_at").alias("landed_at"),
        col("body").alias("content"),
        "response_id",
    )


def summarise_admitted_payloads(responses: DataFrame) -> DataFrame:
    """Return the payload symbol, bar count and date range of each distinct admitted response."""
    admitted = (
        classify_responses(responses)
        .filter("admitted")
        .withColumnRenamed("body", "content")
    )
    id_cols = ("response_id", "symbol", "ingest_date")
    decoded = decode_snapshots(admitted, *id_cols).select(
        *id_cols,
        col("payload.symbol").alias("payload_symbol"),
        pushdown_barrier(trade_dates(col("payload.series"))).alias("dates"),
    )
    return decoded.select(
        *id_cols,
        "payload_symbol",
        size("dates").alias("trading_days"),
        array_min("dates").alias("first_trade_date"),
        array_max("dates").alias("last_trade_date"),
    ).distinct()


def find_failure_spans(responses: DataFrame) -> DataFrame:
    """Find each symbol's spans of consecutive non-"ok" responses and their time to recovery.

    Failures belong to the same span exactly when they share the same next "ok" response.
    """
    arrival_key = struct(*ARRIVAL_ORDER)
    is_ok = col("status") == "ok"
    statuses = (
        classify_responses(responses)
        .select("symbol", *ARRIVAL_ORDER, "status")
        .distinct()
    )
    spans = (
        SlicedRows.of(statuses, ["symbol"], ARRIVAL_ORDER)
        .with_following("recovery", F.min, when(is_ok, arrival_key))
        .filter(~is_ok)
        .groupBy("symbol", "recovery")
        .agg(
            F.min(arrival_key).alias("first"),
            F.max("fetched_at").alias("last_failed_at"),
            count("*").alias("failures"),
        )
    )
    started_at = col("first.fetched_at")
    recovered_at = col("recovery.fetched_at")
    outage_micros = unix_micros(recovered_at) - unix_micros(started_at)
    return spans.select(
        "symbol",
        col("first.response_id").alias("first_response_id"),
        started_at.alias("started_at"),
        "last_failed_at",
        "failures",
        recovered_at.alias("recovered_at"),
        floor(outage_micros / 1_000_000).alias("seconds_to_recover"),
    )


def find_snapshots_overwritten_by_notices(responses: DataFrame) -> DataFrame:
    """Find symbol-days whose last admitted response is a notice, and any "ok" one it overwrote."""
    response = struct(*ARRIVAL_ORDER, "status", "series_days")
    daily_latest = (
        classify_responses(responses)
        .filter("admitted")
        .groupBy("symbol", "ingest_date")
        .agg(
            F.max(response).alias("landed"),
            F.max(when(col("status") == "ok", response)).alias("good"),
        )
    )
    return daily_latest.filter(col("landed.status") == "no_series").select(
        "symbol",
        "ingest_date",
        col("landed.response_id").alias("notice_id"),
        col("good.response_id").alias("restore_id"),
        col("good.series_days").alias("days_lost"),
        when(col("good").isNull(), "refetch").otherwise("restore").alias("remedy"),
    )
