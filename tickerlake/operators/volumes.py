"""Compute record counts per source and check them for anomalies, gaps and duplicates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    stddev_samp,
    when,
)

from tickerlake.functions.dates import sunday_week_start
from tickerlake.operators.keyed import get_latest_per_key
from tickerlake.operators.responses import (
    ARRIVAL_ORDER,
    ERROR_STATUSES,
    classify_responses,
)

# Source labels used in the metrics table.
QUOTE_SOURCE = "api_acoes"
NEWS_SOURCE = "mongodb_noticias"

UNKNOWN_SITE = "unknown"
SUBJECT_KEY = ("source", "subject")
METRIC_KEY = ("reference_date", *SUBJECT_KEY)

# Prevents floating-point error from flagging a count that equals a constant baseline.
_TOLERANCE = 1e-6


def get_latest_probes(responses: DataFrame) -> DataFrame:
    """Return each symbol's latest response with ``status``, ``series_days`` and ``failed``."""
    classified = classify_responses(responses).select(
        "symbol", *ARRIVAL_ORDER, "status", "series_days"
    )
    probes = get_latest_per_key(classified, ["symbol"], ARRIVAL_ORDER)
    return probes.withColumn("failed", col("status").isin(*ERROR_STATUSES))


def compute_quote_volumes(probes: DataFrame, run_date: date) -> DataFrame:
    """Return a metric row per successfully probed symbol with its number of available days."""
    successful = probes.filter(~col("failed"))
    return _to_metrics(
        successful, run_date, QUOTE_SOURCE, col("symbol"), col("series_days")
    )


def compute_news_volumes(collection: DataFrame, run_date: date) -> DataFrame:
    """Return a document count metric per site, or a single zero count for an empty collection."""
    site = coalesce("source", lit(UNKNOWN_SITE)).alias("site")
    if collection.isEmpty():
        counts = collection.agg(
            lit(UNKNOWN_SITE).alias("site"), F.count("*").alias("count")
        )
    else:
        counts = collection.groupBy(site).count()
    return _to_metrics(counts, run_date, NEWS_SOURCE, col("site"), col("count"))


def compute_source_totals(metrics: DataFrame) -> DataFrame:
    """Sum record counts across symbols or sites, returning one row per run date and source."""
    return metrics.groupBy("reference_date", "source").agg(
        F.count("*").alias("subjects"), F.sum("record_count").alias("record_count")
    )


def deduplicate_metrics(metrics: DataFrame) -> DataFrame:
    """Deduplicate reruns of the same date, keeping the maximum record count."""
    return metrics.groupBy(*METRIC_KEY).agg(F.max("record_count").alias("record_count"))


def flag_anomalies(
    metrics: DataFrame,
    baseline_runs: int = 8,
    min_runs: int = 4,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Flag counts more than ``z_threshold`` standard deviations from the mean of preceding runs."""
    count = col("record_count")
    baseline = (
        Window.partitionBy(*SUBJECT_KEY)
        .orderBy("reference_date")
        .rowsBetween(-baseline_runs, -1)
    )
    run_count = F.count("*").over(baseline).cast("int")
    with_baseline = deduplicate_metrics(metrics).select(
        *SUBJECT_KEY,
        "reference_date",
        count,
        run_count.alias("baseline_runs"),
        when(run_count >= min_runs, avg(count).over(baseline)).alias("baseline_mean"),
        when(run_count >= min_runs, stddev_samp(count).over(baseline)).alias(
            "baseline_stddev"
        ),
    )
    deviation = count - col("baseline_mean")
    max_deviation = z_threshold * col("baseline_stddev") + _TOLERANCE
    flag = (
        when(deviation.isNull(), "no_baseline")
        .when(deviation < -max_deviation, "drop")
        .when(deviation > max_deviation, "spike")
        .otherwise("normal")
    )
    return with_baseline.withColumn("flag", flag)


def find_run_gaps(metrics: DataFrame) -> DataFrame:
    """Find weeks with missing or duplicate rows in each series, up to the table's latest week."""
    week_start = col("week_start")
    weekly_stats = metrics.groupBy(
        *SUBJECT_KEY, sunday_week_start("reference_date").alias("week_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("record_count").alias("min_count"),
        F.max("record_count").alias("max_count"),
    )
    latest_week = metrics.agg(sunday_week_start(F.max("reference_date"))).scalar()
    next_recorded = lead(week_start).over(
        Window.partitionBy(*SUBJECT_KEY).orderBy(week_start)
    )
    week_spine = weekly_stats.withColumn(
        "covers_until", coalesce(date_sub(next_recorded, 7), latest_week)
    ).withColumn(
        "days_later",
        explode(sequence(lit(0), datediff("covers_until", week_start), lit(7))),
    )
    is_recorded = col("days_later") == 0
    problem = (
        when(~is_recorded, "missing")
        .when(col("min_count") < col("max_count"), "conflicting")
        .when(col("row_count") > 1, "repeated")
    )
    return week_spine.filter(problem.isNotNull()).select(
        *SUBJECT_KEY,
        date_add(week_start, col("days_later")).alias("week_start"),
        when(is_recorded, col("row_count")).otherwise(0).alias("row_count"),
        problem.alias("problem"),
        when(is_recorded, col("min_count")).alias("min_count"),
        when(is_recorded, col("max_count")).alias("max_count"),
    )


def _to_metrics(
    df: DataFrame, run_date: date, source: str, subject: Column, count: Column
) -> DataFrame:
    return df.select(
        lit(run_date).alias("reference_date"),
        lit(source).alias("source"),
        subject.alias("subject"),
        count.cast("bigint").alias("record_count"),
    )
