"""Reconcile source-reported record counts against the records ingested into bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    explode,
    lit,
    max_by,
    sequence,
    when,
)

from tickerlake.operators.news import parse_news_exports
from tickerlake.operators.quotes import unpivot_series
from tickerlake.operators.volumes import (
    METRIC_KEY,
    NEWS_SOURCE,
    QUOTE_SOURCE,
    SUBJECT_KEY,
    UNKNOWN_SITE,
)

_DAYS_PER_RUN = 7


def reconcile_volumes(
    metrics: DataFrame, quote_files: DataFrame, news_files: DataFrame
) -> DataFrame:
    """Compare source (``offered``) and bronze (``landed``) counts per monitoring run and subject.

    Each run is compared with the subject's latest ingest date in the week ending on the run date,
    and ``state`` holds the result. Only runs within bronze's date range are checked.
    """
    run_date = col("reference_date")
    ingest_date = col("ingest_date")
    ingest_dates = quote_files.select(ingest_date).union(news_files.select(ingest_date))
    min_date, max_date = ingest_dates.agg(
        F.min(ingest_date), F.max(ingest_date)
    ).first()
    metrics_in_range = metrics.filter(run_date.between(lit(min_date), lit(max_date)))
    # One row per date, so this is small enough to broadcast.
    run_dates = broadcast(metrics_in_range.select(run_date).distinct())
    candidate_run_dates = sequence(
        ingest_date, date_add(ingest_date, _DAYS_PER_RUN - 1)
    )
    bronze_counts = (
        _count_records_per_day(quote_files, news_files)
        .withColumn("reference_date", explode(candidate_run_dates))
        .join(run_dates, "reference_date", "semi")
    )
    expected_count = col("offered")
    actual_count = col("landed")
    state = (
        when(expected_count.isNull(), "unmonitored")
        .when(actual_count == expected_count, "match")
        .when(actual_count == 0, "not_landed")
        .when(actual_count < expected_count, "short")
        .otherwise("excess")
    )
    return (
        metrics_in_range.unionByName(bronze_counts, allowMissingColumns=True)
        .groupBy(*METRIC_KEY)
        .agg(
            F.max("record_count").alias("offered"),
            F.max(ingest_date).alias("ingest_date"),
            coalesce(max_by("count", ingest_date), lit(0)).alias("landed"),
        )
        .withColumn("state", state)
    )


def _count_records_per_day(quote_files: DataFrame, news_files: DataFrame) -> DataFrame:
    def select_subject_keys(df: DataFrame, source: str, subject_col: str) -> DataFrame:
        subject = coalesce(subject_col, lit(UNKNOWN_SITE))
        return df.select(lit(source), subject, "ingest_date").toDF(
            *SUBJECT_KEY, "ingest_date"
        )

    bars = unpivot_series(quote_files, "ingest_date").filter(col("bar").isNotNull())
    documents = parse_news_exports(news_files, "ingest_date")
    quotes = select_subject_keys(bars, QUOTE_SOURCE, "symbol")
    records = quotes.union(select_subject_keys(documents, NEWS_SOURCE, "source"))
    return records.groupBy(records.columns).count()
