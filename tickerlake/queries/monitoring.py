"""Collection and validation of record count metrics for each source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerlake.operators import volumes
from tickerlake.operators.keyed import with_actions
from tickerlake.operators.reconciliation import reconcile_volumes
from tickerlake.plans import monitoring
from tickerlake.queries.shared_sql import CLASSIFIED_CTE, DOCUMENTS_CTE, build_bars_cte
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.inputs import read_input
from tickerlake.sources.scratch import new_scratch_location

RUN_DATE = date(2026, 1, 11)

_MEASURED_CTE = f"""
{CLASSIFIED_CTE},
probes AS (
    SELECT * FROM classified
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
),
measured AS (
    SELECT DATE '{RUN_DATE}' AS reference_date, * FROM (
        SELECT 'api_acoes' AS source, symbol AS subject, series_days::BIGINT AS record_count
        FROM probes WHERE series_days IS NOT NULL
        UNION ALL
        SELECT 'mongodb_noticias', coalesce(source, 'unknown'), count(*)
        FROM news_collection GROUP BY 2
        UNION ALL
        SELECT 'mongodb_noticias', 'unknown', 0 WHERE NOT EXISTS (FROM news_collection)
    )
)"""

_RECORDED_CTE = """
recorded AS (
    SELECT reference_date, source, subject, max(record_count) AS record_count
    FROM volume_metrics GROUP BY ALL
)"""


def source_volume_totals(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the total record count for each source: the quote API and the news collection."""
    run = monitoring.measure_volumes(*_read_sources(spark, folder), run_date)
    return volumes.compute_source_totals(run.metrics)


SOURCE_VOLUME_TOTALS_SQL = f"""
WITH {_MEASURED_CTE}
SELECT reference_date, source, count(*) AS subjects, sum(record_count)::BIGINT AS record_count
FROM measured
GROUP BY reference_date, source
"""


def monitor_source_volumes(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append this week's counts to the metric log and return it with new rows flagged."""
    table = monitoring.metric_log_table(
        spark, join_path(new_scratch_location(spark, "monitoring"), "metrics")
    )
    existing_metrics = read_input(spark, folder, "volume_metrics")
    table.overwrite(existing_metrics.withColumn("run_id", lit(None)))
    run = monitoring.append_volumes(
        *_read_sources(spark, folder), table.location, run_date
    )
    return (
        table.read()
        .withColumn("is_new", col("run_id").eqNullSafe(run.run_id))
        .drop("run_id")
    )


MONITOR_SOURCE_VOLUMES_SQL = f"""
WITH {_MEASURED_CTE}
SELECT *, false AS is_new FROM volume_metrics UNION ALL SELECT *, true FROM measured
"""


def upsert_volume_metrics(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert this week's counts into a table keyed by date, source and subject."""
    table = monitoring.current_metrics_table(
        spark, join_path(new_scratch_location(spark, "monitoring"), "metrics")
    )
    table.overwrite(
        volumes.deduplicate_metrics(read_input(spark, folder, "volume_metrics"))
    )
    run = monitoring.upsert_volumes(
        *_read_sources(spark, folder), table.location, run_date
    )
    return with_actions(table.read(), run.metrics, table.keys)


UPSERT_VOLUME_METRICS_SQL = f"""
WITH {_MEASURED_CTE}, {_RECORDED_CTE}
SELECT reference_date, source, subject,
    coalesce(measured.record_count, recorded.record_count) AS record_count,
    CASE
        WHEN recorded.record_count IS NULL THEN 'inserted'
        WHEN recorded.record_count <> measured.record_count THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM recorded FULL JOIN measured USING (reference_date, source, subject)
"""


def volume_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag weekly record counts that deviate from their rolling baseline."""
    return volumes.flag_anomalies(read_input(spark, folder, "volume_metrics"))


VOLUME_ANOMALY_FLAGS_SQL = f"""
WITH {_RECORDED_CTE},
scored AS (
    SELECT source, subject, reference_date, record_count,
        (count(*) OVER baseline)::INT AS baseline_runs,
        CASE WHEN baseline_runs >= 4 THEN avg(record_count) OVER baseline END AS baseline_mean,
        CASE WHEN baseline_runs >= 4 THEN stddev_samp(record_count) OVER baseline END
            AS baseline_stddev
    FROM recorded
    WINDOW baseline AS (
        PARTITION BY source, subject ORDER BY reference_date
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT *,
    CASE
        WHEN baseline_runs < 4 THEN 'no_baseline'
        WHEN baseline_mean - record_count > 3 * baseline_stddev + 0.000001 THEN 'drop'
        WHEN record_count - baseline_mean > 3 * baseline_stddev + 0.000001 THEN 'spike'
        ELSE 'normal'
    END AS flag
FROM scored
"""


def metric_run_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find weeks in which a count is missing or was recorded more than once."""
    return volumes.find_run_gaps(read_input(spark, folder, "volume_metrics"))


METRIC_RUN_GAPS_SQL = """
WITH weeks AS (
    SELECT source, subject, reference_date - dayofweek(reference_date)::INT AS week_start,
        count(*) AS row_count, min(record_count) AS min_count, max(record_count) AS max_count
    FROM volume_metrics GROUP BY ALL
),
series AS (
    SELECT source, subject, min(week_start) AS first_week,
        (SELECT max(week_start) FROM weeks) AS last_week
    FROM weeks GROUP BY source, subject
),
due AS (
    SELECT source, subject,
        unnest(generate_series(first_week, last_week, INTERVAL 7 DAY))::DATE AS week_start
    FROM series
)
SELECT source, subject, week_start, coalesce(weeks.row_count, 0) AS row_count,
    CASE
        WHEN min_count IS NULL THEN 'missing'
        WHEN min_count = max_count THEN 'repeated'
        ELSE 'conflicting'
    END AS problem,
    min_count, max_count
FROM due LEFT JOIN weeks USING (source, subject, week_start)
WHERE weeks.row_count IS DISTINCT FROM 1
"""


def reconcile_source_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile source record counts against the records loaded into bronze."""
    input_names = ("volume_metrics", "quote_files", "news_files")
    return reconcile_volumes(*(read_input(spark, folder, name) for name in input_names))


RECONCILE_SOURCE_VOLUMES_SQL = f"""
WITH {build_bars_cte("quote_files")}, {DOCUMENTS_CTE}, {_RECORDED_CTE},
file_days AS (SELECT ingest_date AS day FROM quote_files UNION SELECT ingest_date FROM news_files),
offers AS (
    SELECT * FROM recorded
    WHERE reference_date BETWEEN (SELECT min(day) FROM file_days)
        AND (SELECT max(day) FROM file_days)
),
records AS (
    SELECT 'api_acoes' AS source, coalesce(symbol, 'unknown') AS subject, ingest_date FROM bars
    UNION ALL
    SELECT 'mongodb_noticias', coalesce(source, 'unknown'), ingest_date FROM documents
),
arrivals AS (
    SELECT reference_date, source, subject, ingest_date, count(*) AS records
    FROM records JOIN (SELECT DISTINCT reference_date FROM offers)
        ON reference_date - ingest_date BETWEEN 0 AND 6
    GROUP BY 1, 2, 3, 4
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY reference_date, source, subject)
)
SELECT reference_date, source, subject, record_count AS offered, ingest_date,
    coalesce(records, 0) AS landed,
    CASE
        WHEN offered IS NULL THEN 'unmonitored'
        WHEN landed = offered THEN 'match'
        WHEN landed = 0 THEN 'not_landed'
        WHEN landed < offered THEN 'short'
        ELSE 'excess'
    END AS state
FROM offers FULL JOIN arrivals USING (reference_date, source, subject)
"""


def _read_sources(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    responses = read_input(spark, folder, "quote_responses")
    return responses, read_input(spark, folder, "news_collection")
