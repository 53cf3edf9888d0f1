"""Data quality audits and maintenance queries for raw bronze files."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import bronze_quality
from tickerlake.plans import maintenance
from tickerlake.queries.shared_sql import (
    DOCUMENTS_CTE,
    SERIES_PATH,
    SYMBOL_PATH,
    build_bars_cte,
)
from tickerlake.sources.bronze import Bronze
from tickerlake.sources.inputs import read_input
from tickerlake.sources.scratch import new_scratch_location


def series_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count files, bars and symbols for each distinct date key in the quote snapshots."""
    return bronze_quality.compute_date_coverage(
        read_input(spark, folder, "quote_files")
    )


SERIES_DATE_COVERAGE_SQL = f"""
WITH {build_bars_cte("quote_files")}
SELECT date_key, count(*) AS file_count, count(*) FILTER (json_type(bar) <> 'NULL') AS bar_count,
    count(DISTINCT symbol) AS symbol_count, count(*) OVER () AS total_keys
FROM series_entries
GROUP BY date_key
"""


def bronze_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List the JSON fields and value types in bronze with their first and last ingest dates."""
    return bronze_quality.detect_schema_drift(
        read_input(spark, folder, "quote_files"),
        read_input(spark, folder, "news_files"),
    )


BRONZE_SCHEMA_DRIFT_SQL = f"""
WITH {build_bars_cte("quote_files")}, {DOCUMENTS_CTE},
objects AS (
    SELECT path, ingest_date, 'payload' AS level, doc AS object FROM payloads
    UNION ALL SELECT path, ingest_date, 'meta', doc -> '$."Meta Data"' FROM payloads
    UNION ALL SELECT path, ingest_date, 'bar', bar FROM series_entries
    UNION ALL SELECT path, ingest_date, 'document', element FROM elements
),
fields AS (
    SELECT path, ingest_date, level, unnest(json_keys(object)) AS field,
        unnest(json_type(object, '$.*')) AS type
    FROM objects
)
SELECT level, field,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
        ELSE 'number'
    END AS json_type,
    count(*) AS occurrences, count(DISTINCT path) AS file_count,
    min(ingest_date) AS first_day, max(ingest_date) AS last_day
FROM fields
GROUP BY 1, 2, 3
"""


def number_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often cleaning alters or fails to parse a raw price or volume."""
    return bronze_quality.audit_number_cleaning(
        read_input(spark, folder, "quote_files")
    )


NUMBER_CLEANING_AUDIT_SQL = f"""
WITH {build_bars_cte("quote_files")},
raw_values AS (
    SELECT ingest_date, unnest(['open', 'high', 'low', 'close', 'volume']) AS field,
        unnest(json_extract_string(
            bar, ['$."1. open"', '$."2. high"', '$."3. low"', '$."4. close"', '$."5. volume"']
        )) AS raw
    FROM series_entries
    WHERE json_type(bar) <> 'NULL'
),
assessed AS (
    SELECT *, regexp_replace(raw, if(field = 'volume', '[^0-9]', '[^0-9.]'), '', 'g') AS cleaned,
        CASE
            WHEN raw IS NULL THEN 'missing'
            WHEN try_cast(cleaned AS DOUBLE) IS NULL THEN 'unreadable'
            WHEN field = 'volume' AND try_cast(cleaned AS BIGINT) IS NULL THEN 'unreadable'
            WHEN cleaned <> raw THEN 'altered'
            ELSE 'clean'
        END AS outcome
    FROM raw_values
)
SELECT ingest_date, field, outcome, count(*) AS value_count,
    min(raw) FILTER (outcome <> 'clean') AS example
FROM assessed
GROUP BY 1, 2, 3
"""


def validate_bronze_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every raw file and quarantine the corrupt, empty and misfiled ones."""
    quarantine = new_scratch_location(spark, "quarantine")
    return maintenance.validate_bronze(spark, Bronze.among_inputs(folder), quarantine)


VALIDATE_BRONZE_FILES_SQL = f"""
WITH {build_bars_cte("quote_files")}, {DOCUMENTS_CTE},
bar_counts AS (SELECT path, count(*) AS bar_count FROM bars GROUP BY path)
SELECT 'quotes' AS feed, path, ingest_date,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
        WHEN json_type(doc, {SERIES_PATH}) IS DISTINCT FROM 'OBJECT' THEN 'no_series'
        WHEN bar_count IS NULL THEN 'empty'
        WHEN contains(path, '/symbol=' || (doc ->> {SYMBOL_PATH}) || '/') THEN 'ok'
        ELSE 'symbol_mismatch'
    END AS verdict,
    CASE WHEN verdict <> 'corrupt' THEN coalesce(bar_count, 0) END AS record_count
FROM payloads LEFT JOIN bar_counts USING (path)
UNION ALL
SELECT 'news', path, ingest_date,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'ARRAY' THEN 'corrupt'
        WHEN json_array_length(doc) = 0 THEN 'empty'
        ELSE 'ok'
    END AS verdict,
    CASE WHEN verdict <> 'corrupt' THEN json_array_length(doc)::BIGINT END
FROM exports
"""


def compact_bronze_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compact small raw files into a few splittable ones and return the stored fingerprints."""
    compacted_location = new_scratch_location(spark, "packed")
    return maintenance.compact_bronze(
        spark, Bronze.among_inputs(folder), compacted_location
    )


COMPACT_BRONZE_FILES_SQL = """
SELECT feed, path, ingest_date, landed_at, strlen(content) AS byte_count,
    sha256(content) AS content_sha256
FROM (SELECT 'quotes' AS feed, * FROM quote_files UNION ALL SELECT 'news', * FROM news_files)
"""


def superseded_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Identify quote snapshots that can expire because later ones cover all their trading days."""
    return bronze_quality.find_superseded_snapshots(
        read_input(spark, folder, "quote_files")
    )


SUPERSEDED_SNAPSHOTS_SQL = f"""
WITH {build_bars_cte("quote_files")},
ranked AS (
    SELECT path, trade_date,
        rank() OVER (PARTITION BY symbol, trade_date ORDER BY ingest_date DESC, path DESC) AS place
    FROM bars
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
)
SELECT path, ingest_date, count(DISTINCT trade_date) AS days_held,
    count(DISTINCT trade_date) FILTER (place = 1) AS days_owned,
    CASE WHEN days_held = 0 THEN 'unusable' WHEN days_owned = 0 THEN 'superseded' ELSE 'needed' END
        AS state
FROM quote_files LEFT JOIN ranked USING (path)
GROUP BY path, ingest_date
"""


def news_export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count links added and removed since each site's previous export, and flag stale exports."""
    return bronze_quality.diff_daily_exports(read_input(spark, folder, "news_files"))


NEWS_EXPORT_CHANGES_SQL = f"""
WITH {DOCUMENTS_CTE},
site_exports AS (
    SELECT source, ingest_date, list(DISTINCT link) AS links, list_distinct(list(news_id)) AS ids
    FROM documents
    WHERE source IS NOT NULL AND link IS NOT NULL
    GROUP BY source, ingest_date
),
paired AS (
    SELECT *, lag(ingest_date) OVER days AS previous_date,
        coalesce(lag(links) OVER days, []) AS old_links, lag(ids) OVER days AS old_ids
    FROM site_exports
    WINDOW days AS (PARTITION BY source ORDER BY ingest_date)
)
SELECT source, ingest_date, previous_date, len(links) AS link_count,
    len(links) - len(list_intersect(links, old_links)) AS added,
    len(old_links) - len(list_intersect(links, old_links)) AS removed,
    previous_date IS NOT NULL AND list_has_all(old_ids, ids) AS stale
FROM paired
"""
