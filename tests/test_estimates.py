"""Approximate aggregates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, concat, lit, translate, when

from tests.compare import read_input_records, to_records
from tickerlake.operators import sketches
from tickerlake.queries import estimates
from tickerlake.queries.shared_sql import CURRENT_BARS_CTE, TERMS_EXPR


def index_by_key(rows, *key_columns):
    return {tuple(row[name] for name in key_columns): row for row in to_records(rows)}


def test_distinct_articles(spark, inputs, sql):
    query = """
        SELECT source, week_start, count(*) AS row_count, count(DISTINCT link) AS links,
            ['source_week', 'source', 'week', 'all'][grouping(source, week_start) + 1] AS level
        FROM (
            SELECT *, date_trunc('week', collected_at AT TIME ZONE 'UTC')::DATE AS week_start
            FROM news_history
        )
        WHERE link IS NOT NULL AND source IS NOT NULL AND collected_at IS NOT NULL
        GROUP BY CUBE (source, week_start)
    """
    key_columns = ("level", "source", "week_start")
    exact = index_by_key(sql(inputs, query), *key_columns)
    estimated = index_by_key(
        estimates.approx_distinct_articles(spark, inputs), *key_columns
    )
    assert estimated.keys() == exact.keys()
    for group, row in estimated.items():
        assert row["row_count"] == exact[group]["row_count"]
        assert row["approx_links"] == pytest.approx(
            exact[group]["links"], rel=0.05, abs=1
        )


def test_volume_quantiles(spark, inputs, sql):
    query = f"""
        WITH {CURRENT_BARS_CTE}
        SELECT coalesce(sector, 'unknown') AS sector,
            date_trunc('month', trade_date)::DATE AS month, list(volume ORDER BY volume) AS volumes
        FROM current_bars LEFT JOIN watchlist USING (symbol)
        WHERE volume IS NOT NULL
        GROUP BY 1, 2
    """
    exact = index_by_key(sql(inputs, query), "sector", "month")
    estimated = index_by_key(
        estimates.approx_volume_quantiles(spark, inputs), "sector", "month"
    )
    assert estimated.keys() == exact.keys()
    for group, row in estimated.items():
        volumes = exact[group]["volumes"]
        count = len(volumes)
        tolerance = 0.002 * len(volumes) + 1
        assert row["bar_count"] == count
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = bisect_left(volumes, row[name]) + 1
            max_rank = bisect_right(volumes, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_frequent_terms(spark, inputs, sql):
    query = f"""
        SELECT category, term, count(*) AS uses,
            sum(count(*)) OVER (PARTITION BY category)::BIGINT AS total
        FROM (SELECT category, unnest({TERMS_EXPR}) AS term FROM (SELECT DISTINCT * FROM news_history))
        WHERE category IS NOT NULL
        GROUP BY category, term
    """
    exact = index_by_key(sql(inputs, query), "category", "term")
    estimated = index_by_key(
        estimates.approx_frequent_terms(spark, inputs), "category", "term"
    )
    assert estimated.keys() >= {
        key for key, row in exact.items() if row["uses"] >= 0.01 * row["total"]
    }
    for key, row in estimated.items():
        term_count = exact[key]["uses"]
        total = exact[key]["total"]
        assert row["total_terms"] == total and term_count >= 0.008 * total
        assert abs(row["approx_count"] - term_count) <= 0.002 * total


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    suffix = translate(col("id").cast("string"), "0123456789", "abcdefghij")
    rare_term = concat(lit("rare"), suffix)
    bucket = col("id") % 1000
    title = when(bucket < 10, "common").when(bucket < 17, "nearly").otherwise(rare_term)
    news_df = spark.range(300_000).select(
        col("id").alias("news_id"), lit("all").alias("category"), title.alias("title")
    )
    (result,) = to_records(sketches.find_frequent_terms(news_df))
    assert result["term"] == "common" and abs(result["approx_count"] - 3000) <= 600


def test_silver_profile(spark, inputs):
    profiles = index_by_key(
        estimates.approx_silver_profile(spark, inputs), "table_name", "column_name"
    )
    assert len(profiles) == 15
    for table in ("quote_history", "news_history"):
        rows = read_input_records(inputs, table)
        for column in rows[0]:
            non_null_values = [row[column] for row in rows if row[column] is not None]
            profile = profiles[table, column]
            assert profile["row_count"] == len(rows)
            assert profile["null_count"] == len(rows) - len(non_null_values)
            assert profile["approx_distinct"] == pytest.approx(
                len(set(non_null_values)), rel=0.1, abs=2
            )
