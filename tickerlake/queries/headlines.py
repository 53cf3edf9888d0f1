"""Headline analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import headlines
from tickerlake.queries.shared_sql import ARTICLES_CTE, TERMS_EXPR
from tickerlake.sources.inputs import read_input


def daily_new_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct articles by first-seen date and category, filling missing days with zero."""
    return headlines.count_daily_new_articles(read_input(spark, folder, "news_history"))


DAILY_NEW_ARTICLES_SQL = f"""
WITH {ARTICLES_CTE},
span AS (
    SELECT generate_series(min(news_day), max(news_day), INTERVAL 1 DAY) AS days FROM articles
),
grid AS (
    SELECT unnest((SELECT days FROM span))::DATE AS day, category
    FROM (SELECT DISTINCT category FROM articles)
)
SELECT day, grid.category, count(link) FILTER (news_day = day) AS new_articles,
    count(link) AS last_7_days
FROM grid LEFT JOIN articles
    ON grid.category IS NOT DISTINCT FROM articles.category AND news_day BETWEEN day - 6 AND day
GROUP BY 1, 2
"""


def trending_headline_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's top 20 headline terms by week-over-week growth."""
    return headlines.find_trending_terms(read_input(spark, folder, "news_history"))


TRENDING_HEADLINE_TERMS_SQL = f"""
WITH {ARTICLES_CTE},
uses AS (
    SELECT date_trunc('week', news_day)::DATE AS week_start, unnest(list_distinct({TERMS_EXPR})) AS term
    FROM articles
),
weekly AS (SELECT week_start, term, count(*) AS article_count FROM uses GROUP BY ALL),
grown AS (
    SELECT weekly.*, coalesce(earlier.article_count, 0) AS previous_count,
        (weekly.article_count + 1) / (previous_count + 1) AS growth
    FROM weekly LEFT JOIN weekly AS earlier
        ON earlier.term = weekly.term AND earlier.week_start = weekly.week_start - 7
    WHERE weekly.article_count >= 5
)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, article_count DESC, term)::INT
        AS place,
    term, article_count, previous_count, growth
FROM grown
QUALIFY place <= 20
"""


def headline_edit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return changes to each article's headline between consecutive scrapes."""
    return headlines.find_title_edits(read_input(spark, folder, "news_history"))


HEADLINE_EDIT_HISTORY_SQL = """
WITH steps AS (
    SELECT news_id, source, link, lag(title) OVER scrapes AS old_title, title AS new_title,
        lag(collected_at) OVER scrapes AS previous_seen, collected_at AS changed_at
    FROM (SELECT DISTINCT * FROM news_history)
    WHERE source IS NOT NULL AND link IS NOT NULL AND title IS NOT NULL AND collected_at IS NOT NULL
    WINDOW scrapes AS (PARTITION BY source, link ORDER BY collected_at, news_id)
)
SELECT news_id, source, link,
    row_number() OVER (PARTITION BY source, link ORDER BY changed_at, news_id)::INT AS edit_number,
    old_title, new_title, previous_seen, changed_at
FROM steps
WHERE old_title <> new_title
"""


def story_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster links into stories across syndication and headline edits."""
    return headlines.story_clusters(read_input(spark, folder, "news_history"))


STORY_CLUSTERS_SQL = r"""
WITH RECURSIVE sightings AS (
    SELECT DISTINCT link, source,
        trim(regexp_replace(lower(nfc_normalize(title)), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'))
            AS title
    FROM news_history
    WHERE link IS NOT NULL
),
edges AS (
    SELECT DISTINCT a.link, b.link AS other
    FROM sightings AS a JOIN sightings AS b USING (title)
    WHERE title <> ''
),
reached AS (
    SELECT DISTINCT link, link AS start FROM sightings
    UNION
    SELECT other, start FROM reached JOIN edges USING (link) WHERE start < other
),
members AS (SELECT link, min(start) AS story FROM reached GROUP BY link),
stories AS (
    SELECT story, count(DISTINCT link) AS link_count, count(DISTINCT source) AS source_count
    FROM members JOIN sightings USING (link) GROUP BY story
)
SELECT link, story, link_count, source_count FROM members JOIN stories USING (story)
"""


def source_originality(spark: SparkSession, folder: str) -> DataFrame:
    """Report which sites publish stories first and which follow, to decide which to scrape."""
    return headlines.compute_source_originality(
        read_input(spark, folder, "news_history")
    )


SOURCE_ORIGINALITY_SQL = f"""
WITH pickups AS (
    SELECT source, count(*) OVER (PARTITION BY story) AS sources,
        min(epoch_us(collected_at)) - min(min(epoch_us(collected_at))) OVER (PARTITION BY story)
            AS delay
    FROM news_history JOIN ({STORY_CLUSTERS_SQL}) USING (link)
    WHERE source IS NOT NULL AND collected_at IS NOT NULL
    GROUP BY story, source
)
SELECT source, count(*) FILTER (sources = 1) AS exclusive_stories,
    count(*) FILTER (sources > 1 AND delay = 0) AS first_stories,
    count(*) FILTER (delay > 0) AS followed_stories,
    avg(delay / 3600e6) FILTER (delay > 0) AS mean_lag_hours
FROM pickups
GROUP BY source
"""
