"""Headline analytics: new articles, trending terms, title edits and syndicated stories."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from tickerlake.functions.dates import to_microseconds, monday_week_start
from tickerlake.functions.text import normalise_title, terms
from tickerlake.operators.graphs import connected_components
from tickerlake.operators.keyed import group_by_long_text
from tickerlake.operators.lookups import join_lookup
from tickerlake.operators.news import COLLECTION_ORDER, articles
from tickerlake.operators.ordered import SlicedRows
from tickerlake.sources.scratch import materialize


def count_daily_new_articles(news: DataFrame) -> DataFrame:
    """Count new articles per category for every calendar day, with a trailing seven-day total."""
    counts = materialize(
        articles(news, "category")
        .groupBy(col("news_day").alias("day"), "category")
        .count()
    )
    all_days = counts.agg(sequence(F.min("day"), F.max("day"))).scalar()
    date_spine = (
        counts.select("category")
        .distinct()
        .withColumn("days", all_days)
        .select(explode("days").alias("day"), "category", lit(0).alias("count"))
    )
    week_window = (
        Window.partitionBy("category").orderBy("day").rowsBetween(-6, Window.currentRow)
    )
    return (
        counts.unionByName(date_spine)
        .repartition("category")
        .groupBy("day", "category")
        .agg(F.sum("count").alias("new_articles"))
        .withColumn("last_7_days", F.sum("new_articles").over(week_window))
    )


def find_trending_terms(
    news: DataFrame, top_n: int = 20, min_articles: int = 5
) -> DataFrame:
    """Return each week's ``top_n`` terms by week-over-week growth in article count."""
    article_count = col("article_count")
    weekly = (
        articles(news, "title")
        .select(
            monday_week_start("news_day").alias("week_start"),
            explode(array_distinct(terms("title"))).alias("term"),
        )
        .groupBy("week_start", "term")
        .agg(count("*").alias("article_count"))
    )
    prior_week = (
        Window.partitionBy("term").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    rank_window = Window.partitionBy("week_start").orderBy(
        desc("growth"), article_count.desc(), "term"
    )
    return (
        weekly.withColumn(
            "previous_count", coalesce(F.sum(article_count).over(prior_week), lit(0))
        )
        .filter(article_count >= min_articles)
        .withColumn("growth", (article_count + 1) / (col("previous_count") + 1))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "week_start", "place", "term", "article_count", "previous_count", "growth"
        )
    )


def find_title_edits(news: DataFrame) -> DataFrame:
    """Return documents whose title differs from the previous one for the same source and link."""
    article_key = ("source", "link")
    documents = news.select(*article_key, *COLLECTION_ORDER, "title").dropna()
    # Most titles never change, so filter before sorting. A hash collision only adds candidates.
    hashed = documents.withColumn("article_hash", xxhash64(*article_key))
    retitled = materialize(
        hashed.groupBy("article_hash")
        .agg((F.min("title") != F.max("title")).alias("varies"))
        .filter("varies")
    )
    candidates = join_lookup(hashed, retitled, "article_hash", how="semi")
    edits = (
        SlicedRows.of(
            candidates.select(documents.columns).distinct(),
            article_key,
            COLLECTION_ORDER,
        )
        .with_preceding("previous", F.max, struct(*COLLECTION_ORDER, "title"))
        .filter(col("title") != col("previous.title"))
    )
    numbered = SlicedRows.of(edits, article_key, COLLECTION_ORDER).with_preceding(
        "earlier_edits", F.sum, lit(1)
    )
    return numbered.select(
        "news_id",
        *article_key,
        (coalesce("earlier_edits", lit(0)) + 1).cast("int").alias("edit_number"),
        col("previous.title").alias("old_title"),
        col("title").alias("new_title"),
        col("previous.collected_at").alias("previous_seen"),
        col("collected_at").alias("changed_at"),
    )


def story_clusters(news: DataFrame) -> DataFrame:
    """Cluster links that share a title, directly or transitively, into stories.

    Each link is connected to the minimum link for its title rather than to all the others, so a
    widely syndicated title adds only one edge per link.
    """
    documents = materialize(
        news.filter(col("link").isNotNull())
        .select("link", "source", "title")
        .distinct()
        .withColumn("title", normalise_title("title"))
    )
    titled = documents.filter(col("title") != "")
    shared_titles = materialize(
        group_by_long_text(titled, "title")
        .agg(F.min("link").alias("least_link"), F.max("link").alias("greatest_link"))
        .filter(col("least_link") != col("greatest_link"))
        .select("title", "least_link")
    )
    edges = join_lookup(titled, shared_titles, "title")
    components = connected_components(edges.select("link", "least_link"))
    members = materialize(
        documents.select("link", "source")
        .join(components.withColumnRenamed("node", "link"), "link", "left")
        .distinct()
    )
    singletons = (
        members.filter(col("component").isNull())
        .groupBy("link")
        .agg(count("source").alias("source_count"))
        .select(
            "link",
            col("link").alias("story"),
            lit(1).alias("link_count"),
            "source_count",
        )
    )
    clustered = members.filter(col("component").isNotNull())
    stories = group_by_long_text(clustered, "component").agg(
        F.min("link").alias("story"),
        count_distinct("link").alias("link_count"),
        count_distinct("source").alias("source_count"),
    )
    links = clustered.select("component", "link").distinct()
    story_links = join_lookup(links, materialize(stories), "component")
    return story_links.select(singletons.columns).unionByName(singletons)


def compute_source_originality(news: DataFrame) -> DataFrame:
    """Count each source's exclusive, first and followed stories, with its mean lag when following.

    Lag is based on collection time, so it is overstated for sources that are scraped rarely.
    """
    story_lookup = materialize(story_clusters(news).select("link", "story"))
    documents = news.select("link", "source", "collected_at").dropna()
    first_seen = materialize(
        join_lookup(documents, story_lookup, "link")
        .groupBy("story", "source")
        .agg(F.min(unix_micros("collected_at")).alias("picked_up"))
    )
    stories = first_seen.groupBy("story").agg(
        F.min("picked_up").alias("broke"), (count("*") > 1).alias("shared")
    )
    is_shared = col("shared")
    lag = col("picked_up") - col("broke")
    return (
        join_lookup(first_seen, materialize(stories), "story")
        .groupBy("source")
        .agg(
            count_if(~is_shared).alias("exclusive_stories"),
            count_if(is_shared & (lag == 0)).alias("first_stories"),
            count_if(lag > 0).alias("followed_stories"),
            avg(when(lag > 0, lag / to_microseconds(timedelta(hours=1)))).alias(
                "mean_lag_hours"
            ),
        )
    )
