"""Headline topic modeling. Topics are finer-grained than site categories and can span them.

Headlines are too short to mix topics, so each is assigned one by spherical k-means over its words.
Boilerplate such as "segundo analistas" would otherwise form the tightest clusters. It is detected
by its even distribution across categories and weeks, and given a near-zero weight.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tickerlake.functions.dates import monday_week_start
from tickerlake.functions.text import terms
from tickerlake.operators.lookups import join_lookup
from tickerlake.operators.news import articles
from tickerlake.sources.scratch import materialize, materialize_counted

# Centroids are broadcast to every executor, so hash words into a fixed-size feature space.
_NUM_FEATURES = 1 << 14
# The number of occurrences at which a word's divergence is shrunk by half.
_SHRINKAGE_PRIOR_COUNT = 5
_BOILERPLATE_WEIGHT = 0.05
_CLUSTERS_PER_TOPIC = 3
_NUM_TOP_TERMS = 5
# K-means stops on convergence; this limit only guards against a cycle.
_MAX_ITERATIONS = 500


def compute_weekly_topic_shares(
    news: DataFrame, num_topics: int = 30, seed: int = 7
) -> DataFrame:
    """Return ``top_terms``, article count and share of the week's articles per week and topic."""
    headlines = articles(news, "title", "category").select(
        "title", "category", monday_week_start("news_day").alias("week_start")
    )
    counts = (
        assign_topics(headlines, ["category", "week_start"], num_topics, seed)
        .groupBy("week_start", "topic", "top_terms")
        .agg(F.count("*").alias("article_count"))
    )
    week_total = F.sum("article_count").over(Window.partitionBy("week_start"))
    return counts.withColumn("share", col("article_count") / week_total)


def assign_topics(
    headlines: DataFrame, context_cols: Sequence[str], num_topics: int, seed: int = 7
) -> DataFrame:
    """Replace each row's ``title`` with a ``topic`` and its ``top_terms``.

    ``context_cols`` lists the columns across which boilerplate is evenly distributed. Every title
    with at least one non-stop word is assigned a topic.
    """
    stop_words = lit(StopWordsRemover.loadDefaultStopWords("portuguese"))
    words = array_except(terms(coalesce("title", lit(""))), stop_words)
    tokenized = materialize(
        headlines.withColumn("words", words)
        .withColumn("slots", array_distinct(transform("words", _feature_index)))
        .drop("title")
    )
    no_topic = {"topic": lit(None).cast("int"), "top_terms": lit(None).cast("string")}
    unassigned = (
        tokenized.filter(size("words") == 0)
        .drop("words", "slots")
        .withColumns(no_topic)
    )
    weights, num_features = materialize_counted(
        _compute_feature_weights(tokenized, context_cols)
    )
    if not num_features:
        return unassigned
    assigned = materialize(
        _cluster_headlines(
            tokenized.filter(size("words") > 0), weights, num_topics, seed
        )
    )
    with_top_terms = join_lookup(
        assigned, materialize(_get_top_terms(assigned, weights)), "topic"
    )
    return with_top_terms.select(unassigned.columns).unionByName(unassigned)


def _feature_index(word: Column) -> Column:
    return pmod(xxhash64(word), lit(_NUM_FEATURES)).cast("string")


def _cluster_headlines(
    tokenized: DataFrame, weights: DataFrame, num_topics: int, seed: int
) -> DataFrame:
    feature_ids, scales = zip(*sorted(weights.collect()), strict=True)
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(feature_ids), "slots", "counts"
    )
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(scales), inputCol="counts", outputCol="features"
    )
    vectors = scaler.transform(vectorizer.transform(tokenized))
    model = KMeans(
        k=_CLUSTERS_PER_TOPIC * num_topics,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        distanceMeasure="cosine",
    ).fit(vectors)
    centroids = np.array(model.clusterCenters())
    sizes = np.array(model.summary.clusterSizes[: len(centroids)])
    topic = lit(_merge_clusters(sizes[:, None] * centroids, num_topics))[
        col("prediction")
    ]
    return model.transform(vectors).select(*tokenized.columns, topic.alias("topic"))


def _merge_clusters(sums: np.ndarray, num_topics: int) -> list[int]:
    """Merge clusters, given as the sums of their unit vectors, until ``num_topics`` remain.

    K-means with exactly that many clusters often merges two topics and splits a third.
    Over-clustering first avoids this. Each step merges the pair that loses the least cohesion.
    """
    cluster_to_topic = np.arange(len(sums))
    while len(sums) > num_topics:
        dot_products = sums @ sums.T
        squared_norms = dot_products.diagonal()
        merged_norms = np.sqrt(
            squared_norms[:, None] + squared_norms + 2 * dot_products
        )
        loss = np.sqrt(squared_norms)[:, None] + np.sqrt(squared_norms) - merged_norms
        np.fill_diagonal(loss, np.inf)
        target, source = sorted(np.unravel_index(loss.argmin(), loss.shape))
        sums[target] += sums[source]
        sums = np.delete(sums, source, axis=0)
        cluster_to_topic[cluster_to_topic == source] = target
        cluster_to_topic[cluster_to_topic > source] -= 1
    return cluster_to_topic.tolist()


def _compute_feature_weights(
    tokenized: DataFrame, context_cols: Sequence[str]
) -> DataFrame:
    """Weight each hashed word by its IDF times its highest specificity over the context columns.

    Specificity is the KL divergence of the word's context distribution from that of all articles,
    minus a correction for small-sample bias.
    """
    total = tokenized.count()
    contexts = array(
        *(coalesce(col(name).cast("string"), lit("")) for name in context_cols)
    )
    exploded = tokenized.select("slots", posexplode(contexts).alias("kind", "context"))
    baseline_shares = materialize(
        exploded.groupBy("kind", "context").agg(
            (F.count("*") / total).alias("usual_share")
        )
    )
    count, doc_freq = col("count"), F.sum("count")
    divergence = F.sum(count * log(count / col("usual_share"))) / doc_freq - log(
        doc_freq
    )
    bias_correction = (F.count("*") - 1) / doc_freq
    shrinkage = col("articles") / (col("articles") + _SHRINKAGE_PRIOR_COUNT)
    specificity = greatest(
        lit(_BOILERPLATE_WEIGHT), shrinkage * least(lit(1), F.max("excess"))
    )
    return (
        exploded.withColumn("slot", explode("slots"))
        .groupBy("slot", "kind", "context")
        .count()
        .transform(join_lookup, baseline_shares, "kind", "context")
        .groupBy("slot", "kind")
        .agg(doc_freq.alias("articles"), (divergence - bias_correction).alias("excess"))
        .groupBy("slot", "articles")
        .agg((specificity * log1p(total / col("articles"))).alias("weight"))
        .drop("articles")
    )


def _get_top_terms(assigned: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each topic's ``top_terms``: the words with the highest weighted counts."""
    rank_window = Window.partitionBy("topic").orderBy(
        desc(col("count") * col("weight")), "word"
    )
    ranked_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return (
        assigned.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
        .withColumn("slot", _feature_index(col("word")))
        .transform(join_lookup, weights, "slot")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= _NUM_TOP_TERMS)
        .groupBy("topic")
        .agg(array_join(ranked_words, " ").alias("top_terms"))
    )
