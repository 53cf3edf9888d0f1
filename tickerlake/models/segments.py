"""Clustering of symbols by volatility and liquidity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lag,
    lit,
    log,
    median,
    stddev_pop,
)

from tickerlake.operators.quotes import by_symbol_and_date, priced_bars
from tickerlake.sources.scratch import materialize

_FEATURES = ("movement", "liquidity")


def compute_symbol_features(history: DataFrame, min_bars: int = 30) -> DataFrame:
    """Compute the median absolute log return and mean log turnover for each symbol."""
    log_close = log("close")
    return (
        priced_bars(history, "volume")
        .filter(col("volume") > 0)
        .withColumn(
            "move", F.abs(log_close - lag(log_close).over(by_symbol_and_date()))
        )
        .groupBy("symbol")
        .agg(
            median("move").alias("movement"),
            avg(log_close + log("volume")).alias("liquidity"),
            count("*").alias("bars"),
        )
        .filter(col("bars") >= min_bars)
        .drop("bars")
    )


def cluster_symbols(
    history: DataFrame, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Add a k-means ``cluster`` to each symbol's features, numbered from least to most liquid."""
    features = materialize(compute_symbol_features(history))
    num_symbols, *stddevs = features.agg(
        count("*"), *map(stddev_pop, _FEATURES)
    ).first()
    if not num_symbols:
        return features.withColumn("cluster", lit(0))
    scaled = (
        col(name) / (stddev or 1.0)
        for name, stddev in zip(_FEATURES, stddevs, strict=True)
    )
    vectors = features.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=5e-3).fit(vectors)
    liquidity = [
        center[_FEATURES.index("liquidity")] for center in model.clusterCenters()
    ]
    clusters_by_liquidity = sorted(range(len(liquidity)), key=liquidity.__getitem__)
    cluster = array_position(lit(clusters_by_liquidity), col("prediction")) - 1
    return model.transform(vectors).select(
        *features.columns, cluster.cast("int").alias("cluster")
    )
