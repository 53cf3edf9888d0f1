"""Scoring URLs by the ratio of two character language models, with built-in functions only.

One Markov model is counted from accepted URLs and one from rejected ones. Each blends all context
lengths by Witten-Bell smoothing, so it relies on a long context only as far as it has seen it. The
counts are tables that grow with the data, and URLs are scored by joining to them.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    right,
    sha2,
    sort_array,
    struct,
    substring,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from tickerlake.llm.logistic import fit_logistic, logistic_probability
from tickerlake.operators.lookups import join_lookup
from tickerlake.sources.scratch import drop_scratch_tables, materialize

_CLASSES = {"accepted": False, "rejected": True}
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
# Calibration sees ratios in hundredths, from -10 to 10.
_BINS_PER_UNIT, _LAST_BIN = 100, 1000


def url_key(url: Column) -> Column:
    """A short stand-in for a URL, which is carried along with each of its characters."""
    return unhex(substring(sha2(coalesce(url, lit("")), 256), 1, 32))


def score_urls(urls: DataFrame, examples: DataFrame, order: int = 4) -> DataFrame:
    """Per distinct ``url_key``, its ``log_ratio`` and its calibrated ``rejection`` probability.

    ``urls`` has a ``url``, and ``examples`` a ``url`` and whether it was ``rejected``. The ratio is
    the mean, over a URL's characters, of their log probability under the rejected model less that
    under the accepted one, given up to ``order`` characters before. A fifth of the examples is
    left out of the counts and maps ratios to probabilities (Platt, 1999).

    Null and empty URLs get no row. A repeated example counts once, as rejected if it ever was.
    Unless the calibration has examples of both classes, ``rejection`` is null.
    """
    rejected = col("rejected")
    distinct = materialize(
        examples.select("url", "rejected")
        .unionByName(urls.select("url"), allowMissingColumns=True)
        .filter(col("url") != "")
        .groupBy("url")
        .agg(F.max(rejected).alias("rejected"))
        .withColumn("url_key", url_key(col("url")))
        .withColumn("calibrates", pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0)
    )
    characters = distinct.withColumn(
        "gram", explode(_extract_ngrams(col("url"), order))
    ).drop("url")
    ratios = _compute_ngram_log_ratios(characters, order)
    scored = materialize(
        join_lookup(characters, ratios, "gram", counts=ratios)
        .groupBy("url_key", "rejected", "calibrates")
        .agg(F.round(avg("log_ratio"), 9).alias("log_ratio"))
    )
    drop_scratch_tables(distinct, ratios)
    rejection = _calibrate_probability(
        scored.filter(col("calibrates") & rejected.isNotNull())
    )
    return scored.select("url_key", "log_ratio", rejection.alias("rejection"))


def _extract_ngrams(url: Column, order: int) -> Column:
    """Each character of the lower-cased URL, and its end, behind the ``order`` before it."""
    padded = concat(lit(_START * order), lower(url), lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _compute_ngram_log_ratios(characters: DataFrame, order: int) -> DataFrame:
    """For every gram of any URL, its ``count`` and the ``log_ratio`` of its last character."""
    label = when(~col("calibrates"), col("rejected"))
    grams = materialize(
        characters.groupBy("gram").agg(
            count("*").alias("count"),
            *(count_if(label == value).alias(name) for name, value in _CLASSES.items()),
        )
    )
    endings = grams.withColumn(
        "ending", explode(array(*(right("gram", lit(n + 1)) for n in range(order + 1))))
    )
    # A context's rows are one per character that follows it, so the alphabet bounds this window.
    context = Window.partitionBy(left("ending", length("ending") - 1))

    def evidence(name: str) -> Column:
        return struct(
            col(name).alias("seen"),
            F.sum(name).over(context).alias("total"),
            count_if(col(name) > 0).over(context).alias("variety"),
        ).alias(name)

    statistics = materialize(
        endings.groupBy("ending")
        .agg(*(F.sum(name).alias(name) for name in _CLASSES))
        .select("ending", *map(evidence, _CLASSES))
    )
    levels = sort_array(collect_list(struct(length("ending"), *_CLASSES)))
    log_ratio = log(
        _interpolate_probability(col("levels.rejected"))
        / _interpolate_probability(col("levels.accepted"))
    )
    ratios = materialize(
        join_lookup(endings.select("gram", "count", "ending"), statistics, "ending")
        .groupBy("gram", "count")
        .agg(levels.alias("levels"))
        .select("gram", "count", log_ratio.alias("log_ratio"))
    )
    drop_scratch_tables(grams, statistics)
    return ratios


def _interpolate_probability(levels: Column) -> Column:
    """A character's probability, refined from the empty context to the longest."""

    def refine(chance: Column, level: Column) -> Column:
        weight = level["total"] + level["variety"]
        return coalesce(
            try_divide(level["seen"] + level["variety"] * chance, weight), chance
        )

    return aggregate(levels, lit(_UNSEEN_CHAR_PROBABILITY), refine)


def _calibrate_probability(held_out: DataFrame) -> Column:
    ratio = col("log_ratio")
    nearest = F.round(ratio * _BINS_PER_UNIT)
    bounded = greatest(least(nearest, lit(_LAST_BIN)), lit(-_LAST_BIN))
    histogram = held_out.groupBy(bounded / _BINS_PER_UNIT, "rejected").count().collect()
    if len({row.rejected for row in histogram}) < 2:
        return lit(None).cast("double")
    ratios, rejected, counts = np.array(sorted(histogram), float).T
    weights = fit_logistic(
        np.column_stack([np.ones(len(ratios)), ratios]), rejected, counts
    )
    return logistic_probability(weights, [lit(1), ratio])
