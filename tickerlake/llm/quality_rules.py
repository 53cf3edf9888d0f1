"""Quality rules with thresholds calibrated to bound the false rejection rate.

Based on Angelopoulos et al., "Learn then Test" (2021). Each threshold on a fixed grid defines the
null hypothesis "this rejects too many good documents", which is checked on labelled documents with
an exact binomial test. The significance level is Bonferroni-corrected across strata and rules.
Thresholds within a rule need no further correction: their p-values decrease as the threshold is
relaxed, so they form a fixed-sequence test.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    ceil,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    max_by,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from tickerlake.llm.corpus import broadcast_if_small
from tickerlake.llm.text_statistics import text_statistics
from tickerlake.operators.lookups import join_lookup
from tickerlake.sources.scratch import materialize

# Each rule limits the ratio of two text statistics, expressed as an integer percentage.
RATIO_RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "stutters": ("n_stutters", "n_words"),
}


@dataclass(frozen=True)
class QualityPolicy:
    """Thresholds for the two fixed base rules and the risk budget for the calibrated ``rules``.

    With probability ``confidence``, simultaneously across all strata, the calibrated rules together
    reject at most a ``false_rejection`` fraction of the good documents that pass the base rules.
    This assumes that labelled documents are a random sample of their stratum.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    false_rejection: float = 0.1
    confidence: float = 0.9
    rules: Mapping[str, tuple[str, str]] = field(default_factory=RATIO_RULES.copy)


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str,
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Return ``compute_quality_metrics`` output plus calibrated ``failed_rules`` and a ``kept`` flag.

    ``labels`` marks documents by ``doc_id`` as good (``quality`` 1) or bad (0). No model is trained
    on the labels, so all are used as the holdout set. ``stratum`` names a column of ``documents``.

    Null or empty texts have no words and fail the base rules. Null is treated as a regular stratum.
    If a stratum has too few labels to certify a threshold, only the base rules apply. Null labels
    are ignored. Duplicate rows are preserved in the output but count once during calibration. Empty
    input returns no rows.
    """
    metrics = materialize(compute_quality_metrics(documents, stratum, policy))
    threshold_map = map_from_entries(collect_list(struct("rule", "max_percent")))
    thresholds = materialize(
        calibrate_thresholds(metrics, labels, policy)
        .groupBy(_null_safe_stratum_key())
        .agg(threshold_map.alias("limits"))
    )
    violations = map_filter(
        _rule_percentages(policy), lambda rule, percent: percent > col("limits")[rule]
    )
    return (
        join_lookup(
            metrics.select("*", _null_safe_stratum_key()),
            thresholds,
            "stratum_key",
            how="left",
        )
        .select(*metrics.columns, map_keys(violations).alias("failed_rules"))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def compute_quality_metrics(
    documents: DataFrame, stratum: str, policy: QualityPolicy
) -> DataFrame:
    """Return the ``doc_id``, ``stratum``, text statistics and ``base_failed`` flag for each row."""
    stats = inline(array(text_statistics(col("text"))))
    is_too_short = col("n_words") < policy.min_words
    is_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * col(
        "n_words"
    )
    metrics = documents.select("doc_id", col(stratum).alias("stratum"), stats)
    return metrics.withColumn("base_failed", is_too_short | is_repetitive)


def calibrate_thresholds(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Return the selected ``max_percent`` and its test statistics per ``stratum`` and ``rule``.

    Any threshold that passes its test satisfies the guarantee. Among those, select the one with the
    highest gain (bad documents rejected minus good documents rejected), taking the median threshold
    on ties. Rules with no positive gain are omitted.
    """
    histograms = materialize(_build_histograms(metrics, labels, policy))
    significance_level = (1 - policy.confidence) / max(histograms.count(), 1)
    risk_per_rule = policy.false_rejection / len(policy.rules)

    def count_above(threshold: Column, label: str) -> Column:
        buckets = F.filter("cells", lambda bucket: bucket["percent"] > threshold)
        return aggregate(
            buckets, lit(0).cast("long"), lambda acc, bucket: acc + bucket[label]
        )

    good_rejected = col("good_rejected")
    n_good = col("n_good")
    p_value = when(
        good_rejected <= risk_per_rule * n_good,
        binomial_cdf(good_rejected, n_good, risk_per_rule),
    )
    valid_thresholds = (
        histograms.withColumn("max_percent", explode(sequence(lit(0), lit(99))))
        .withColumns(
            {
                "n_good": count_above(lit(-1), "good"),
                "good_rejected": count_above(col("max_percent"), "good"),
                "bad_rejected": count_above(col("max_percent"), "bad"),
            }
        )
        .withColumns({"gain": col("bad_rejected") - good_rejected, "p_value": p_value})
        .filter((col("gain") > 0) & (col("p_value") <= significance_level))
    )
    threshold_stats = struct(
        "max_percent", "n_good", "good_rejected", "bad_rejected", "p_value"
    )
    return (
        valid_thresholds.groupBy("stratum", "rule", "gain")
        .agg(sort_array(collect_list(threshold_stats)).alias("tied"))
        .groupBy("stratum", "rule")
        .agg(max_by(get("tied", shiftright(size("tied"), 1)), "gain").alias("best"))
        .select("stratum", "rule", "best.*")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the binomial probability P(X <= ``successes``), summing the terms in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + log(
            (trials - k + 1) / k * (probability / (1 - probability))
        )
        log_cdf = greatest(acc["total"], log_pmf) + log1p(
            exp(-F.abs(acc["total"] - log_pmf))
        )
        return struct(log_pmf.alias("term"), log_cdf.alias("total"))

    log_pmf_zero = trials * math.log1p(-probability)
    k_values = array_remove(sequence(lit(0), successes), 0)
    result = aggregate(
        k_values,
        struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total")),
        add_term,
    )
    return exp(result["total"])


def _build_histograms(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Count good and bad documents in up to 101 percentage buckets (``cells``) per stratum and rule."""
    deduped_labels = materialize(
        labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    )
    quality = col("quality")
    return (
        metrics.filter(~col("base_failed"))
        .join(broadcast_if_small(deduped_labels).filter(quality.isNotNull()), "doc_id")
        .dropDuplicates(["doc_id", "stratum"])
        .select(
            "stratum",
            quality,
            explode(_rule_percentages(policy)).alias("rule", "percent"),
        )
        .groupBy("stratum", "rule", "percent")
        .agg(count_if(quality == 1).alias("good"), count_if(quality == 0).alias("bad"))
        .groupBy("stratum", "rule")
        .agg(collect_list(struct("percent", "good", "bad")).alias("cells"))
    )


def _rule_percentages(policy: QualityPolicy) -> Column:
    """Map each rule to its ratio as a percentage, rounded up and capped at 100."""
    percentages = (
        least(ceil(100 * col(numerator) / greatest(denominator, lit(1))), lit(100))
        for numerator, denominator in policy.rules.values()
    )
    return map_from_arrays(lit(list(policy.rules)), array(*percentages))


def _null_safe_stratum_key() -> Column:
    """Wrap the stratum in a struct to make a null-safe join key."""
    return struct("stratum").alias("stratum_key")
