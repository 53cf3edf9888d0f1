"""Test text metrics against a Python reference and threshold calibration against its risk bound."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.compare import (
    assert_same_rows,
    read_input_records,
    to_records,
    get_sample_dir,
    values,
)
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    random_text,
    uses_python_udf,
    read_sample_rows,
)
from tickerlake.llm.quality_rules import (
    QualityPolicy,
    apply_quality_rules,
    binomial_cdf,
    calibrate_thresholds,
    compute_quality_metrics,
)
from tickerlake.llm.queries import quality_rule_verdicts

LABELS_SCHEMA = "doc_id long, quality int"


def expected_base_counts(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_base_counts_match_reference_on_unlabelled_edge_cases(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(["a ", "b ", "\n", "#"], [9, 3, 2, 1], k=n))
        for n in range(80)
    ]
    repeated = "a b c d e x a b c d e"
    texts += [
        f"{repeated} {random_text(1, 39)}",
        f"{repeated} {random_text(1, 38)}",
        "a\r\na\n \n \na\u00a0b\x85",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = [expected_base_counts(*row) for row in rows]
    actual = apply_quality_rules(
        corpus(spark, rows), spark.createDataFrame([], LABELS_SCHEMA), "group"
    )
    assert_same_rows(actual.select(*expected[0]), expected)
    assert all(row["kept"] != row["base_failed"] for row in to_records(actual))


def test_only_strata_with_enough_labels_get_thresholds(spark):
    rows, labels = [], []
    for stratum, good_count in (("large", 400), (None, 400), ("small", 30)):
        for i in range(good_count + 10):
            text = random_text(len(rows), 20)
            labels.append((len(rows), int(i < good_count)))
            rows.append(
                (
                    len(rows),
                    text if i < good_count else text.replace(" ", " | "),
                    stratum,
                )
            )
    documents_df = spark.createDataFrame(rows, "doc_id long, text string, site string")
    labels_df = spark.createDataFrame([*labels, (0, None), (None, 0)], LABELS_SCHEMA)
    rejected_df = apply_quality_rules(documents_df, labels_df, "site").filter(
        ~col("kept")
    )
    assert values(
        rejected_df.groupBy("stratum", "failed_rules").count(), "stratum", "count"
    ) == [
        ("large", 10),
        (None, 10),
    ]


def test_risk_bound_holds_per_stratum_when_classes_overlap(spark):
    """Good texts have 1 to 100 symbols per 100 words, so threshold c rejects (100 - c)% of them."""
    rng = random.Random(5)
    rows = [
        (doc_id, doc_id % 20, rng.randint(1, 100), 100, False)
        for doc_id in range(60_000)
    ]
    schema = (
        "doc_id long, stratum int, n_symbols long, n_words long, base_failed boolean"
    )
    labels_df = spark.range(60_000).select(
        col("id").alias("doc_id"), (col("id") < 20_000).cast("int").alias("quality")
    )
    policy = QualityPolicy(confidence=0.99, rules={"symbols": ("n_symbols", "n_words")})
    thresholds = to_records(
        calibrate_thresholds(spark.createDataFrame(rows, schema), labels_df, policy)
    )
    assert len(thresholds) == 20
    assert all(
        90 <= row["max_percent"] <= 96 and row["p_value"] <= 0.01 / 20
        for row in thresholds
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 50), (3, 50), (50, 50), (900, 20_000)]
    cdf = binomial_cdf(col("k"), col("n"), 0.05)
    for k, n, actual in (
        spark.createDataFrame(cases, "k long, n long").select("*", cdf).collect()
    ):
        numerator = sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1))
        assert actual == pytest.approx(numerator / 20**n, rel=1e-8)


def test_handles_empty_corpus_and_metrics_use_no_python_udf(spark):
    empty_df = corpus(spark, [])
    assert (
        apply_quality_rules(
            empty_df, spark.createDataFrame([], LABELS_SCHEMA), "group"
        ).count()
        == 0
    )
    assert not uses_python_udf(
        compute_quality_metrics(empty_df, "group", QualityPolicy())
    )


def test_query_matches_reference_and_labels_on_sample_corpus(spark):
    input_dir = get_sample_dir("sf0.1")
    expected = [expected_base_counts(*row) for row in read_sample_rows("sf0.1")]
    actual = quality_rule_verdicts(spark, input_dir).toArrow()
    assert_same_rows(actual.drop_columns("kept"), expected)
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_records(input_dir, "labels")
    }
    outcomes = Counter(
        (labels.get(row["doc_id"]), row["kept"]) for row in to_records(actual)
    )
    assert outcomes[1, False] < 0.05 * outcomes[1, True]
    assert outcomes[0, True] < 0.05 * outcomes[0, False]
