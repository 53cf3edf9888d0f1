"""Test URL rules on known cases, and the model against a Python reference and on unseen hosts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tests.compare import to_records, get_sample_dir, values
from tests.llm.corpora import corpus, random_text, uses_python_udf
from tickerlake.llm.queries import URL_RULES, url_verdicts
from tickerlake.llm.url_filter import classify_urls

EXAMPLES_SCHEMA = "url string, rejected boolean"


def pages(spark, rows):
    return corpus(spark, rows).withColumnsRenamed({"doc_id": "page_id", "text": "url"})


def make_synthetic_url(seed):
    name = random_text(seed, 1, "aeioubdklmnrst")
    spam_suffix = (
        ""
        if seed % 3
        else random.Random(seed).choice(["-jackpot", "-freespins", "4win"])
    )
    return f"https://{name}{spam_suffix}.example/{random_text(-seed, 1)}"


def mean_log_probability(training_urls, url):
    def extract_ngrams(text):
        padded = f"\2\2\2\2{text.lower()}\3"
        return [padded[i : i + 5] for i in range(len(padded) - 4)]

    by_context = defaultdict(Counter)
    for ngram in (
        ngram for example in training_urls for ngram in extract_ngrams(example)
    ):
        for start in range(5):
            by_context[ngram[start:4]][ngram[4]] += 1
    total_log_prob = 0
    for ngram in extract_ngrams(url):
        prob = 1 / 256
        for counts in filter(
            None, (by_context[ngram[start:4]] for start in reversed(range(5)))
        ):
            prob = (counts[ngram[4]] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        total_log_prob += math.log(prob)
    return total_log_prob / len(extract_ngrams(url))


def test_rules_classify_edge_case_urls_without_training_examples(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/x", "example.net", "/EN/x", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        (
            "x://example.com/de/a://b.org/",
            "example.com",
            "/de/a://b.org/",
            "example.com/de/",
            "block",
        ),
        ("://É.org/fr/\n😀", "É.org", "/fr/\n😀", "org/fr/", "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://a.org/" + "é" * 50_000, "a.org", "/" + "é" * 50_000, None, "allow"),
        *((url, "", "", None, "allow") for url in ("a.net/", "", None)),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    urls_df = pages(spark, [(page_id, case[0]) for page_id, case in rows])
    actual = classify_urls(
        urls_df, spark.createDataFrame([], EXAMPLES_SCHEMA), URL_RULES
    )
    assert not uses_python_udf(actual)
    columns = ("page_id", "url", "host", "path", "rule", "verdict")
    assert Counter(values(actual, *columns)) == Counter(
        (page_id, *case) for page_id, case in rows
    )


def test_model_matches_reference_and_classifies_unseen_hosts(spark, nothing_broadcast):
    labelled = [(make_synthetic_url(seed), seed % 3 == 0) for seed in range(1, 600)]
    examples_df = spark.createDataFrame(
        labelled + labelled[:9] + [(None, True), ("a", None)], EXAMPLES_SCHEMA
    )
    unseen_df = pages(
        spark, [(seed, make_synthetic_url(seed)) for seed in range(1000, 1200)]
    )
    actual = to_records(classify_urls(unseen_df, examples_df))
    assert (
        sum((row["verdict"] == "block") == (row["page_id"] % 3 == 0) for row in actual)
        >= 190
    )
    assert sum(row["rejection"] for row in actual) / 200 == pytest.approx(
        1 / 3, abs=0.05
    )

    train_set = set(
        examples_df.dropna().filter(pmod(xxhash64("url"), lit(5)) != 0).collect()
    )
    for row in actual[:5]:
        rejected_log_prob, accepted_log_prob = (
            mean_log_probability(
                [url for url, label in train_set if label == target], row["url"]
            )
            for target in (True, False)
        )
        assert row["log_ratio"] == pytest.approx(
            rejected_log_prob - accepted_log_prob, abs=1e-8
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            pages(spark, []), spark.createDataFrame([], EXAMPLES_SCHEMA)
        ).count()
        == 0
    )


def test_query_blocks_unwanted_hosts_with_no_matching_rule(spark):
    actual = to_records(
        url_verdicts(spark, get_sample_dir("sf0.1")).filter(col("rule").isNull())
    )
    outcomes = Counter(
        ("-" in row["host"], row["verdict"] == "block") for row in actual
    )
    assert outcomes[True, True] > 9 * outcomes[True, False]
    assert outcomes[False, False] > 9 * outcomes[False, True]
