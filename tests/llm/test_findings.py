"""Tests for joining annotation tables of different sizes back to documents."""

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.llm.corpora import corpus, make_edge_case_rows, random_text
from tickerlake.llm.bloom import BloomFilter
from tickerlake.llm.corpus import join_annotations
from tickerlake.sources.scratch import materialize

ROWS = [
    *((doc_id, random_text(doc_id, 200)) for doc_id in range(1000)),
    *make_edge_case_rows(),
]
FINDINGS = [
    (doc_id, f"about {doc_id}")
    for doc_id in (*range(0, 1000, 50), 9000, 9099, -1, None)
]


@pytest.fixture(scope="module")
def texts(spark):
    return materialize(corpus(spark, ROWS))


@pytest.fixture(scope="module")
def findings(spark):
    return materialize(spark.createDataFrame(FINDINGS, "doc_id int, finding string"))


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute ``df`` and sum the row counts of the shuffle stages in its final plan."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return sum(
        map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^,)]+)", plan.getvalue()))
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_prefiltered_join_matches_plain_join(texts, findings, nothing_broadcast, how):
    for annotations_df in (findings, findings.filter("false")):
        actual_df = join_annotations(texts, annotations_df, "doc_id", how)
        expected_df = texts.join(annotations_df, "doc_id", how)
        assert actual_df.dtypes == expected_df.dtypes
        assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_small_annotation_table_avoids_shuffle(texts, findings):
    assert count_shuffled_rows(join_annotations(texts, findings, "doc_id", "anti")) == 0


def test_prefilter_reduces_shuffle_for_large_annotation_table(
    texts, findings, nothing_broadcast, monkeypatch
):
    filtered_df = join_annotations(texts, findings, "doc_id", "anti")
    monkeypatch.setattr("tickerlake.llm.corpus.USEFUL_MEMBERS", 1)
    unfiltered_df = join_annotations(texts, findings, "doc_id", "anti")
    assert (
        0 < count_shuffled_rows(filtered_df) < count_shuffled_rows(unfiltered_df) / 10
    )
    assert Counter(filtered_df.collect()) == Counter(unfiltered_df.collect())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(100_000).selectExpr(
        "id < 8000 AS is_member", "xxhash64(id) AS hash"
    )
    bloom_filter = BloomFilter.of(
        hashes_df.filter("is_member"), "hash", bits_per_member=16
    )
    match_counts_df = (
        hashes_df.filter(bloom_filter.may_hold(col("hash")))
        .groupBy("is_member")
        .count()
    )
    counts = dict(match_counts_df.collect())
    assert counts[True] == 8000 and counts[False] < 920
