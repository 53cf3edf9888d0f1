"""Tests for benchmark overlap detection against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.compare import assert_same_rows, get_sample_dir, values
from tests.llm.corpora import (
    ascii_lower,
    corpus,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
)
from tickerlake.llm import bloom
from tickerlake.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_matches,
)
from tickerlake.llm.queries import benchmark_overlap

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_overlap(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "hit": sorted(hit_positions),
            "items": sorted(matched_ids),
        }


def assert_overlap(spark, rows, items):
    actual = [
        {
            "doc_id": row.doc_id,
            "n_words": row.n_words,
            "hit": [position for span in row.hit_spans for position in range(*span)],
            "items": row.item_ids,
        }
        for row in find_benchmark_matches(
            corpus(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
        ).collect()
    ]
    assert_same_rows(actual, list(brute_force_overlap(rows, items)))


def test_overlap_with_long_short_and_edge_case_items(spark):
    words = random_text("item", 30, "abcdefgh").split()
    items = [
        (10, " ".join(words)),
        (9, " ".join(words[5:20])),
        (2, "One"),
        (3, "two words"),
    ]
    items += [
        (3, "two words"),
        (4, "É a b"),
        (5, None),
        (6, "?!"),
        (None, "nameless item"),
    ]
    texts = [
        " ".join(words[:9]),
        " ".join(words[9:19]),
        " -\n".join(words).upper(),
        "two",
        "words",
    ]
    texts += [
        "x two_words, two words",
        "é a b",
        "É A b",
        "a nameless item",
        " ".join(words[20:]),
    ]
    assert_overlap(
        spark,
        [*enumerate(texts), *make_edge_case_rows(), (1, "another text"), (3, "one")],
        items,
    )


def test_overlap_with_small_vocabulary_and_saturated_bloom_filter(
    spark, nothing_broadcast, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BITS", 64)
    rng = random.Random(3)

    def make_text(num_words):
        return " ".join(rng.choices("abc", [5, 3, 1], k=num_words))

    items = [(item_id, make_text(rng.randint(6, 14))) for item_id in range(40)]
    assert_overlap(spark, [(doc_id, make_text(doc_id)) for doc_id in range(150)], items)


def test_partial_containment_detects_single_word_edits(spark):
    words = random_text("item", 10).split()
    variants = [
        [*words[:position], "other", *words[position + 1 :]] for position in range(10)
    ]
    rows = [
        *enumerate(map(" ".join, variants)),
        (10, " ".join(words[:6] + ["other"] * 4)),
    ]
    benchmark_df = spark.createDataFrame([(1, " ".join(words))], BENCHMARK_SCHEMA)
    docs = corpus(spark, rows)
    filtered_df = drop_contaminated(docs, benchmark_df, MatchConfig(containment=0.6))
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id") == [(10,)]


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    assert_overlap(spark, rows, items)


def test_query_on_sample_corpus(spark):
    items = read_sample_rows("sf0.01", "benchmark", "item_id")
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_words": row["n_words"],
            "n_hit": len(row["hit"]),
            "n_items": len(row["items"]),
            "items_sha256": hashlib.sha256(
                ",".join(sorted(map(str, row["items"]))).encode()
            ).hexdigest(),
            "contaminated": bool(row["hit"]),
        }
        for row in brute_force_overlap(read_sample_rows("sf0.01"), items)
    ]
    assert_same_rows(benchmark_overlap(spark, get_sample_dir("sf0.01")), expected)
