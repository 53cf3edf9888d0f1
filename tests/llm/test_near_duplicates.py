"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_same_rows, get_sample_dir, values
from tests.llm.corpora import (
    ascii_lower,
    corpus,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
)
from tickerlake.llm.arrays import lengths_to_offsets
from tickerlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tickerlake.llm.queries import near_duplicate_groups
from tickerlake.llm.similarity_sketch import EMPTY_BIN, sketch_sets


def shingles(text, shingle_size):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_near_duplicates(rows, shingle_size):
    shingle_sets = {
        doc_id: shingles(text, shingle_size)
        for doc_id, text in rows
        if doc_id is not None
    }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 100 * overlap >= 80 * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            min_id, max_id = sorted((component_ids[left_id], component_ids[right_id]))
            if min_id != max_id:
                component_ids = {
                    doc_id: min_id if root == max_id else root
                    for doc_id, root in component_ids.items()
                }
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles(text, shingle_size)),
            "component_id": component_ids.get(doc_id),
            "kept": component_ids.get(doc_id) == doc_id,
        }
        for doc_id, text in rows
    ]


def make_edge_case_texts():
    """Build a transitive chain, near-threshold variants, exact duplicates and partial overlaps."""
    rng = random.Random(1)
    chain_words = random_text("stream", 400).split()
    base_words = random_text("base", 120).split()
    texts = [" ".join(chain_words[start : start + 93]) for start in range(0, 300, 10)]
    for i in range(150):
        variant = list(base_words)
        for position in rng.sample(range(0, 120, 10), rng.randint(1, 5)):
            variant[position] = f"edit{rng.randrange(2)}" if i % 3 else f"own{i}"
        texts.append(" ".join(variant))
    texts += [
        f"{random_text('passage', 60)} {random_text(i, 4 + i % 12)}" for i in range(120)
    ]
    texts += [random_text("copy", 40)] * 150 + [
        random_text("copy", 40, "ABC").upper(),
        "a b",
        "A\tB",
        "a b c",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -20)) + make_edge_case_rows()


def test_groups_match_brute_force(spark):
    rows = make_edge_case_texts()
    groups_df = group_near_duplicates(
        corpus(spark, rows), SimilarityConfig(shingle_words=4)
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(rows, 4))


def test_groups_match_brute_force_without_broadcast(spark, nothing_broadcast):
    rows = make_edge_case_texts()
    assert_same_rows(
        group_near_duplicates(corpus(spark, rows)), brute_force_near_duplicates(rows, 5)
    )


def test_query_on_sample_corpus(spark):
    groups_df = near_duplicate_groups(spark, get_sample_dir("sf0.01"))
    assert_same_rows(
        groups_df, brute_force_near_duplicates(read_sample_rows("sf0.01"), 4)
    )


def test_keeps_one_row_per_group(spark):
    text = random_text("text", 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (7, None),
        (8, ""),
        (None, text),
    ]
    duplicate_id_rows = [
        (5, "goes with its id"),
        (9, f"{text} more"),
        (9, "outlasts an exact copy"),
    ]
    docs = corpus(spark, rows + duplicate_id_rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [(3,), (7,), (8,), (9,), (None,)]


def test_empty_corpus(spark):
    assert group_near_duplicates(corpus(spark, [])).count() == 0


@pytest.mark.parametrize("union_size", [5, 50, 2000])
def test_sketches_fill_all_bins_and_stay_within_minhash_variance(union_size):
    unions = np.random.default_rng(0).integers(0, 2**64, (400, union_size), np.uint64)
    subsets = unions[:, : union_size * 4 // 5]
    union_sketches, subset_sketches = (
        sketch_sets(sets.ravel(), lengths_to_offsets(np.full(400, sets.shape[1])), 128)
        for sets in (unions, subsets)
    )
    jaccard_estimates = (union_sketches == subset_sketches).mean(axis=1)
    assert (subset_sketches != EMPTY_BIN).all()
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert jaccard_estimates.var() < 1.2 * 0.8 * 0.2 / 128
