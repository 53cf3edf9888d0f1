"""Test graph algorithms against exact reference solutions."""

import random
from itertools import permutations

import numpy as np
import pytest

from tests.builders import frame
from tests.compare import to_records
from tickerlake.operators.graphs import compute_co_occurrence_rank, connected_components
from tickerlake.queries.mentions import co_mention_rank
from tickerlake.queries.shared_sql import ARTICLES_CTE, build_mentions_cte


def assert_ranks(ranks_df, groups):
    nodes = sorted({node for group in groups if len(group) > 1 for node in group})
    node_index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for group in groups:
        for src, dst in permutations(group, 2):
            weights[node_index[src], node_index[dst]] += 1
    weighted_degrees = weights.sum(axis=0)
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weighted_degrees
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(nodes), 0.15 / len(nodes))
    )

    actual = sorted(ranks_df.collect())
    degrees = (weights > 0).sum(axis=0)
    assert [row[:3] for row in actual] == list(
        zip(nodes, degrees, weighted_degrees, strict=True)
    )
    assert [row.score for row in actual] == pytest.approx(expected_scores, rel=1e-3)
    assert sum(row.score for row in actual) == pytest.approx(1, abs=1e-9)


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = [f"chain-{i}" for i in range(600)]
    random.Random(1).shuffle(chain)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [("star-hub", f"star-{i}") for i in range(500)] * 2
    edges += [(f"ring-{a}", f"ring-{b}") for a, b in ((1, 2), (2, 3), (3, 1), (1, 1))]
    edges_df = frame(spark, "a string, b string", [{"a": a, "b": b} for a, b in edges])
    labels = to_records(connected_components(edges_df))
    assert len(labels) == 600 + 501 + 3
    components = {(row["node"].split("-")[0], row["component"]) for row in labels}
    assert len(components) == 3 and all(
        component.startswith(prefix) for prefix, component in components
    )


def test_co_occurrence_rank_on_star_path_and_large_overlapping_groups(spark):
    groups = [["hub", f"leaf{i}"] for i in range(40) for _ in range(1 + i % 3)]
    groups += [[f"path{i}", f"path{i + 1}"] for i in range(6)]
    groups += [
        [f"leaf{i}" for i in id_range] for id_range in (range(30, 200), range(190, 230))
    ]
    groups += [["alone"], []]
    groups_df = frame(
        spark, "members array<string>", [{"members": group} for group in groups]
    )
    assert_ranks(compute_co_occurrence_rank(groups_df), groups)


def test_co_mention_rank(spark, inputs, sql):
    query = f"WITH {ARTICLES_CTE}, {build_mentions_cte('articles')} SELECT list(symbol) FROM mentions"
    groups = sql(inputs, f"{query} GROUP BY link").column(0).to_pylist()
    assert_ranks(co_mention_rank(spark, inputs), groups)
