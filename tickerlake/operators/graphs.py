"""Iterative graph algorithms as joins and aggregations, materializing state after each step."""

import math

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tickerlake.operators.keyed import group_by_long_text
from tickerlake.operators.lookups import fits_broadcast, join_lookup
from tickerlake.sources.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_counted,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with a representative of its ``component``.

    Each step maps every node to the node with the smallest hash among itself and its neighbours,
    then contracts the graph. The graph shrinks by a constant factor in expectation, so even a long
    chain takes a logarithmic number of steps (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). The first step compares node values instead of hashes, which
    immediately resolves any star centred on its smallest node.
    """
    mappings = []
    edges, edge_count = _simplify_edges(edges.toDF("one", "other"))
    while edge_count:
        mappings.append(materialize(_assign_components(edges, step=len(mappings))))
        contracted, edge_count = _simplify_edges(_contract_edges(edges, mappings[-1]))
        drop_scratch_tables(edges)
        edges = contracted
    return _compose_mappings(mappings) if mappings else edges.toDF("node", "component")


def compute_co_occurrence_rank(
    groups: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute ``neighbours``, ``strength`` and PageRank ``score`` for each co-occurring ``node``.

    Each row's ``members`` is an array of distinct nodes, and adds 1 to the edge weight of every
    pair in it. Scores propagate from nodes to groups and back, without an explicit edge list.
    ``tolerance`` bounds the relative error of every score.
    """
    memberships = materialize(
        groups.filter(size("members") > 1)
        .groupBy(sort_array("members").alias("members"))
        .agg(count("*").alias("weight"))
        .withColumns({"group": sha2(to_json("members"), 256), "size": size("members")})
        .select("group", "size", "weight", explode("members").alias("node"))
    )
    nodes = materialize(
        memberships.groupBy("node").agg(
            F.sum(col("weight") * (col("size") - 1)).alias("strength"),
            F.max(struct("size", "group")).alias("largest"),
        )
    )
    scores = _page_rank(
        memberships, nodes.select("node", "strength"), damping, tolerance
    )
    return _count_neighbours(memberships, nodes).join(scores, "node")


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = (
        least("one", "other").alias("one"),
        greatest("one", "other").alias("other"),
    )
    return materialize_counted(
        edges.filter(col("one") != col("other")).select(*endpoints).distinct()
    )


def _assign_components(edges: DataFrame, step: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        priority = xxhash64(lit(step), endpoint) if step else lit(0)
        return struct(priority.alias("draw"), col(endpoint).alias("holder"))

    candidates = edges.select(
        explode(array("one", "other")).alias("node"),
        least(sort_key("one"), sort_key("other")).alias("ticket"),
    )
    assignments = group_by_long_text(candidates, "node").agg(
        F.min("ticket").alias("winner"), count("*").alias("degree")
    )
    return assignments.select("node", col("winner.holder").alias("component"), "degree")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map endpoints to components, using node degrees to find hot keys without recounting edges."""
    for endpoint in ("one", "other"):
        degrees = mapping.select(
            col("node").alias(endpoint), col("degree").alias("count")
        )
        edges = _relabel(edges, endpoint, mapping, degrees)
    return edges


def _compose_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-step node mappings, from last to first. Small mappings share one job."""
    labels = mappings[-1]
    scratch_tables = list(mappings)
    for mapping in reversed(mappings[:-1]):
        if labels is not mappings[-1] and not fits_broadcast(labels):
            labels = materialize(labels)
            scratch_tables.append(labels)
        labels = _relabel(mapping, "component", labels)
    labels = materialize(labels.select("node", "component"))
    drop_scratch_tables(*scratch_tables)
    return labels


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    lookup = labels.select(col("node").alias(column), col("component").alias("label"))
    labelled = join_lookup(df, lookup, column, how="left", counts=counts)
    return labelled.withColumn(column, coalesce("label", column)).select(df.columns)


def _count_neighbours(memberships: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count neighbours from each node's largest group size, enumerating only those outside it."""
    largest = nodes.select("node", col("largest.group").alias("largest_group"))
    group_members = memberships.select("group", col("node").alias("fellow"))
    extra_counts = (
        join_lookup(memberships, largest, "node")
        .filter(col("group") != col("largest_group"))
        .join(group_members, "group")
        .select("node", col("largest_group").alias("group"), "fellow")
        .distinct()
        .join(group_members, ["group", "fellow"], "left_anti")
        .groupBy("node")
        .agg(count("*").alias("further"))
    )
    neighbours = col("largest.size") - 1 + coalesce("further", lit(0))
    return nodes.join(extra_counts, "node", "left").select(
        "node", neighbours.alias("neighbours")
    )


def _page_rank(
    memberships: DataFrame, nodes: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve ``(S - damping * W) flow = teleport``, where a score is ``strength * flow``.

    ``W`` holds the edge weights and the diagonal ``S`` the strengths. On an undirected graph this
    system is symmetric and positive definite, so conjugate gradients, preconditioned with ``S``,
    converge much faster than power iteration. The variant of Chronopoulos and Gear (1989) needs
    only one matrix-vector product and one reduction per iteration. Once no residual exceeds
    ``tolerance * teleport``, every score has a relative error of at most ``tolerance``.
    """
    node_count, total_strength = nodes.agg(count("*"), F.sum("strength")).first()
    if not node_count:
        return nodes.withColumn("score", lit(0.0))
    teleport = (1 - damping) / node_count
    strength = col("strength")
    residual = col("residual")
    correction = residual / strength
    state = nodes.withColumns(
        {
            "flow": lit(1 / total_strength),
            "residual": teleport - (1 - damping) * strength / total_strength,
            "direction": lit(0.0),
            "direction_image": lit(0.0),
        }
    )
    correction_image = residual - damping * col("inflow")
    metrics = (
        F.max(F.abs(residual)).alias("worst"),
        F.sum(correction * residual).alias("energy"),
        F.sum(correction * correction_image).alias("curvature"),
    )
    previous_energy = step_size = math.inf
    scratch_tables = ()
    while True:
        stats = Observation()
        state = materialize(
            _with_inflow(state, memberships, correction).observe(stats, *metrics)
        )
        drop_scratch_tables(*scratch_tables)
        scratch_tables = (state,)
        max_residual, energy, curvature = (
            stats.get[name] for name in ("worst", "energy", "curvature")
        )
        if max_residual <= tolerance * teleport:
            return state.select(
                "node", strength, (strength * col("flow")).alias("score")
            )
        beta = energy / previous_energy
        previous_energy = energy
        step_size = energy / (curvature - beta * energy / step_size)
        direction = correction + beta * col("direction")
        direction_image = correction_image + beta * col("direction_image")
        state = state.select(
            "node",
            strength,
            (col("flow") + step_size * direction).alias("flow"),
            (residual - step_size * direction_image).alias("residual"),
            direction.alias("direction"),
            direction_image.alias("direction_image"),
        )


def _with_inflow(state: DataFrame, memberships: DataFrame, value: Column) -> DataFrame:
    """Add each node's ``inflow``: the edge-weighted sum of its neighbours' ``value``."""
    neighbour_sum = F.sum("value").over(Window.partitionBy("group")) - col("value")
    inflow = (
        join_lookup(memberships, state.select("node", value.alias("value")), "node")
        .select("node", (col("weight") * neighbour_sum).alias("share"))
        .groupBy("node")
        .agg(F.sum("share").alias("inflow"))
    )
    return state.join(inflow, "node")
