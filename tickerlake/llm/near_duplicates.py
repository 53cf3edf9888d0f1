"""Near-duplicate detection using locality-sensitive hashing (LSH) and exact verification.

1. Documents with identical shingle sets are deduplicated before any comparison.
2. Each sketch band maps to a bucket, whose members are compared only with the bucket's leader.
3. A bucket is resolved if its non-leader members are now in one component. Members of multiple
   unresolved buckets go through an exact prefix-filtering search for cross-component edges.

No bucket is truncated, collected in one task or expanded into all pairs, yet every similar pair
that shares two buckets ends up in the same component. Boilerplate rarely fills more than one band.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from tickerlake.llm.arrays import mix64, sum_lists
from tickerlake.llm.corpus import (
    broadcast_if_small,
    join_annotations,
    select_keyed_texts,
    select_one_per_key,
    anti_join_keys,
)
from tickerlake.llm.similarity_sketch import (
    compute_band_keys,
    build_shingle_sets,
    sketch_sets,
)
from tickerlake.llm.texts import to_list_array, iter_text_chunks
from tickerlake.operators.graphs import connected_components
from tickerlake.operators.lookups import join_lookup
from tickerlake.sources.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_counted,
)

# Two independent 64-bit checksums of the full shingle set.
_DIGEST_COLUMNS = ("digest_high", "digest_low")


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Documents match at a Jaccard similarity >= ``min_percent``.

    A pair with similarity ``s`` collides in each of the ``bands`` with probability
    ``s ** band_rows``. With the defaults, about one in a million pairs exactly at the threshold
    collides in fewer than two bands.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 4

    def __post_init__(self):
        if min(self.shingle_words, self.min_percent, self.bands, self.band_rows) < 1:
            raise ValueError("All similarity settings must be positive.")

    def is_reached(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Check whether two sets sharing ``overlap`` shingles meet the Jaccard threshold."""
        return (100 + self.min_percent) * overlap >= self.min_percent * (
            left_size + right_size
        )


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the minimum ``doc_id`` in the connected component; that document is kept.

    Null texts and texts without words match nothing. Rows with a null id are not compared: they
    get a null component and are kept. Duplicate rows each get the same result. Different texts
    with the same id are each compared, and a near-duplicate of either is connected to both. Empty
    input returns no rows.
    """
    return _assign_groups_by_key(documents, config).drop("key")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows kept by ``group_near_duplicates``, with duplicate rows removed."""
    duplicate_keys, num_kept_duplicates = materialize_counted(
        _assign_groups_by_key(documents, config)
        .groupBy("key", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1)),
        weight=col("kept").cast("int"),
    )
    unique_docs = anti_join_keys(documents, duplicate_keys)
    return (
        unique_docs.union(select_one_per_key(documents, duplicate_keys.filter("kept")))
        if num_kept_duplicates
        else unique_docs
    )


def _assign_groups_by_key(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = select_keyed_texts(documents)
    sketches = materialize(_compute_sketches(texts, config))
    unique_sketches = materialize(
        sketches.filter((col("size") > 0) & col("doc_id").isNotNull())
        .groupBy(*_DIGEST_COLUMNS, "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("count"),
            first("buckets").alias("buckets"),
        )
    )
    components = _assign_component_ids(
        _find_duplicate_components(texts.drop("key"), unique_sketches, config)
    )
    component_id = coalesce("component_id", "doc_id")
    groups = materialize(
        unique_sketches.join(broadcast_if_small(components), "doc_id", "left")
        .filter((col("count") > 1) | col("component_id").isNotNull())
        .select(*_DIGEST_COLUMNS, component_id.alias("component_id"), "count")
    )
    drop_scratch_tables(unique_sketches, components)
    return (
        join_lookup(sketches, groups, *_DIGEST_COLUMNS, how="left", counts=groups)
        .withColumn("component_id", when(col("doc_id").isNotNull(), component_id))
        .select("key", "doc_id", col("size").alias("n_shingles"), "component_id")
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    shingle_words = config.shingle_words
    bands = config.bands
    band_rows = config.band_rows

    def sketch_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, offsets = build_shingle_sets(chunk["text"], shingle_words)
            band_keys = compute_band_keys(
                sketch_sets(shingles, offsets, bands * band_rows), bands
            ).view(np.int64)
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "doc_id": chunk["doc_id"],
                    "size": np.diff(offsets),
                    "digest_high": sum_lists(shingles, offsets).view(np.int64),
                    "digest_low": sum_lists(mix64(shingles), offsets).view(np.int64),
                    "buckets": to_list_array(
                        band_keys.ravel(), np.arange(len(offsets)) * bands
                    ),
                }
            )

    sketch_schema = "size long, digest_high long, digest_low long, buckets array<long>"
    return texts.mapInArrow(sketch_texts, f"key binary, doc_id long, {sketch_schema}")


def _find_duplicate_components(
    texts: DataFrame, unique_sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` with at least one verified match."""
    leader_pairs = _build_leader_pairs(unique_sketches)
    shingle_sets = _build_candidate_shingle_sets(
        texts, leader_pairs, config.shingle_words
    )
    size = col("size")
    leader_size = col("leader_size")
    max_overlap = least(size, leader_size)
    candidates = leader_pairs.filter(config.is_reached(max_overlap, size, leader_size))
    edges = materialize(
        _verify_pairs(candidates.select("doc_id", "leader"), shingle_sets, config)
    )
    components = connected_components(edges)
    unresolved_sets = materialize(
        join_annotations(
            shingle_sets, _find_unresolved_documents(leader_pairs, components), "doc_id"
        )
    )
    drop_scratch_tables(leader_pairs, shingle_sets)
    cross_pairs = _find_cross_component_pairs(unresolved_sets, config)
    cross_edges, num_cross_edges = materialize_counted(
        _verify_pairs(cross_pairs, unresolved_sets.drop("component"), config)
    )
    drop_scratch_tables(unresolved_sets)
    return (
        connected_components(edges.union(cross_edges))
        if num_cross_edges
        else components
    )


def _build_leader_pairs(unique_sketches: DataFrame) -> DataFrame:
    """Pair each bucket's ``leader`` (its minimum ``doc_id``) with every other member."""
    members = unique_sketches.select(
        "doc_id", "size", explode("buckets").alias("bucket")
    )
    leaders = materialize(
        members.groupBy("bucket")
        .agg(
            F.min("doc_id").alias("leader"),
            min_by("size", "doc_id").alias("leader_size"),
            count("*").alias("count"),
        )
        .filter(col("count") > 1)
    )
    members_with_leader = join_lookup(members, leaders, "bucket", counts=leaders)
    leader_pairs = materialize(
        members_with_leader.filter(col("doc_id") != col("leader"))
    )
    drop_scratch_tables(leaders)
    return leader_pairs


def _build_candidate_shingle_sets(
    texts: DataFrame, leader_pairs: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``shingles`` only for documents that share a bucket."""

    def shingle_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, offsets = build_shingle_sets(chunk["text"], shingle_words)
            shingle_lists = to_list_array(shingles.view(np.int64), offsets)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "shingles": shingle_lists}
            )

    doc_ids = leader_pairs.select(
        explode(array("doc_id", "leader")).alias("doc_id")
    ).distinct()
    candidates = join_annotations(
        texts, materialize(doc_ids), "doc_id", "semi"
    ).distinct()
    return materialize(
        candidates.mapInArrow(shingle_texts, "doc_id long, shingles array<long>")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter pairs by exact Jaccard similarity. AQE handles join skew from hot leader keys."""
    overlap, left_size, right_size = (
        F.size(shingles).cast("long")
        for shingles in (array_intersect("ones", "others"), "ones", "others")
    )
    return (
        pairs.toDF("one", "other")
        .distinct()
        .join(shingle_sets.toDF("one", "ones"), "one")
        .join(shingle_sets.toDF("other", "others"), "other")
        .filter(config.is_reached(overlap, left_size, right_size))
        .select("one", "other")
    )


def _find_unresolved_documents(
    leader_pairs: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the documents in two or more unresolved buckets, with their ``component``.

    A bucket is unresolved if its non-leader members belong to multiple components.
    """
    assignments = (
        leader_pairs.filter(col("count") > 2)
        .join(
            broadcast_if_small(components.toDF("doc_id", "component")), "doc_id", "left"
        )
        .select("bucket", "doc_id", coalesce("component", "doc_id").alias("component"))
    )
    is_mixed = F.min("component") != F.max("component")
    buckets = assignments.groupBy("bucket").agg(
        count("*").alias("count"), is_mixed.alias("is_mixed")
    )
    unresolved_buckets = materialize(buckets.filter("is_mixed"))
    members = join_lookup(
        assignments, unresolved_buckets, "bucket", how="semi", counts=unresolved_buckets
    )
    membership_counts = members.groupBy("doc_id", "component").count()
    return materialize(membership_counts.filter(col("count") > 1).drop("count"))


def _find_cross_component_pairs(
    shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Generate all cross-component candidate pairs using prefix filtering.

    For a matching pair, the rarest shared shingle must leave enough ``remaining`` shingles on both
    sides to reach the required overlap. The smaller set must have enough to match a set of its own
    size. Sets that only share a passage are pruned by this check before the join. Members of a
    shingle's dominant component are never joined to each other, so a large component costs at most
    its size for each document outside it.
    """
    prefixes = _select_prefix_shingles(shingle_sets, config)
    size = col("size")
    is_dominant = col("dominant")
    smaller = prefixes.filter(config.is_reached(col("remaining"), size, size))
    join_flags = when(is_dominant, array(lit(False))).otherwise(
        array(lit(False), lit(True))
    )
    larger = prefixes.withColumn("dominant", explode(join_flags))
    max_overlap = least("small.remaining", "large.remaining")
    return (
        smaller.alias("small")
        .join(larger.alias("large"), ["shingle", "dominant"])
        .filter(col("small.component") != col("large.component"))
        .filter(
            struct("small.size", "small.doc_id") < struct("large.size", "large.doc_id")
        )
        .filter(config.is_reached(max_overlap, col("small.size"), col("large.size")))
        .select("small.doc_id", "large.doc_id")
    )


def _select_prefix_shingles(
    shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Select each set's rarest shingles among those that occur in multiple components."""
    size = col("size")
    remaining = col("remaining")
    doc_shingles = shingle_sets.withColumn(
        "size", F.size("shingles").cast("long")
    ).select("doc_id", "component", size, explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        doc_shingles.groupBy("shingle", "component")
        .agg(count("*").alias("members"))
        .groupBy("shingle")
        .agg(
            F.sum("members").alias("count"),
            max_by("component", "members").alias("largest"),
            count("*").alias("components"),
        )
        .filter(col("components") > 1)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    return materialize(
        join_lookup(doc_shingles, shared_shingles, "shingle", counts=shared_shingles)
        .withColumn("remaining", row_number().over(frequency_window).cast("long"))
        .filter(config.is_reached(remaining, remaining, size))
        .withColumn("dominant", col("component") == col("largest"))
        .select("shingle", "dominant", "doc_id", "component", size, remaining)
    )


def _assign_component_ids(components: DataFrame) -> DataFrame:
    component_ids = materialize(
        components.groupBy("component").agg(
            F.min("node").alias("component_id"), count("*").alias("count")
        )
    )
    assignments = join_lookup(
        components, component_ids, "component", counts=component_ids
    )
    return materialize(assignments.select(col("node").alias("doc_id"), "component_id"))
