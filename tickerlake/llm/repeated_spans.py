"""Remove all long repeated substrings from a corpus using sharded suffix arrays.

The corpus is too large to index on one machine, so the work is partitioned as follows:

1. Texts are split into segments by anchor (``minimizers``). A segment with a unique anchor cannot
   contain a repeat and is never indexed.
2. All segments with the same anchor are assigned to one group, keyed by a text block that contains
   the anchor. Adjacent segments of a duplicate then share a group and are shuffled as one passage.
3. Identical passages are deduplicated and counted. Groups are hash-partitioned into shards of
   bounded size, and each shard is searched with a Burrows-Wheeler transform (``burrows_wheeler``).
4. A group that is too large for a shard, such as the context around a passage found in a third of
   all documents, is reprocessed with full windows as anchors. Its passages are then all substrings
   of their group's block, so deduplication shrinks them no matter how many there are.

Hashes are used only to route text. String equality is determined by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    floor,
    get,
    inline,
    lit,
    pmod,
    rand,
    sha2,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tickerlake.functions.binding import let
from tickerlake.llm import spans
from tickerlake.llm.burrows_wheeler import find_repeated_ranges
from tickerlake.llm.corpus import join_annotations, select_keyed_texts
from tickerlake.llm.minimizers import BLOCK_BYTES, segment_by_anchor
from tickerlake.llm.texts import to_list_array, flatten_to_bytes, iter_text_chunks
from tickerlake.operators.lookups import join_lookup
from tickerlake.sources.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_counted,
)

_BLOCK_NUMBER_BITS = 20
_PASSAGE_BYTES = 4 * BLOCK_BYTES
# An anchor with more segments than this gets its own group, so that no block's group overflows.
_SEGMENTS_PER_ANCHOR = 64
# Hot anchor detection: sampling rate (1 in N texts), minimum sample count and broadcast limit.
_TEXTS_PER_SCOUT = 32
_SIGHTINGS_IF_HOT = 8
_HOT_ANCHORS = 100_000


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for the repeated substring search.

    ``min_bytes`` is the minimum repeat length. The other settings affect only speed and memory.
    Shorter anchors produce fewer segments but add more non-repeated text to the index. A task needs
    about 100 times ``shard_bytes`` of memory.
    """

    min_bytes: int = 200
    anchor_bytes: int = 64
    shard_bytes: int = 1 << 19

    def __post_init__(self):
        if not 1 <= self.anchor_bytes <= self.min_bytes:
            raise ValueError("An anchor must have between one and min_bytes bytes.")

    @property
    def is_finest(self) -> bool:
        """Whether anchors cover the full window."""
        return self.anchor_bytes == self.min_bytes


def remove_repeated_spans(
    documents: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return the ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes for each row.

    A UTF-8 byte is removed if it is part of a substring of ``min_bytes`` that also occurs at another
    position, in the same text or a different one. All occurrences are removed, including the first.
    Spans are maximal contiguous byte ranges. They may split a character, so ``kept`` is binary.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Duplicate
    rows count as repeats. Each row is evaluated on its own text, even if its id is null or
    duplicated. Empty input returns no rows.
    """
    texts = select_keyed_texts(documents).withColumn("text", col("text").cast("binary"))
    repeats = _find_repeats(texts.select("key", "text", lit(1).alias("copies")), config)
    removed = coalesce("spans", array())
    return join_annotations(texts, repeats, "key", "left").select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        spans.concat_bytes(
            spans.split_around_spans(col("text"), removed), lit(b"")
        ).alias("kept"),
    )


def _find_repeats(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Materialize ``spans`` for each ``key`` with repeats, counting its ``text`` ``copies`` times."""
    occurrences = _extract_candidate_passages(texts, config)
    passages, total_bytes = materialize_counted(
        occurrences.groupBy("group", col("passage").alias("key"), "text").agg(
            F.sum("copies").alias("copies")
        ),
        weight=F.length("text"),
    )
    group_sizes = passages.groupBy("group").agg(F.sum(F.length("text")).alias("bytes"))
    is_oversized = (col("bytes") > config.shard_bytes) & lit(not config.is_finest)
    oversized_groups, oversized_count = materialize_counted(
        group_sizes.filter(is_oversized)
    )
    regular_passages = join_lookup(passages, oversized_groups, "group", how="anti")
    results = [
        materialize(
            _index_shards(
                regular_passages, total_bytes // config.shard_bytes + 1, config
            )
        )
    ]
    if oversized_count:
        full_window_config = replace(config, anchor_bytes=config.min_bytes)
        overflow_passages = join_lookup(
            passages, oversized_groups, "group", how="semi"
        ).drop("group")
        results.append(_find_repeats(overflow_passages, full_window_config))
    passage_repeats = reduce(DataFrame.unionByName, results).withColumnRenamed(
        "key", "passage"
    )
    absolute_span = spans.span(col("offset") + col("start"), col("offset") + col("end"))
    repeats = materialize(
        join_lookup(occurrences, passage_repeats, "passage")
        .select("key", "offset", inline("spans"))
        .groupBy("key")
        .agg(spans.merged(collect_set(absolute_span)).alias("spans"))
    )
    drop_scratch_tables(occurrences, passages, oversized_groups, *results)
    return repeats


def _extract_candidate_passages(
    texts: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Return the location, group, text and digest of each passage that may contain a repeat."""
    shared_ranges = _find_shared_ranges(texts, config)

    def extract_passage(text: Column, window_range: Column) -> Column:
        length = window_range["end"] - window_range["start"] + config.min_bytes - 1
        return struct(
            window_range["start"].alias("offset"),
            window_range["group"].alias("group"),
            substring(text, window_range["start"] + 1, length).alias("text"),
        )

    passages = let(
        col("text"),
        lambda text: transform("stretches", lambda r: extract_passage(text, r)),
    )
    occurrences = materialize(
        join_annotations(texts, shared_ranges, "key")
        .select("key", "copies", inline(passages))
        .withColumn("passage", unhex(substring(sha2("text", 256), 1, 32)))
    )
    drop_scratch_tables(shared_ranges)
    return occurrences


def _find_shared_ranges(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return each key's window ranges (``stretches``) with recurring anchors, and their groups."""
    segments = materialize(_build_segments(texts, config))
    segment = struct("start", (col("start") + col("windows")).alias("end"), "group")
    shared_ranges = materialize(
        _filter_recurring_segments(segments, config)
        .groupBy("key")
        .agg(
            let(sort_array(collect_set(segment)), _merge_adjacent_segments).alias(
                "stretches"
            )
        )
    )
    drop_scratch_tables(segments)
    return shared_ranges


def _filter_recurring_segments(
    segments: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Keep segments whose anchor occurs more than once, and add the anchor's ``group``.

    Segments are shuffled once, by anchor. To avoid skew, hot anchors are assigned a group up front
    and salted. The salt includes the text key, because a few anchors can fill a whole partition,
    and the partition id, because one row can be duplicated throughout a table. The choice of hot
    anchors does not affect the final result.
    """
    text_prefix = shiftleft(xxhash64("key"), _BLOCK_NUMBER_BITS)
    min_block_id = F.min(text_prefix + floor(col("start") / BLOCK_BYTES))

    def assign_group(segment_count: Column, block_id: Column) -> Column:
        is_frequent = (segment_count > _SEGMENTS_PER_ANCHOR) & lit(not config.is_finest)
        return when(is_frequent, col("anchor")).otherwise(block_id)

    hot_anchors = materialize(
        segments.filter("is_scout")
        .groupBy("anchor")
        .agg(count("*").alias("count"), min_block_id.alias("block"))
        .filter(col("count") >= _SIGHTINGS_IF_HOT)
        .orderBy(desc("count"))
        .limit(_HOT_ANCHORS)
        .select(
            "anchor",
            assign_group(col("count") * _TEXTS_PER_SCOUT, col("block")).alias("preset"),
        )
    )
    is_hot = col("preset").isNotNull()
    anchor_window = Window.partitionBy("anchor", "salt")
    segment_count = count("*").over(anchor_window)
    group_id = coalesce(
        "preset", assign_group(segment_count, min_block_id.over(anchor_window))
    )
    return (
        segments.join(broadcast(hot_anchors), "anchor", "left")
        .withColumn("salt", when(is_hot, F.hash("key", spark_partition_id())))
        .withColumns({"count": segment_count, "group": group_id})
        .filter(is_hot | (col("count") > 1) | col("recurs"))
    )


def _merge_adjacent_segments(segments: Column) -> Column:
    """Merge sorted, adjacent segments of the same group into ranges of bounded length."""

    def has_boundary_after(i: Column) -> Column:
        current = get(segments, i)
        following = get(segments, i + 1)
        can_merge = (
            (current["end"] == following["start"])
            & (current["group"] == following["group"])
            & (
                floor(current["start"] / _PASSAGE_BYTES)
                == floor(current["end"] / _PASSAGE_BYTES)
            )
        )
        return ~can_merge.eqNullSafe(True)

    return zip_with(
        F.filter(segments, lambda _, i: has_boundary_after(i - 1)),
        F.filter(segments, lambda _, i: has_boundary_after(i)),
        lambda first, last: first.withField("end", last["end"]),
    )


def _build_segments(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    window_bytes = config.min_bytes
    anchor_bytes = config.anchor_bytes

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            segments = segment_by_anchor(
                *flatten_to_bytes(chunk["text"]), window_bytes, anchor_bytes
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(segments.text),
                    "start": segments.start.astype(np.int32),
                    "windows": segments.windows.astype(np.int32),
                    "anchor": segments.anchor,
                    "recurs": segments.places
                    * chunk["copies"].to_numpy()[segments.text]
                    > 1,
                    "is_scout": chunk["is_scout"].take(segments.text),
                }
            )

    schema = "key binary, start int, windows int, anchor long, recurs boolean, is_scout boolean"
    is_sampled = rand(0) * _TEXTS_PER_SCOUT < 1
    return texts.withColumn("is_scout", is_sampled).mapInArrow(segment_batches, schema)


def _index_shards(
    passages: DataFrame, num_shards: int, config: RepeatSearchConfig
) -> DataFrame:
    min_bytes = config.min_bytes

    def index_shard(shard: pa.Table) -> pa.Table:
        data, offsets = flatten_to_bytes(shard["text"].combine_chunks())
        passage_indices, *endpoints = find_repeated_ranges(
            np.frombuffer(data, np.uint8),
            offsets,
            shard["copies"].to_numpy(),
            min_bytes,
        )
        matched_indices, list_starts = np.unique(passage_indices, return_index=True)
        ranges = pa.StructArray.from_arrays(endpoints, ["start", "end"])
        span_lists = to_list_array(ranges, np.append(list_starts, len(passage_indices)))
        return pa.table(
            {"key": shard["key"].take(matched_indices), "spans": span_lists}
        )

    return (
        passages.withColumn("shard", pmod(xxhash64("group"), lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            index_shard, "key binary, spans array<struct<start long, end long>>"
        )
    )
