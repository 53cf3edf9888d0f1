"""Benchmark contamination detection using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of (offset, shingle) pairs. A passage that contains ``k``
of the ``n`` pairs must contain at least one of any ``n - k + 1``. Only a prefix of that size, in
ascending order of corpus frequency, is therefore joined to the documents (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Hashes are used only to generate candidates,
which are then verified by comparing the actual words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    forall,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
)

from tickerlake.llm import spans
from tickerlake.llm.arrays import lengths_to_offsets, list_parent_indices, concat_ranges
from tickerlake.llm.bloom import BloomFilter
from tickerlake.llm.corpus import broadcast_if_small, select_keyed_texts, anti_join_keys
from tickerlake.llm.texts import (
    NOT_ALPHANUMERIC,
    Words,
    to_list_array,
    shingle_hashes,
    iter_text_chunks,
)
from tickerlake.sources.scratch import materialize


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a passage to a benchmark window.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items are
    split into sliding windows of ``window_words`` words; a shorter item forms a single window.
    A passage of the same length matches if it has at least a ``containment`` fraction of the
    window's shingles at the same offsets. A value of 1 requires an exact word-for-word match.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "A shingle must fit a window, and containment must lie in (0, 1]."
            )


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_spans`` and the matched ``item_ids`` for each row.

    ``benchmark`` has ``item_id`` and ``text`` columns and may be of any size. The spans are the
    merged ranges of word positions covered by matching windows.

    Null or empty text has no words, in either input. Items with a null ID produce spans but are
    omitted from ``item_ids``, and duplicate items have no effect. Each document is matched on its
    own text, even if its ID is null or duplicated. An empty benchmark yields no matches, and an
    empty corpus yields no rows.
    """
    scanned, matches = _join_with_benchmark(documents, benchmark, config)
    return scanned.join(broadcast_if_small(matches), "key", "left").select(
        "doc_id",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("hit_spans", "item_ids")),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents for which ``find_benchmark_matches`` finds a match, keeping all columns."""
    return anti_join_keys(
        documents, _join_with_benchmark(documents, benchmark, config)[1]
    )


def _join_with_benchmark(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    texts = select_keyed_texts(documents)
    windows = materialize(_build_benchmark_windows(benchmark, config))
    widths = [row.width for row in windows.select("width").distinct().collect()]
    window_shingles = windows.select(
        "*", posexplode("shingles").alias("offset", "shingle")
    )
    frequencies = _count_shingles(
        texts, BloomFilter.of(window_shingles, "shingle"), widths
    )
    prefixes = materialize(
        _select_prefix_shingles(window_shingles, frequencies, config.containment)
    )
    scanned = materialize(
        _scan_candidate_shingles(
            texts, BloomFilter.of(prefixes, "shingle"), widths, config.window_words
        )
    )
    start = col("position") - col("offset")
    length = size("words")
    candidates = (
        scanned.select("key", "n_words", inline("probes"))
        .join(broadcast_if_small(prefixes), "shingle")
        .filter((length <= col("n_words")) & start.between(0, col("n_words") - length))
    )
    matches = (
        candidates.filter(
            _count_aligned_shingles(start - col("context_start")) >= col("needed")
        )
        .groupBy("key")
        .agg(
            collect_set(spans.span(start, start + length)).alias("hit_spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return scanned, materialize(
        matches.withColumn("hit_spans", spans.merged(col("hit_spans")))
    )


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = _split_words(chunk)
            window_sizes = np.minimum(words.counts, config.window_words)
            windows_per_item = np.where(
                window_sizes > 0, words.counts - window_sizes + 1, 0
            )
            item_indices = list_parent_indices(windows_per_item)
            starts = concat_ranges(words.bounds[:-1], windows_per_item)
            lengths = window_sizes[item_indices]
            widths = np.minimum(lengths, config.shingle_words)
            shingles_per_window = lengths - widths + 1
            hashes = shingle_hashes(words.hashes(), words.bounds, config.shingle_words)
            window_words = (
                words.strings().take(concat_ranges(starts, lengths)).cast(pa.string())
            )
            window_shingles = hashes[concat_ranges(starts, shingles_per_window)].view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(item_indices),
                    "width": widths.astype(np.int32),
                    "words": to_list_array(window_words, lengths_to_offsets(lengths)),
                    "shingles": to_list_array(
                        window_shingles, lengths_to_offsets(shingles_per_window)
                    ),
                }
            )

    items = benchmark.select("item_id", "text")
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, width int, words array<string>, shingles array<long>"
    return items.mapInArrow(generate_windows, schema).distinct()


def _count_shingles(
    texts: DataFrame, bloom_filter: BloomFilter, widths: list[int]
) -> DataFrame:
    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            _, shingles = _find_shingles(_split_words(chunk), bloom_filter, widths)
            yield pa.record_batch(
                list(np.unique(shingles, return_counts=True)), ["shingle", "count"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, count long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))


def _select_prefix_shingles(
    window_shingles: DataFrame, frequencies: DataFrame, containment: float
) -> DataFrame:
    """Select each window's rarest shingles, omitting those absent from the corpus."""
    num_shingles = size("shingles")
    min_overlap = greatest(ceil(F.round(num_shingles * containment, 9)), lit(1))
    rank_window = Window.partitionBy("item_id", "words").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .withColumn("rank", row_number().over(rank_window))
        .filter(
            (col("rank") <= num_shingles - min_overlap + 1)
            & col("frequency").isNotNull()
        )
        .select(
            "shingle",
            "offset",
            "item_id",
            "width",
            "words",
            min_overlap.alias("needed"),
        )
    )


def _scan_candidate_shingles(
    texts: DataFrame, bloom_filter: BloomFilter, widths: list[int], window_size: int
) -> DataFrame:
    """Return each text's word count and its candidate shingles with their surrounding words."""

    def probe_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = _split_words(chunk)
            positions, shingles = _find_shingles(words, bloom_filter, widths)
            doc_indices = np.searchsorted(words.bounds, positions, side="right") - 1
            doc_starts = words.bounds[doc_indices]
            starts = np.maximum(positions - window_size + 1, doc_starts)
            lengths = (
                np.minimum(positions + window_size, words.bounds[doc_indices + 1])
                - starts
            )
            context = (
                words.strings().take(concat_ranges(starts, lengths)).cast(pa.string())
            )
            probes = pa.StructArray.from_arrays(
                [
                    shingles,
                    positions - doc_starts,
                    starts - doc_starts,
                    to_list_array(context, lengths_to_offsets(lengths)),
                ],
                ["shingle", "position", "context_start", "context"],
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "doc_id": chunk["doc_id"],
                    "n_words": words.counts,
                    "probes": to_list_array(
                        probes, np.searchsorted(positions, words.bounds)
                    ),
                }
            )

    probe_type = (
        "struct<shingle long, position long, context_start long, context array<string>>"
    )
    return texts.mapInArrow(
        probe_texts,
        f"key binary, doc_id long, n_words long, probes array<{probe_type}>",
    )


def _split_words(chunk: pa.RecordBatch) -> Words:
    return Words.split(chunk["text"], NOT_ALPHANUMERIC, lower=True)


def _find_shingles(
    words: Words, bloom_filter: BloomFilter, widths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and hashes of the shingles that pass the filter, sorted by position."""
    word_hashes = words.hashes()
    candidates = [np.empty((2, 0), np.int64)]
    for width in widths:
        hashes = shingle_hashes(word_hashes, words.bounds, width)
        positions = bloom_filter.find(hashes)
        candidates.append(np.stack([positions, hashes[positions].view(np.int64)]))
    positions, shingles = np.concatenate(candidates, axis=1)
    order = np.argsort(positions, kind="stable")
    return positions[order], shingles[order]


def _count_aligned_shingles(start: Column) -> Column:
    """Count a window's shingles that exactly match the context when aligned at ``start``."""
    words, width = col("words"), col("width")

    def matches_at_offset(offset: Column) -> Column:
        positions = sequence(offset, offset + width - 1)
        return forall(
            positions, lambda i: words[i] == get("context", (start + i).cast("int"))
        )

    return size(F.filter(sequence(lit(0), size(words) - width), matches_at_offset))
