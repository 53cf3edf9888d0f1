"""Repeated substring detection within a shard of passages, using the Burrows-Wheeler transform.

The LCP array follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix
array based on the Burrows-Wheeler transform" (2013), with each level of their queue vectorized.
The shard is treated as cyclic, so no byte is reserved as a separator.
"""

import numpy as np

from tickerlake.llm.arrays import list_parent_indices, concat_ranges, run_start_mask


def find_repeated_ranges(
    text: np.ndarray, offsets: np.ndarray, passage_counts: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (passage, start, end) arrays for ranges covered by ``min_length``-byte repeats.

    Passage ``i`` is ``text[offsets[i]:offsets[i + 1]]`` and occurs ``passage_counts[i]`` times.
    Substrings that cross a passage boundary are ignored.
    """
    lengths = np.diff(offsets)
    passage_ids = list_parent_indices(lengths)
    positions = concat_ranges(0, lengths)
    occurrences = np.where(
        positions + min_length <= lengths[passage_ids], passage_counts[passage_ids], 0
    )
    suffix_array = build_suffix_array(text, min_length)
    interval_ids = np.cumsum(
        build_bounded_lcp_array(text[suffix_array - 1], min_length) < min_length
    )
    is_repeated = occurrences > 0
    is_repeated[suffix_array] &= (
        np.bincount(interval_ids, occurrences[suffix_array]) > 1
    )[interval_ids]
    run_offsets = np.append(
        np.flatnonzero(run_start_mask(is_repeated, passage_ids)), len(text)
    )
    is_repeated_run = is_repeated[run_offsets[:-1]]
    first = run_offsets[:-1][is_repeated_run]
    last = run_offsets[1:][is_repeated_run] - 1
    return passage_ids[first], positions[first], positions[last] + min_length


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a cyclic text, sorted by at least the first ``depth`` bytes.

    This is sufficient for backward search of patterns up to ``depth`` bytes long. Each round packs
    as many prefix ranks into one sort key as fit alongside the position.
    """
    positions = np.arange(len(text), dtype=np.uint64)
    position_bits = len(text).bit_length()
    ranks, prefix_length = text.astype(np.uint64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = max((64 - position_bits) // rank_bits, 2)
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * prefix_length)
        if ranks_per_key * rank_bits + position_bits <= 64:
            packed = np.sort(keys << position_bits | positions)
            order = (packed & (1 << position_bits) - 1).view(np.int64)
        else:
            order = np.argsort(keys)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1


def build_bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) of adjacent sorted suffixes, capped at ``max_lcp``.

    Level ``n`` of the breadth-first search holds suffix intervals of ``n``-byte strings. Extending
    an interval by each preceding byte produces the next level. If a new interval ends at an
    unvisited boundary, the LCP there is ``n``, and only then is it extended further. Values are
    assigned in ascending order and each boundary is visited once, so the search can stop at
    ``max_lcp``.
    """
    search_index = _BackwardSearchIndex(bwt)
    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[[0, -1]] = 0
    starts, ends = np.array([0]), np.array([len(bwt)])
    for level in range(max_lcp):
        starts, ends = search_index.extend(starts, ends)
        is_unvisited = lcp[ends] == max_lcp
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        lcp[ends] = level
        if not len(ends):
            break
    return lcp[:-1]


class _BackwardSearchIndex:
    """Backward search index over the runs of a BWT. Repetitive text produces long runs."""

    def __init__(self, bwt: np.ndarray):
        self._step = np.empty(len(bwt), np.int32)
        self._step[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
        is_run_start = run_start_mask(bwt)
        self._run_at = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._edges = np.append(np.flatnonzero(is_run_start), len(bwt))
        symbols = bwt[is_run_start]
        runs_by_symbol = np.argsort(symbols, kind="stable")
        is_same_symbol = ~run_start_mask(symbols[runs_by_symbol])[1:]
        prev_runs = runs_by_symbol[:-1][is_same_symbol]
        next_runs = runs_by_symbol[1:][is_same_symbol]
        # Link each run to the previous and next runs of the same byte.
        self._earlier = np.full(len(symbols), -1, np.int32)
        self._later = np.full(len(symbols), len(symbols), np.int32)
        self._earlier[next_runs], self._later[prev_runs] = prev_runs, next_runs

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all one-byte left extensions of the given disjoint suffix intervals.

        A byte's first and last runs in an interval determine the start and end of its new interval.
        The new intervals are also disjoint, so sorting starts and ends separately pairs them up.
        """
        first_run = self._run_at[starts]
        last_run = self._run_at[ends - 1]
        interval_ids = list_parent_indices(last_run - first_run + 1)
        run_ids = concat_ranges(first_run, last_run - first_run + 1)
        is_first = self._earlier[run_ids] < first_run[interval_ids]
        is_last = self._later[run_ids] > last_run[interval_ids]
        first_rows = np.maximum(
            self._edges[run_ids[is_first]], starts[interval_ids[is_first]]
        )
        last_rows = (
            np.minimum(self._edges[run_ids[is_last] + 1], ends[interval_ids[is_last]])
            - 1
        )
        return np.sort(self._step[first_rows]), np.sort(self._step[last_rows]) + 1
