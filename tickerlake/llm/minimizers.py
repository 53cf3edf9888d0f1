"""Minimizer-based text segmentation: identical windows always get the same anchor.

A window is a fixed-length substring. Its anchor, or minimizer, is the minimum hash of its k-grams
and depends only on the window's bytes (Roberts et al., 2004). Adjacent windows usually share an
anchor, so a single segment row represents many windows.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tickerlake.llm.arrays import GOLDEN_RATIO_64, sliding_uint64, run_start_mask

BLOCK_BYTES = 4096

# Hash in chunks so the working set fits in the CPU cache regardless of text length.
_WINDOWS_PER_CHUNK = 1 << 15


class Segments(NamedTuple):
    """Runs of consecutive windows that share an ``anchor`` hash.

    ``text`` is the text index, ``start`` the offset within that text, ``windows`` the number of
    windows, and ``places`` the number of anchor positions in the run.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    places: np.ndarray


def segment_by_anchor(
    data: bytes, offsets: np.ndarray, window_size: int, anchor_size: int
) -> Segments:
    """Assign each window of each text to one segment. ``offsets`` delimits texts in ``data``."""
    num_windows = max(len(data) - window_size + 1, 0)
    chunk_changes = [np.empty((3, 0), np.int64)]
    for start in range(0, num_windows, _WINDOWS_PER_CHUNK):
        chunk = data[start : start + _WINDOWS_PER_CHUNK + window_size - 1]
        chunk_changes.append(
            _find_anchor_changes(chunk, window_size, anchor_size)
            + [[start], [start], [0]]
        )
    changes = np.concatenate(chunk_changes, axis=1)
    starts, positions, hashes = changes[:, run_start_mask(changes[1])]
    # The texts are concatenated, so exclude windows that cross a text boundary.
    text_idx = np.searchsorted(offsets, positions, side="right") - 1
    ends = np.minimum(
        np.append(starts, num_windows)[1:], offsets[text_idx + 1] - window_size + 1
    )
    starts = np.maximum(starts, offsets[text_idx])
    runs = np.stack([text_idx, starts - offsets[text_idx], ends - starts, hashes])
    text_idx, starts, window_counts, hashes = runs[:, starts < ends]
    # Periodic text repeats the same anchor, so merge those runs within each block.
    first_run_idx = np.flatnonzero(
        run_start_mask(text_idx, hashes, starts // BLOCK_BYTES)
    )
    return Segments(
        text_idx[first_run_idx],
        starts[first_run_idx],
        np.add.reduceat(window_counts, first_run_idx),
        hashes[first_run_idx],
        np.diff(first_run_idx, append=len(text_idx)),
    )


def _find_anchor_changes(
    chunk: bytes, window_size: int, anchor_size: int
) -> np.ndarray:
    """Return a 3 x N array of window start, anchor position and hash for each anchor change."""
    prefix_size = min(anchor_size, 8)
    prefixes = sliding_uint64(chunk)[: len(chunk) - prefix_size + 1] << 8 * (
        8 - prefix_size
    )
    hashes = _mix_hashes(
        _sliding_window_reduce(
            prefixes,
            prefix_size,
            anchor_size,
            lambda left, right: _mix_hashes(left) + right,
        )
    )
    position_bits = len(hashes).bit_length()
    packed_keys = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    min_keys = _sliding_window_reduce(
        packed_keys, 1, window_size - anchor_size + 1, np.minimum
    )
    starts = np.flatnonzero(run_start_mask(min_keys))
    positions = (min_keys[starts] & (1 << position_bits) - 1).view(np.int64)
    return np.stack([starts, positions, hashes[positions].view(np.int64)])


def _sliding_window_reduce(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Extend sliding aggregates over ``width`` items to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 29) * GOLDEN_RATIO_64
