"""Build shingle sets and fast similarity sketches for batches of texts.

Based on Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Two sketches match in
each coordinate with probability equal to the sets' Jaccard similarity, and the estimate is at least
as concentrated as with independent MinHashes. However, a large set is hashed roughly once instead
of once per coordinate.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tickerlake.llm.arrays import (
    lengths_to_offsets,
    mix64,
    list_parent_indices,
    concat_ranges,
    run_start_mask,
)
from tickerlake.llm.texts import WHITE_SPACE, Words, shingle_hashes

EMPTY_BIN = np.iinfo(np.uint64).max


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array with offsets.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width``
    words produces a single shingle of all its words; a text with no words produces none.
    """
    words = Words.split(texts, WHITE_SPACE, lower=True)
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    hashes = shingle_hashes(words.hashes(), words.bounds, width)[
        concat_ranges(words.bounds[:-1], counts)
    ]
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        hashes[start:stop].sort()
    text_indices = list_parent_indices(counts)
    is_first = run_start_mask(hashes, text_indices)
    return hashes[is_first], lengths_to_offsets(
        np.bincount(text_indices[is_first], minlength=len(counts))
    )


def sketch_sets(elements: np.ndarray, offsets: np.ndarray, num_bins: int) -> np.ndarray:
    """Return a sketch of ``num_bins`` coordinates per set. Only empty sets retain ``EMPTY_BIN``.

    Each round hashes every element to a bin and a random value, and each bin keeps the minimum value
    from the earliest round that fills it. The first ``num_bins`` rounds assign bins at random. The
    next ``num_bins`` assign all elements to each bin in turn, so no bin stays empty. A set is
    skipped once all its bins are filled, because later rounds cannot change its sketch.
    """
    lengths = np.diff(offsets)
    sketches = np.full((len(lengths), num_bins), EMPTY_BIN, np.uint64)
    active_sets = np.flatnonzero(lengths)
    for round_idx, salt in enumerate(
        mix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    ):
        if not len(active_sets):
            break
        hashes = mix64(
            elements[concat_ranges(offsets[active_sets], lengths[active_sets])] + salt
        )
        bins = (
            ((hashes & 0xFFFF) * num_bins >> 16).view(np.int64)
            if round_idx < num_bins
            else round_idx - num_bins
        )
        flat_indices = np.repeat(active_sets * num_bins, lengths[active_sets]) + bins
        np.minimum.at(
            sketches.reshape(-1),
            flat_indices,
            hashes >> 16 | np.uint64(round_idx << 48),
        )
        active_sets = active_sets[(sketches[active_sets] == EMPTY_BIN).any(axis=1)]
    return sketches


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one row of LSH bucket keys per sketch by hashing each band's index and coordinates."""
    keys = np.arange(1, num_bands + 1, dtype=np.uint64)
    for coordinates in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        keys = mix64(keys) + coordinates
    return mix64(keys)
