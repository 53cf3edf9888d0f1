"""Vectorized extraction of words, shingles and character n-grams from batches of text."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerlake.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    mix64,
    list_parent_indices,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())

CHUNK_BYTES = 1 << 20


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows with about ``chunk_bytes`` of ``text``, to bound task memory.

    Workers are reused across tasks, so unused memory is released to the OS after each batch.
    """
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // chunk_bytes))
            + 1
        )
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, stop - start)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def flatten_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[filled.offset :][
        : len(filled) + 1
    ]
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and list ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as a flat buffer with offsets.

    Word ``i`` is ``data[edges[i]:edges[i + 1]]``. Text ``j`` contains the words from ``bounds[j]``
    up to, but excluding, ``bounds[j + 1]``.
    """

    data: bytes
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes, lower: bool = False) -> "Words":
        """Split texts on the ASCII ``separators``. If ``lower`` is set, lowercase A-Z only."""
        raw, text_offsets = flatten_to_bytes(texts)
        is_word_byte = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(raw.translate(is_word_byte), bool)
        follows_boundary = np.concatenate(([True], ~in_word))
        follows_boundary[text_offsets] = True
        is_word_start = in_word & follows_boundary[:-1]
        data = raw.translate(None, separators)
        return cls(
            data.lower() if lower else data,
            np.append(np.flatnonzero(is_word_start[in_word]), len(data)),
            np.searchsorted(np.flatnonzero(is_word_start), text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return all words in order as an Arrow string array."""
        return pa.LargeStringArray.from_buffers(
            len(self.edges) - 1, pa.py_buffer(self.edges), pa.py_buffer(self.data)
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and the vocabulary index of each word occurrence."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte blocks."""
        starts = self.edges[:-1]
        lengths = np.diff(self.edges)
        blocks = sliding_uint64(self.data)

        def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            unused_bits = (np.maximum(8 - bytes_left, 0) * 8).view(np.uint64)
            return mix64(
                mix64(blocks[positions] << unused_bits) + bytes_left.view(np.uint64)
            )

        hashes = hash_blocks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        offsets = concat_ranges(1, extra_blocks) * 8
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes


def shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Hash the ``width``-word shingle starting at each word, truncated at the end of its text."""
    counts = np.diff(offsets)
    positions = np.arange(len(word_hashes)) + list_parent_indices(counts) * (width - 1)
    padded = np.zeros(len(word_hashes) + (len(counts) + 1) * (width - 1), np.uint64)
    padded[positions] = word_hashes
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for step in reversed(range(width)):
        hashes = mix64(hashes + padded[step : step + len(hashes)])
    return hashes[positions]


def character_ngrams(
    words: pa.Array, sizes: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes of every ``<word>`` and their word indices, for ascending ``sizes``."""
    prefix, suffix, separator = (
        pa.scalar(marker, words.type) for marker in ("<", ">", "")
    )
    wrapped = pc.binary_join_element_wise(prefix, words, suffix, separator)
    lengths = pc.utf8_length(wrapped).to_numpy()
    code_points = flatten_to_bytes(wrapped)[0].decode().encode("utf-32-le") + bytes(
        4 * sizes.stop
    )
    char_hashes = mix64(np.frombuffer(code_points, "<u4").astype(np.uint64))
    word_idx = list_parent_indices(lengths)
    chars_left = -concat_ranges(-lengths, lengths)
    hashes = np.zeros(len(word_idx), np.uint64)
    for size in range(1, sizes.stop):
        hashes = (hashes + char_hashes[size - 1 :][: len(word_idx)]) * GOLDEN_RATIO_64
        if size in sizes:
            in_bounds = chars_left >= size
            yield hashes[in_bounds], word_idx[in_bounds]
