"""Hashed bag-of-words features: words, word bigrams and character n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerlake.llm.arrays import mix64, list_parent_indices, run_start_mask, sum_lists
from tickerlake.llm.texts import Words, character_ngrams


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Extracts text features and hashes them into ``2 ** hash_bits`` embedding buckets.

    The features are words, their character n-grams and, if ``word_pairs`` is set, word bigrams.
    A bigram is hashed from the difference of its word hashes, so all bigrams of two identical
    words share a bucket. Without bigrams, consecutive repeats of a word count once. Every mean
    includes ``padding`` zero vectors to prevent overconfident predictions on short texts.
    """

    separators: bytes
    fold_case: bool
    ngram_sizes: range
    word_pairs: bool = False
    padding: int = 100
    hash_bits: int = 20

    def bags(self, texts: pa.Array) -> "Bags":
        """Extract the features of each text, processing each distinct word only once."""
        words = Words.split(texts, self.separators, lower=self.fold_case)
        (vocabulary, indices), offsets = words.vocabulary(), words.bounds
        if self.fold_case:
            vocabulary = pc.utf8_lower(vocabulary)
        word_hashes = Words.split(vocabulary, b"").hashes()
        feature_groups = [(word_hashes, np.arange(len(vocabulary)))]
        feature_groups.extend(character_ngrams(vocabulary, self.ngram_sizes))
        if self.word_pairs:
            bigram_indices = len(vocabulary) + np.arange(len(indices))
            feature_groups.append(
                (_bigram_hashes(word_hashes[indices], offsets), bigram_indices)
            )
            indices = np.column_stack([indices, bigram_indices]).ravel()
            offsets = 2 * offsets
        else:
            run_starts = np.flatnonzero(
                run_start_mask(indices, list_parent_indices(words.counts))
            )
            indices = indices[run_starts]
            offsets = np.searchsorted(run_starts, offsets)
        hashes, entries = (
            np.concatenate(parts) for parts in zip(*feature_groups, strict=True)
        )
        sizes = sum_lists(np.bincount(entries)[indices], offsets)
        features = (hashes >> (64 - self.hash_bits)).view(np.int64)
        return Bags(features, entries, indices, offsets, sizes + self.padding)


def _bigram_hashes(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    previous = np.insert(word_hashes, 0, 0)
    previous[offsets] = 0
    return mix64(word_hashes - previous[:-1])


@dataclass(frozen=True)
class Bags:
    """A sparse text-by-feature matrix, factored into text-to-entry and entry-to-feature mappings.

    ``features[i]`` belongs to vocabulary entry ``entries[i]``. Text ``j`` contains the entries
    ``places[bounds[j]:bounds[j + 1]]`` and has ``sizes[j]`` features, including padding.
    """

    features: np.ndarray
    entries: np.ndarray
    places: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    def average(self, per_feature: np.ndarray) -> np.ndarray:
        """Return the per-text mean of values aligned with ``features``."""
        per_entry = np.bincount(self.entries, per_feature)
        return sum_lists(per_entry[self.places], self.bounds) / self.sizes

    def distribute(self, per_text: np.ndarray) -> np.ndarray:
        """Backpropagate a per-text gradient to the features (the transpose of ``average``)."""
        per_word = (per_text / self.sizes)[list_parent_indices(np.diff(self.bounds))]
        return np.bincount(self.places, per_word)[self.entries]
