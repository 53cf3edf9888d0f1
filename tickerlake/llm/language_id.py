"""Word-based language identification with backoff to character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). A word in any language's vocabulary is scored by its log frequency in each
language. An out-of-vocabulary word gets the mean score of its known n-grams, using the largest n
that has a match.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, log, make_valid_utf8

from tickerlake.llm.arrays import concat_ranges, run_start_mask, softmax, sum_lists
from tickerlake.llm.sampling import sample_labelled_documents
from tickerlake.llm.texts import NOT_LETTERS, Words, character_ngrams, iter_text_chunks
from tickerlake.operators.lookups import join_lookup
from tickerlake.sources.scratch import materialize

UNDETERMINED = "und"

# Backoff order: whole words first, then n-grams by decreasing length.
_WORD_LEVEL = 0
_BACKOFF_LEVELS = (_WORD_LEVEL, 5, 4, 3, 2, 1)
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: alphabetically sorted ``languages`` and a frequency table per level."""

    languages: tuple[str, ...]
    tables: dict[int, "_Frequencies"]

    def identify(self, text: Column) -> Column:
        """Return a struct of the full text's most likely ``language`` and a ``score`` in [0, 1].

        The score is the softmax of the mean per-word log likelihood. Ties are broken
        alphabetically. Returns "und" with score 0 if the text is null or has no letters, or if
        the model is empty.
        """

        def identify_texts(texts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
            return pa.concat_arrays([self._identify(chunk["text"]) for chunk in chunks])

        identify_udf = arrow_udf(
            identify_texts, "struct<language string, score double>"
        )
        return identify_udf(make_valid_utf8(text))

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            words = _split_letter_words(texts)
            vocabulary, word_idx = words.vocabulary()
            gains = self._word_gains(pc.utf8_lower(vocabulary)).T
            sums = np.column_stack(
                [sum_lists(gain[word_idx], words.bounds) for gain in gains]
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
            probs = softmax(sums[rows] / words.counts[rows, None])
            best_idx[rows], scores[rows] = probs.argmax(axis=1), probs.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays([labels, scores], ["language", "score"])

    def _word_gains(self, vocabulary: pa.Array) -> np.ndarray:
        gains = np.zeros((len(vocabulary), len(self.languages)))
        oov_idx = np.arange(len(vocabulary))
        for level, table in self.tables.items():
            sums, num_known = table.add_up(
                *_extract_features(vocabulary.take(oov_idx), level), len(oov_idx)
            )
            gains[oov_idx] = sums / np.maximum(num_known, 1)[:, None]
            oov_idx = oov_idx[num_known == 0]
        return gains


def train_language_model(
    documents: DataFrame, sample_bytes: int = 48 << 20, min_frequency: float = 1e-6
) -> LanguageModel:
    """Train on word and n-gram counts from up to ``sample_bytes`` of documents with a ``lang``.

    To bound the model size, features whose relative frequency within a language and level is below
    ``min_frequency`` are pruned. Pruned and unseen features are assigned a tenth of that frequency.
    Rows with a null id or language are ignored, and duplicate rows count once.
    """
    labels = documents.select("doc_id", col("lang").alias("label"))
    counts = materialize(
        sample_labelled_documents(documents, labels, sample_bytes)
        .mapInArrow(
            _count_features, "language string, level int, feature long, count long"
        )
        .groupBy("language", "level", "feature")
        .agg(F.sum("count").alias("count"))
    )
    totals = materialize(
        counts.groupBy("language", "level").agg(F.sum("count").alias("total"))
    )
    frequency = col("count") / col("total")
    gain = log(frequency / (min_frequency / 10)).cast("float")
    frequent_features = (
        join_lookup(counts, totals, "language", "level")
        .filter(frequency >= min_frequency)
        .select("level", "feature", "language", gain.alias("gain"))
        .toArrow()
    )
    languages = frequent_features["language"].unique().sort()
    tables = {
        level: _Frequencies.of(
            frequent_features.filter(pc.field("level") == level), languages
        )
        for level in _BACKOFF_LEVELS
    }
    return LanguageModel(tuple(languages.to_pylist()), tables)


@dataclass(frozen=True)
class _Frequencies:
    """Sparse lookup table from sorted feature hashes to per-language log frequency gains."""

    features: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray
    language_count: int

    @classmethod
    def of(cls, table: pa.Table, languages: pa.Array) -> "_Frequencies":
        table = table.sort_by("feature")
        features = table["feature"].to_numpy()
        starts = np.flatnonzero(run_start_mask(features))
        lang_idx = pc.index_in(table["language"], languages).to_numpy()
        offsets = np.append(starts, len(table))
        return cls(
            features[starts],
            offsets,
            lang_idx,
            table["gain"].to_numpy(),
            len(languages),
        )

    def add_up(
        self, hashes: np.ndarray, word_idx: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's total gain per language and its number of known features."""
        feature_idx = np.searchsorted(self.features, hashes)
        is_known = feature_idx < len(self.features)
        is_known[is_known] = self.features[feature_idx[is_known]] == hashes[is_known]
        feature_idx = feature_idx[is_known]
        word_idx = word_idx[is_known]
        lengths = self.bounds[feature_idx + 1] - self.bounds[feature_idx]
        entry_idx = concat_ranges(self.bounds[feature_idx], lengths)
        flat_idx = (
            np.repeat(word_idx, lengths) * self.language_count
            + self.languages[entry_idx]
        )
        sums = np.bincount(
            flat_idx, self.gains[entry_idx], num_words * self.language_count
        )
        return sums.reshape(num_words, self.language_count), np.bincount(
            word_idx, minlength=num_words
        )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        for language in chunk["label"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["label"], language))
            vocabulary, token_ids = _split_letter_words(texts).vocabulary()
            vocabulary = pc.utf8_lower(vocabulary)
            word_counts = np.bincount(token_ids)
            for level in _BACKOFF_LEVELS:
                hashes, word_idx = _extract_features(vocabulary, level)
                features, feature_idx = np.unique(hashes, return_inverse=True)
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(features)),
                        "level": np.full(len(features), level, np.int32),
                        "feature": features,
                        "count": np.bincount(feature_idx, word_counts[word_idx]).astype(
                            np.int64
                        ),
                    }
                )


def _split_letter_words(texts: pa.Array) -> Words:
    """Split texts into runs of letters and combining marks, in any script."""
    return Words.split(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]", " "), NOT_LETTERS
    )


def _extract_features(
    vocabulary: pa.Array, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes for one backoff level and the word index of each hash."""
    if level == _WORD_LEVEL:
        hashes = Words.split(vocabulary, b"").hashes()
        word_idx = np.arange(len(vocabulary))
    else:
        hashes, word_idx = next(character_ngrams(vocabulary, range(level, level + 1)))
    return hashes.view(np.int64), word_idx
