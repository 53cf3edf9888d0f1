"""Batch encoding of text to token ids with the ``tokenizers`` library."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickerlake.llm.texts import WHITE_SPACE, Words, to_list_array

WORD_CACHE_SIZE = 1_500_000

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_IS_LETTER = bytes(bytes([code]).isalpha() for code in range(256))
_IS_PUNCTUATION = bytes(code in b".," for code in range(256))
_ENCODE_BATCH_SIZE = 256


class TextEncoder:
    """Passes each text to the tokenizer unchanged."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        encodings = (
            encoding
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                texts.slice(start, _ENCODE_BATCH_SIZE).to_pylist(),
                add_special_tokens=False,
            )
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


class WordEncoder(TextEncoder):
    """Tokenizes each distinct word once, which is several times faster than ``TextEncoder``.

    The ids match for a word-level tokenizer: one that drops whitespace, never merges a letter
    with a following period or comma, and passes a-z words to its model unchanged.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._known = pa.schema(
            {"word": pa.large_string(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = _split_punctuation(Words.split(texts, WHITE_SPACE))
        vocabulary, indices = words.vocabulary()
        ids_by_word = self._look_up(vocabulary).take(indices)
        return to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[words.bounds]
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        hits = self._known.filter(pc.is_in(self._known["word"], vocabulary))
        misses = self._tokenize(
            vocabulary.filter(pc.invert(pc.is_in(vocabulary, hits["word"])))
        )
        if len(self._known) < WORD_CACHE_SIZE:
            self._known = pa.concat_tables([self._known, misses])
        entries = pa.concat_tables([hits, misses])
        return (
            entries["ids"]
            .take(pc.index_in(vocabulary, entries["word"]))
            .combine_chunks()
        )

    def _tokenize(self, words: pa.Array) -> pa.Table:
        is_plain = pc.match_substring_regex(words, "^[a-z]+$")
        plain_words = words.filter(is_plain)
        other_words = words.filter(pc.invert(is_plain))
        tokenize = self._tokenizer.model.tokenize
        plain_ids = pa.array(
            [[token.id for token in tokenize(w)] for w in plain_words.to_pylist()],
            _TOKEN_IDS_TYPE,
        )
        return pa.table(
            {
                "word": pa.concat_arrays([plain_words, other_words]),
                "ids": pa.concat_arrays([plain_ids, super().encode(other_words)]),
            }
        )


def _split_punctuation(words: Words) -> Words:
    is_letter = np.frombuffer(words.data.translate(_IS_LETTER), bool)
    is_punctuation = np.frombuffer(words.data.translate(_IS_PUNCTUATION), bool)
    is_boundary = np.zeros(len(words.data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & is_punctuation[1:]
    is_boundary[words.edges] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words(
        words.data,
        word_offsets,
        np.searchsorted(word_offsets, words.edges[words.bounds]),
    )
