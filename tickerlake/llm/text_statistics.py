"""Counts that describe the shape of a text, computed within its row by built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickerlake.functions.binding import let

REPEAT_WINDOW = 5

_SYMBOL = r"[#*$%&|<>]"


def text_statistics(text: Column) -> Column:
    """A struct of counts, all zero for a null or empty text. Words end at ASCII white space.

    - ``n_words``, and ``word_chars``, the code points in them
    - ``n_symbols``: characters of ``#*$%&|<>``
    - ``n_capitals``: upper-case letters
    - ``n_lines`` with a word, and ``n_dup_lines``, those of them that equal an earlier line
    - ``n_stutters``: words that equal the word before
    - ``n_repeat_words``: words in any five-word window that the text has more than once
    """

    def counts(parts: Column) -> Column:
        whole = parts["whole"]
        words = parts["words"]
        lines = parts["lines"]
        named = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(whole, lit(_SYMBOL)),
            "n_capitals": regexp_count(whole, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_stutters": let(words, _count_consecutive_repeats),
            "n_repeat_words": let(words, _count_repeated_words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    whole = coalesce(text, lit(""))
    words = regexp_extract_all(whole, lit(r"\S+"), 0)
    lines = F.filter(split(whole, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        struct(whole.alias("whole"), words.alias("words"), lines.alias("lines")), counts
    )


def _count_consecutive_repeats(words: Column) -> Column:
    return size(F.filter(words, lambda word, i: word == get(words, i - 1)))


def _count_repeated_words(words: Column) -> Column:
    """Most texts have no two windows with one hash; only the others are sorted and compared."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(REPEAT_WINDOW)]

    def located(start: Column) -> Column:
        return struct(
            concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    hashes = transform(starts, lambda start: xxhash64(*window(start)))
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            let(sort_array(transform(starts, located)), _count_duplicate_window_words)
        )
    )


def _count_duplicate_window_words(ordered: Column) -> Column:
    def has_twin(window: Column, i: Column) -> Column:
        return window["text"].isin(
            get(ordered, i - 1)["text"], get(ordered, i + 1)["text"]
        )

    def covered(starts: Column) -> Column:
        added = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(added, lit(0), lambda total, more: total + more)

    return let(sort_array(F.filter(ordered, has_twin)["start"]), covered)
