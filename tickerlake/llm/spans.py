"""Column expressions for arrays of spans: structs with a ``start`` and an exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    concat,
    decode,
    encode,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tickerlake.functions.binding import let

_FIXED_WIDTH = "UTF-32"
_BYTES_PER_CHARACTER = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def span(start: Column, end: Column) -> Column:
    """Build a span from ``start`` (inclusive) to ``end`` (exclusive)."""
    return struct(start.alias("start"), end.alias("end"))


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and ends are sorted independently; a gap occurs where an end is less than the next start.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        last_idx = size(ends) - 1
        merged_ends = F.filter(
            ends, lambda end, i: (i == last_idx) | (end < get(starts, i + 1))
        )
        return zip_with(merged_starts, merged_ends, span)

    endpoints = F.array(sort_array(spans["start"]), sort_array(spans["end"]))
    return let(endpoints, lambda pair: merge_sorted(pair[0], pair[1]))


def resolve_overlaps_by_priority(
    sorted_spans: Column, has_priority: Callable[[Column], Column]
) -> Column:
    """Drop non-priority spans that overlap a priority span. The input must be sorted by start."""

    def filter_spans(spans: Column) -> Column:
        starts, ends = (
            transform(spans, lambda s: when(has_priority(s), s))[endpoint]
            for endpoint in ("start", "end")
        )
        gap_bounds = span(
            prefix_scan(ends, greatest), reverse(prefix_scan(reverse(starts), least))
        )

        def should_keep(candidate: Column, i: Column, gaps: Column) -> Column:
            overlaps = (candidate["start"] < gaps["start"][i]) | (
                candidate["end"] > gaps["end"][i]
            )
            return has_priority(candidate) | ~overlaps.eqNullSafe(True)

        return let(
            gap_bounds,
            lambda gaps: F.filter(spans, lambda s, i: should_keep(s, i, gaps)),
        )

    return let(sorted_spans, filter_spans)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using ``combine``.

    The stride doubles on each pass; appending one result at a time would take quadratic time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def build_levels(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 0.5).cast("int"))

    return let(values, lambda array: aggregate(build_levels(array), array, scan_step))


def covered(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, s: acc + s["end"] - s["start"])


def split_around_spans(text: Column, spans: Column) -> Column:
    """Return the parts of ``text`` before, between and after the sorted byte spans."""
    starts = concat(F.array(lit(0)), spans["end"])
    ends = concat(spans["start"], F.array(length(text)))
    return let(
        text,
        lambda data: zip_with(
            starts, ends, lambda start, end: substring(data, start + 1, end - start)
        ),
    )


def replaced(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each of the sorted code point spans in ``text`` with ``replacement``.

    The text is sliced in a fixed-width encoding, because each UTF-8 slice would scan from the start.
    """

    def to_byte_span(char_span: Column) -> Column:
        return span(
            *(
                char_span[endpoint] * _BYTES_PER_CHARACTER
                for endpoint in ("start", "end")
            )
        )

    parts = split_around_spans(
        encode(text, _FIXED_WIDTH), transform(spans, to_byte_span)
    )
    joined = concat_bytes(parts, encode(lit(replacement), _FIXED_WIDTH))
    return decode(concat(lit(_BYTE_ORDER_MARK), joined), _FIXED_WIDTH)


def concat_bytes(parts: Column, separator: Column) -> Column:
    """Join an array of binary values with ``separator``. The casts do not modify the bytes."""
    joined = call_function(
        "array_join", parts.cast("array<string>"), separator.cast("string")
    )
    return joined.cast("binary")
