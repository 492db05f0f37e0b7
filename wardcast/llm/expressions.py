"""Native Spark column expressions for text offsets and spans that stay fast on very long texts."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    concat,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_PAGE_SIZE = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it at each use in a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine``, in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(x, acc[i - stride]))
        )

    def scan(array: Column) -> Column:
        n_passes = F.length(F.bin(size(array)))
        return aggregate(sequence(lit(0), n_passes - 1), array, scan_step)

    return let(values, scan)


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``start``, ``end`` (code points, exclusive) and ``value``."""

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_deltas = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return zip_with(matches, prefix_scan(end_deltas, operator.add), build_span)

    return let(extract_matches(text, pattern), add_offsets)


def gaps_around_spans(text: Column, spans: Column) -> Column:
    """Return the uncovered text before each of the sorted spans and after the last, as ``start`` and ``value``.

    If a span overlaps an earlier one, its preceding gap is empty and starts after the span's own start.
    """

    def build_gap(pages: Column, start: Column, end: Column) -> Column:
        offset = start % _PAGE_SIZE
        length = greatest(end - start, lit(0))
        window = F.slice(
            pages,
            (start / _PAGE_SIZE).cast("int") + 1,
            ((offset + length) / _PAGE_SIZE).cast("int") + 1,
        )
        return struct(
            start.alias("start"),
            substring(array_join(window, ""), offset + 1, length).alias("value"),
        )

    starts = concat(F.array(lit(0)), prefix_scan(spans["end"], greatest))
    ends = concat(spans["start"], F.array(F.length(text)))
    # Seeking to a code point scans from the start of the string, so split the text into fixed-size pages first.
    text_pages = extract_matches(text, f"(?s).{{1,{_PAGE_SIZE}}}+")
    return let(
        text_pages,
        lambda pages: zip_with(
            starts, ends, lambda start, end: build_gap(pages, start, end)
        ),
    )
