"""Column expressions over a document's arrays and spans, all subquadratic in document length.

A span is a struct with zero-based `start` (inclusive) and `end` (exclusive) offsets.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    element_at,
    expr,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda it would otherwise be evaluated per element."""
    return transform(array(value), lambda x: func(x))[0]


def total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def or_empty(values: Column) -> Column:
    return coalesce(values, array())


def extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _powers_of_two(limit: Column) -> Column:
    return F.filter(
        expr(f"array({', '.join(str(2**exponent) for exponent in range(31))})"),
        lambda x: x <= limit,
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values.cast("array<int>"),
        lambda arr: aggregate(_powers_of_two(size(arr) - 1), arr, scan_step),
    )


def binary_search_floor(sorted_values: Column, value: Column) -> Column:
    """Binary search for the index of the last element <= `value`. Return -1 if there is none."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_values, index + step) <= value, index + step).otherwise(
            index
        )

    return aggregate(reverse(_powers_of_two(size(sorted_values))), lit(-1), advance)


def span(start: Column, end: Column, **extra_fields: Column) -> Column:
    return struct(
        start.alias("start"),
        end.alias("end"),
        *[value.alias(name) for name, value in extra_fields.items()],
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, lambda start, end: span(start, end))

    sorted_bounds = let(
        spans, lambda arr: span(sort_array(arr["start"]), sort_array(arr["end"]))
    )
    return let(
        sorted_bounds, lambda bounds: merge_sorted(bounds["start"], bounds["end"])
    )


def covered(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return total(transform(spans, lambda s: s["end"] - s["start"]))


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as code point spans with a `value` field. Matches must be non-empty."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(
            split(when(size(matches) > 0, text).otherwise(""), pattern),
            1,
            size(matches),
        )
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value)), add
        )
        return zip_with(
            matches,
            ends,
            lambda value, end: span(end - length(value), end, value=value),
        )

    return let(extract_all(text, pattern), to_spans)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each code point span in the text. The spans must be sorted and may overlap.

    `replacement` receives a span and its length not covered by earlier spans. Fully covered spans are skipped.
    """

    def rebuild_text(chars: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(chars, start + 1, greatest(end - start, lit(0))), ""
            )

        def build_segment(current_span: Column, i: Column) -> Column:
            uncovered_len = current_span["end"] - greatest(
                current_span["start"], max_ends[i]
            )
            return concat_ws(
                "",
                substring(max_ends[i], current_span["start"]),
                when(uncovered_len > 0, replacement(current_span, uncovered_len)),
            )

        suffix = substring(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    running_max_ends = array_prepend(prefix_scan(spans["end"], greatest), 0)
    replaced = let(
        split(text, ""),
        lambda chars: let(
            running_max_ends, lambda max_ends: rebuild_text(chars, max_ends)
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
