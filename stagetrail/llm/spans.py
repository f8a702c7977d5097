"""Column expressions for finding and replacing text spans.

A span is a struct of `kind`, `start`, `end` and `value`. Positions are zero-based code point
offsets, and `end` is exclusive. Runtime is linear in the text length, regardless of the span count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from stagetrail.llm.expressions import let, find_matches, prefix_scan

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, value: string>>"

_BYTE_ORDER_MARK = bytes.fromhex("0000feff")


def empty_spans() -> Column:
    return array().cast(SPANS_TYPE)


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """Find the leftmost non-overlapping matches. `pattern` must not match the empty string."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, F.size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        ends = F.slice(prefix_scan(lengths, lambda a, b: a + b), 2, F.size(matches))
        return zip_with(matches, ends, build_span)

    def build_span(value: Column, end: Column) -> Column:
        start = (end - length(value)).alias("start")
        return struct(
            lit(kind).alias("kind"), start, end.alias("end"), value.alias("value")
        )

    return let(
        find_matches(text, pattern),
        lambda matches: when(F.size(matches) > 0, locate_matches(matches)).otherwise(
            empty_spans()
        ),
    )


def with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call `body` with a function that slices `text` by start and end position.

    `substring` would rescan the text from the beginning for every slice. UTF-32 is fixed-width, so
    positions map directly to byte offsets.
    """

    def make_slicer(utf32: Column) -> Callable[[Column, Column], Column]:
        def slice_text(start: Column, end: Column) -> Column:
            pos = (4 * start + 1).cast("int")
            size = (4 * (end - start)).cast("int")
            return decode(
                concat(lit(_BYTE_ORDER_MARK), utf32.substr(pos, size)), "UTF-32"
            )

        return slice_text

    return let(encode(text, "UTF-32"), lambda utf32: body(make_slicer(utf32)))


def running_max_ends(sorted_spans: Column) -> Column:
    """Return the running maximum of `end` before each span and after the last one.

    The spans must be sorted by `start`.
    """
    return prefix_scan(sorted_spans["end"], greatest)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace every span in `text`. Overlapping spans merge and use the first one's replacement."""

    def rebuild(sorted_spans: Column, max_ends: Column, slicer) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            segment = concat(slicer(max_ends[i], span["start"]), replacement(span))
            return when(span["start"] >= max_ends[i], segment)

        suffix = slicer(element_at(max_ends, -1), length(text))
        return concat_ws("", transform(sorted_spans, build_segment), suffix)

    replaced = let(
        sort_spans(spans),
        lambda sorted_spans: let(
            running_max_ends(sorted_spans),
            lambda max_ends: with_text_slicer(
                text, lambda slicer: rebuild(sorted_spans, max_ends, slicer)
            ),
        ),
    )
    return when(F.size(spans) > 0, replaced).otherwise(text)


def sort_spans(spans: Column) -> Column:
    keyed = transform(spans, lambda span: struct(span["start"], span.alias("span")))
    return sort_array(keyed)["span"]


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
