"""Shared column expressions for text, URLs and arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    element_at,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    transform,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SCAN_CHUNK = 256


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def digest(text: Column | str) -> Column:
    """Hash text with SHA-256 for use as a compact join or grouping key."""
    return sha2(or_empty(text), 256)


def find_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(or_empty(text), lit(pattern), 0)


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing only A-Z.

    Returns an empty string if the URL has no `://`.
    """
    return translate(
        regexp_extract(or_empty(url), _HOST_AND_PATH, 1), _UPPER, _UPPER.lower()
    )


def url_path(url: Column | str) -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL has no `://`."""
    return regexp_extract(or_empty(url), _HOST_AND_PATH, 2)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for any long, or null if the divisor is 0."""
    return call_function("div", dividend, nullif(lit(divisor), lit(0)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def chunk_array(values: Column, chunk_size: int) -> Column:
    """Split an array into chunks of up to `chunk_size`. An empty array gives one empty chunk."""
    starts = sequence(lit(1), greatest(size(values), lit(1)), lit(chunk_size))
    return transform(starts, lambda start: F.slice(values, start, chunk_size))


def total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative results of an associative `combine` over longs, with a leading 0.

    Appending copies the array, so large arrays are scanned in chunks.
    """

    def scan_value(acc: Column, value: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), value)))

    def scan_chunk(acc: Column, chunk: Column) -> Column:
        scanned = aggregate(chunk, F.slice(acc, -1, 1), scan_value)
        return concat(acc, F.slice(scanned, 2, _SCAN_CHUNK))

    initial = array(lit(0)).cast("array<long>")
    return let(
        values,
        lambda bound: aggregate(chunk_array(bound, _SCAN_CHUNK), initial, scan_chunk),
    )
