"""Keeping what a Python task holds at once small, however long the rows are."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

BATCH_BYTES = 2**20

_READ_ROWS = 64
_FIELD_BYTES = 64


def batch_by_size(
    items: Iterable[T], weigh: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Consecutive lists of items, each closed as soon as it weighs `limit`."""
    portion, weight = [], 0
    for item in items:
        portion.append(item)
        weight += weigh(item)
        if weight >= limit:
            yield portion
            portion, weight = [], 0
    if portion:
        yield portion


def row_bytes(row: tuple) -> int:
    """Roughly what a row takes in memory."""
    return sum(
        _FIELD_BYTES
        + (len(x) if isinstance(x, (str, bytes)) else getattr(x, "nbytes", 0))
        for x in row
    )


def map_rows(
    rows: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `work` as tuples, with Arrow batches in both directions."""
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for first in range(0, batch.num_rows, _READ_ROWS):
                columns = batch.slice(first, _READ_ROWS).columns
                yield from zip(*(column.to_pylist() for column in columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in batch_by_size(work(tuples(batches)), row_bytes, BATCH_BYTES):
            yield pa.record_batch(
                list(map(list, zip(*portion, strict=True))), schema=layout
            )
        # The worker process outlives the task, and counts against the executor while it waits.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, fields)
