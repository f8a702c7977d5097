"""Skew-tolerant window functions that scale even when one key holds a third of the table.

A window sends all rows of a key to one task. That suits a typical history of a few events, but not
a hot key, such as an application stuck in a resend loop. Rows are therefore split in two:

* Short histories use a regular window, with the task count scaled to the row count.
* Long histories (hot keys) are split into slices of consecutive rows, each with its own window.
  Cross-slice state, such as the number of preceding rows, comes from a summary table with one row
  per slice.

Slice boundaries are sampled, as in range partitioning, and can fall anywhere in the sort order, so
events with the same timestamp are distributed too. Boundaries only affect partitioning: the result
is identical to that of one window per key.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from stagetrail.operators.joins import join_null_safe
from stagetrail.session import get_shuffle_partitions

# A row count that one task handles easily. Tables up to this size skip hot key detection.
TASK_ROWS_SETTING = "spark.stagetrail.taskRows"
TASK_ROWS = 250_000

# Past this limit, slices grow in size instead of number, bounding collected and broadcast data.
MAX_SLICES = 32_768
_SLICES_PER_TASK = 16
_SAMPLES_PER_SLICE = 16

_EXACT_JSON = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def compute_num_tasks(spark: SparkSession, row_count: int) -> int:
    """Return a task count for `row_count` rows that keeps tasks small and the cores busy.

    Spark sizes tasks by compressed bytes, but events need about 20x as much space in a sort or a
    hash table. The result exceeds `MAX_SLICES` only if the session's shuffle partition count does.
    """
    shuffle_partitions = get_shuffle_partitions(spark)
    num_tasks = min(
        ceil(row_count / _get_rows_per_task(spark)), max(MAX_SLICES, shuffle_partitions)
    )
    return max(
        num_tasks, min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return max(int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS))), 1)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be computed per slice.

    Attributes:
        within: Computes the value over the ordered rows of a single slice.
        summary: Aggregates a slice for use by other slices, given the rows' sort key.
        across: Computes a slice's carry-over from the named summary column of the ordered slices.
        combine: Merges the results of `within` and `across` into the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_total(amount: str) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null `amount`, including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(expr(amount)).over(_cumulative_window(window, 0)),
        summary=lambda _: F.sum(expr(amount)),
        across=lambda total_col, window: F.sum(total_col).over(
            _cumulative_window(window, -1)
        ),
        combine=lambda local_total, offset: local_total + coalesce(offset, lit(0)),
    )


def position() -> SlicedWindowFunction:
    """Return the 1-based row number within each history."""
    return replace(
        running_total("1L"),
        within=lambda window: row_number().over(window).cast("long"),
    )


def length() -> SlicedWindowFunction:
    """Return the total row count of each history."""
    return SlicedWindowFunction(
        within=lambda window: count("*").over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        summary=lambda _: count("*"),
        across=lambda count_col, window: F.sum(count_col).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        combine=lambda _, total: total,
    )


def previous_non_null(value: str) -> SlicedWindowFunction:
    """Return the nearest non-null `value` before each row."""
    return _nearest_non_null(value, "lag", max_by)


def next_non_null(value: str) -> SlicedWindowFunction:
    """Return the nearest non-null `value` after each row."""
    return _nearest_non_null(value, "lead", min_by)


def _nearest_non_null(
    value: str, offset_fn: str, agg_fn: Callable[[Column, Column], Column]
) -> SlicedWindowFunction:
    def get_nearest(column: str, window: WindowSpec) -> Column:
        return expr(f"{offset_fn}({column}) ignore nulls").over(window)

    return SlicedWindowFunction(
        within=lambda window: get_nearest(value, window),
        summary=lambda order: agg_fn(expr(value), when(expr(value).isNotNull(), order)),
        across=get_nearest,
        combine=coalesce,
    )


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Range boundaries that split the rows of hot keys into slices.

    Attributes:
        is_long: Whether a row belongs to a hot key.
        levels: A binary search tree of the boundaries, as one array of (key, order) per level.
        slice_rows: Approximate number of rows per slice.
        has_floods: Whether any row has more than `slice_rows` duplicates. Boundaries cannot split
            such heavy duplicates.
        is_flood: Whether a row is one of those heavy duplicates.
        tasks: Number of tasks the slices are distributed across.
    """

    is_long: Column
    levels: list[Column]
    slice_rows: int
    has_floods: bool
    is_flood: Column
    tasks: int

    @classmethod
    def draw(
        cls, df: DataFrame, key: str, order: Sequence[str], row_count: int
    ) -> _SliceBoundaries | None:
        """Use every nth sampled row of each key as a boundary; None if no key has n samples.

        Boundaries are collected to the driver and embedded as literals. If they stayed lazy, a
        retried task could resample and assign a row to a different slice than its summary did.
        """
        spark = df.sparkSession
        shuffle_partitions = get_shuffle_partitions(spark)
        num_slices = min(
            max(
                _SLICES_PER_TASK * shuffle_partitions,
                compute_num_tasks(spark, row_count),
            ),
            MAX_SLICES,
        )
        slice_rows = max(
            row_count // num_slices, _get_rows_per_task(spark) // _SLICES_PER_TASK, 1
        )
        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        sort_keys = df.select(key, *order)
        bounds_json = (
            sort_keys.sample(stride / slice_rows, seed=0)
            .withColumn(
                "_nth", row_number().over(Window.partitionBy(key).orderBy(*order))
            )
            .where(f"_nth % {stride} = 0")
            .select(to_json(sort_array(collect_list(struct(key, *order))), _EXACT_JSON))
            .first()[0]
        )
        if not (bounds := json.loads(bounds_json)):
            return None
        hot_keys = dict.fromkeys(bound.get(key) for bound in bounds)
        is_hot = col(key).isin([value for value in hot_keys if value is not None])
        steps = (2**height for height in reversed(range(len(bounds).bit_length())))
        duplicate_bounds = [
            bound for bound, repeats in groupby(bounds) if len(list(repeats)) > 1
        ]

        def to_array_literal(records: list[dict]) -> Column:
            return from_json(
                lit(json.dumps(records)), ArrayType(sort_keys.schema), _EXACT_JSON
            )

        return cls(
            is_long=(
                isnull(key) | is_hot if None in hot_keys else isnotnull(key) & is_hot
            ),
            levels=[to_array_literal(bounds[step - 1 :: 2 * step]) for step in steps],
            slice_rows=slice_rows,
            has_floods=bool(duplicate_bounds),
            is_flood=array_contains(
                to_array_literal(duplicate_bounds), struct(key, *order)
            ),
            tasks=max(
                shuffle_partitions,
                compute_num_tasks(spark, (len(bounds) + len(hot_keys)) * slice_rows),
            ),
        )

    def with_slice(self, df: DataFrame, sort_key: Column) -> DataFrame:
        """Add `_slice`, the number of boundaries at or below each row's `sort_key`."""
        node = col("_slice")
        df = df.withColumns({"_slice": lit(0), "_place": sort_key})
        for level in self.levels:
            go_right = (get(level, node) <= col("_place")).eqNullSafe(True)
            df = df.withColumn("_slice", 2 * node + go_right.cast("int"))
        return df.drop("_place")

    def spread(self, df: DataFrame, partition_expr: str = "_slice") -> DataFrame:
        """Repartition across all tasks. The rows compress so well that Spark would use too few."""
        return df.repartitionById(self.tasks, expr(partition_expr))


@dataclass(frozen=True)
class SlicedWindow:
    """Rows partitioned by `key` and sorted by `order`, ascending with nulls first.

    Null is a valid key. Rows that tie on `order` must be exact duplicates.
    """

    key: str
    order: tuple[str, ...]
    short: DataFrame
    long: DataFrame | None = None
    cuts: _SliceBoundaries | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> SlicedWindow:
        """Detect and slice the hot keys in `df`. This eagerly scans the key and order columns."""
        row_count = df.count()
        if row_count <= _get_rows_per_task(df.sparkSession):
            return cls(key, tuple(order), df.repartition(key))
        num_tasks = compute_num_tasks(df.sparkSession, row_count)
        bounds = _SliceBoundaries.draw(df, key, order, row_count)
        if bounds is None:
            return cls(key, tuple(order), df.repartition(num_tasks, key))
        long_df = bounds.with_slice(df.where(bounds.is_long), struct(key, *order))
        if not bounds.has_floods:
            long_df = bounds.spread(long_df)
        return cls(
            key,
            tuple(order),
            df.where(~bounds.is_long).repartition(num_tasks, key),
            long_df,
            bounds,
        )

    def rows(self) -> DataFrame:
        if self.long is None:
            return self.short
        return self.short.unionByName(self.long.drop("_slice"))

    def summarize(self, agg_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Aggregate with `agg_fn`, which must group by the key. Short histories need no shuffle."""
        if self.long is None:
            return agg_fn(self.short)
        return agg_fn(self.short).unionByName(agg_fn(self.long.drop("_slice")))

    def where(self, condition: str) -> SlicedWindow:
        return self._apply(
            self.short.where(condition), lambda long_df: long_df.where(condition)
        )

    def distinct(self) -> SlicedWindow:
        """Deduplicate rows, reusing the window shuffle unless heavy duplicates would skew it."""
        return self._merge_copies(lambda df: df.distinct())

    def counted(self, name: str) -> SlicedWindow:
        """Deduplicate rows and add each row's occurrence count as column `name`."""

        def sum_counts(df: DataFrame) -> DataFrame:
            return df.groupBy(*df.drop(name).columns).agg(F.sum(name).alias(name))

        def init_count(df: DataFrame) -> DataFrame:
            return df.withColumn(name, expr("1L"))

        return self._apply(init_count(self.short), init_count)._merge_copies(sum_counts)

    def with_measures(self, **measures: SlicedWindowFunction) -> SlicedWindow:
        """Add a column per measure. Duplicates share a slice, so call `distinct` first."""
        window = Window.partitionBy(self.key).orderBy(*self.order)
        short_df = self.short.withColumns(
            {name: m.within(window) for name, m in measures.items()}
        )
        return self._apply(
            short_df, lambda long_df: self._measure_slices(long_df, measures)
        )

    def numbered(self, name: str) -> SlicedWindow:
        """Add a 1-based row number per key. Duplicates are kept and numbered consecutively."""
        numbered = self.with_measures(**{name: position()})
        if self.cuts and self.cuts.has_floods:
            return replace(numbered, long=self._number_floods(self.long, name))
        return numbered

    def with_lookup(self, lookup: DataFrame) -> SlicedWindow:
        """Left-join a table with one row per key, without shuffling a hot key into one task."""

        def broadcast_join(long_df: DataFrame) -> DataFrame:
            return long_df.join(
                broadcast(lookup.where(self.cuts.is_long)), self.key, "left"
            )

        return self._apply(self.short.join(lookup, self.key, "left"), broadcast_join)

    def _apply(
        self, short_df: DataFrame, transform_long: Callable[[DataFrame], DataFrame]
    ) -> SlicedWindow:
        return replace(
            self,
            short=short_df,
            long=None if self.long is None else transform_long(self.long),
        )

    def _merge_copies(self, merge: Callable[[DataFrame], DataFrame]) -> SlicedWindow:
        """Merge duplicate rows with `merge`.

        Heavy duplicates are also merged before the shuffle, so `merge` must accept its own output.
        """

        def merge_long(long_df: DataFrame) -> DataFrame:
            if self.cuts.has_floods:
                premerged = merge(long_df.where(self.cuts.is_flood))
                long_df = self.cuts.spread(
                    long_df.where(~self.cuts.is_flood).unionByName(premerged)
                )
            return merge(long_df)

        return self._apply(merge(self.short), merge_long)

    def _measure_slices(
        self, long_df: DataFrame, measures: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        slice_key = [self.key, "_slice"]
        row_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        summary_window = Window.partitionBy(self.key).orderBy("_slice")
        carried = {f"_carried_{name}": measure for name, measure in measures.items()}
        summaries = (
            long_df.groupBy(*slice_key)
            .agg(
                *(
                    m.summary(struct(*self.order)).alias(name)
                    for name, m in carried.items()
                )
            )
            .withColumns(
                {name: m.across(name, summary_window) for name, m in carried.items()}
            )
        )
        partials = long_df.withColumns(
            {name: m.within(row_window) for name, m in measures.items()}
        )
        combined = {
            name: measure.combine(col(name), col(f"_carried_{name}"))
            for name, measure in measures.items()
        }
        joined = join_null_safe(partials, broadcast(summaries), slice_key)
        return joined.withColumns(combined).drop(*carried)

    def _number_floods(self, long_df: DataFrame, name: str) -> DataFrame:
        """Number the distinct rows by their copies, then deal the copies out again in blocks."""
        block_size = self.cuts.slice_rows
        repartition = self.cuts.spread
        counts = long_df.groupBy(*long_df.columns).agg(count("*").alias("_copies"))
        totals = self._measure_slices(
            repartition(counts), {"_last": running_total("_copies")}
        )
        block_starts = expr(
            f"explode(sequence(_last - _copies + 1, _last, {block_size}))"
        )
        row_numbers = expr(
            f"explode(sequence(_first, least(_first + {block_size - 1}, _last)))"
        )
        return (
            repartition(
                totals.withColumn("_first", block_starts),
                f"int(_first div {block_size})",
            )
            .withColumn(name, row_numbers)
            .drop("_copies", "_first", "_last")
        )


def build_event_histories(events: DataFrame, *columns: str) -> SlicedWindow:
    """Return each application's deduplicated, timestamped events with `columns`, oldest first."""
    valid_events = events.where("application_id is not null and status_at is not null")
    order = ("status_at", "event_id")
    projected = valid_events.select("application_id", *order, *columns)
    return SlicedWindow.of(projected, "application_id", order).distinct()
