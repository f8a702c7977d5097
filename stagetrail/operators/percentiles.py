"""Exact percentiles without collecting all of a group's values in one task.

Spark's `percentile` and `median` hold all distinct values of a group in one buffer. Here values
are counted first, and the target ranks are looked up in the cumulative counts.
Percentiles are interpolated linearly at position p * (n - 1) of the sorted values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, shiftright

from stagetrail.operators.joins import fits_broadcast, join_null_safe
from stagetrail.session import materialize

# Bits dropped from a value at each refinement level. For microseconds the first level uses
# 71-minute buckets, and each later one splits the bucket containing a target rank into 65,536.
_BUCKET_SHIFTS = (32, 16, 0)


def build_cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Build a cumulative histogram per group for `histogram_percentile`.

    Intended for coarse measures such as whole hours: a group's window holds one row per distinct
    value, so its size is bounded by the time range rather than the row count. `extra_aggs` are
    additional aggregates per value. Null values keep their row but are not ranked.
    """
    group_window = Window.partitionBy(*group_cols)
    counts_df = df.groupBy(*group_cols, value_col).agg(
        count(value_col).alias("frequency"), *extra_aggs
    )
    return counts_df.withColumns(
        {
            "_up_to": F.sum("frequency").over(group_window.orderBy(value_col)),
            "_values": F.sum("frequency").over(group_window),
        }
    )


def histogram_percentile(value_col: str, fraction: float) -> Column:
    """Return an aggregate that computes one percentile from `build_cumulative_histogram` output."""
    position = f"{fraction}D * (_values - 1)"
    lower, upper = (
        f"min(if(_up_to > {round_fn}({position}), {value_col}, null))"
        for round_fn in ("floor", "ceil")
    )
    return expr(_interpolation_expr(lower, upper, f"max({position})"))


def compute_exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute percentiles per group of a high-cardinality non-null bigint, such as microseconds.

    Nearly all values may be distinct, so a full histogram would be as large as the input. A coarse
    histogram locates the bucket containing each target rank, and only that bucket is recounted at
    a finer resolution. `df` is scanned once per level and should be cheap to read.
    """
    coarse_shift, *finer_shifts = _BUCKET_SHIFTS
    position_structs = ", ".join(
        f"struct('{name}' as _name, {fraction}D * (_values - 1) as _position)"
        for name, fraction in fractions.items()
    )
    buckets_df = (
        _count_buckets(df, group_cols, value_col, coarse_shift)
        .withColumn("_values", F.sum("_count").over(Window.partitionBy(*group_cols)))
        .selectExpr("*", f"inline(array({position_structs}))")
        .selectExpr(
            "*",
            "posexplode(array(floor(_position), ceil(_position))) as (_side, _rank)",
        )
    )
    for shift in finer_shifts:
        targets_df = materialize(
            _find_rank_buckets(buckets_df, group_cols), "percentile-buckets"
        )
        if fits_broadcast(targets_df):
            targets_df = broadcast(targets_df)
        matched_df = join_null_safe(
            df.withColumn("_bucket", shiftright(value_col, coarse_shift)),
            targets_df,
            [*group_cols, "_bucket"],
        )
        buckets_df = _count_buckets(
            matched_df, targets_df.drop("_bucket").columns, value_col, shift
        )
        coarse_shift = shift

    def build_percentile_agg(name: str) -> Column:
        where = f"filter (where _name = '{name}')"
        operands = (
            f"min(_bucket) {where}",
            f"max(_bucket) {where}",
            f"max(_position) {where}",
        )
        return expr(_interpolation_expr(*operands)).alias(name)

    return (
        _find_rank_buckets(buckets_df, group_cols)
        .groupBy(*group_cols)
        .agg(*map(build_percentile_agg, fractions))
    )


def _count_buckets(
    df: DataFrame, group_cols: Sequence[str], value_col: str, shift: int
) -> DataFrame:
    bucket = shiftright(value_col, shift).alias("_bucket")
    return df.groupBy(*group_cols, bucket).agg(count("*").alias("_count"))


def _find_rank_buckets(buckets_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the bucket containing each target rank, with the rank relative to the bucket start."""
    bucket_window = Window.partitionBy(*group_cols, "_name", "_side").orderBy("_bucket")
    preceding_count = F.sum("_count").over(bucket_window) - col("_count")
    return (
        buckets_df.withColumn("_rank", col("_rank") - preceding_count)
        .where("_rank >= 0 and _rank < _count")
        .select(*group_cols, "_name", "_position", "_side", "_rank", "_bucket")
    )


def _interpolation_expr(lower: str, upper: str, position: str) -> str:
    return f"{lower} + (double({upper}) - {lower}) * ({position} - floor({position}))"
