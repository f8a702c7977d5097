"""Approximate counts from fixed-size sketches, for when exact counts need a full shuffle."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

# 2**14 registers give a standard error of 0.8 percent.
REGISTER_BITS = 14
HEAVY_HITTER_SHARE = 0.005

# This many counters per slot (1/share slots) keeps the frequent-items error below share / 10.
_COUNTERS_PER_SLOT = 40
_TOLERANCE = 0.2


def daily_applicant_sketches(applications: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of applicants per day and channel from cleaned applications."""
    # Hash the IDs first, because the sketch ignores empty strings.
    applicant_sketch = hll_sketch_agg(xxhash64("applicant_id"), REGISTER_BITS)
    return (
        applications.dropna(subset=["applicant_id", "created_at"])
        .groupBy(col("created_at").cast("date").alias("day"), "channel")
        .agg(count("*").alias("applications"), applicant_sketch.alias("applicants"))
    )


def estimate_distinct_applicants(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct applicants per channel, by month and for 'all'."""
    return (
        sketches.withColumn(
            "period", expr("explode(array(date_format(day, 'yyyy-MM'), 'all'))")
        )
        .groupBy("channel", "period")
        .agg(
            F.sum("applications").alias("applications"),
            hll_sketch_estimate(hll_union_agg("applicants")).alias(
                "distinct_applicants"
            ),
        )
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find applications with at least `min_share` of the log's rows, in one pass and fixed memory.

    There are no false negatives, regardless of row order. Applications slightly below the
    threshold may also be returned.
    """
    relaxed_share = min_share * (1 - _TOLERANCE)
    slots = ceil(1 / relaxed_share)
    top_k_sql = (
        f"approx_top_k(application_id, {2 * slots}, {_COUNTERS_PER_SLOT * slots})"
    )
    return (
        events.where("application_id is not null")
        .selectExpr(f"{top_k_sql} as frequent", "count(*) as total_rows")
        .selectExpr(
            "inline(frequent) as (application_id, estimated_rows)", "total_rows"
        )
        .where(col("estimated_rows") >= col("total_rows") * relaxed_share)
    )
