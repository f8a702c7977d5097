"""Event delivery audits: arrival lag, duplicates, and late events missed by the lookback window.

These audits assume that rows with the same `event_id` are exact duplicates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    date_add,
    expr,
    greatest,
    lit,
    row_number,
)

from stagetrail.functions.times import build_date_spine, days, micros_between
from stagetrail.operators.histories import SlicedWindow
from stagetrail.operators.joins import join_null_safe
from stagetrail.operators.percentiles import compute_exact_percentiles
from stagetrail.session import materialize
from stagetrail.settings import LOOKBACK_DAYS

_MICROS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)


def find_replayed_events(events: DataFrame) -> DataFrame:
    """Return duplicated event IDs with their row count in `copies`."""
    return (
        events.groupBy("event_id", "application_id", "event_source")
        .agg(count("*").alias("copies"))
        .where("copies > 1")
        .select("event_id", "copies", "application_id", "event_source")
    )


def find_inflated_decision_counts(events: DataFrame) -> DataFrame:
    """Return applications whose `decision_count` is inflated by replayed events.

    `decisions` is the deduplicated count. If it is 1, the fact table shows a spurious appeal.
    """
    return (
        events.where("status = 'DECISIONED' and application_id is not null")
        .groupBy("application_id")
        .agg(
            count("*").alias("decision_count"),
            count_distinct("event_id").alias("decisions"),
        )
        .where("decision_count > decisions")
        .withColumn("is_false_redecision", col("decisions") == 1)
    )


def summarize_retries(events: DataFrame) -> DataFrame:
    """Count exact replays, first events and later repeats per source and status.

    The first event for an application and status is the earliest across all sources. Cleaned events
    are pre-aggregated per source before ranking, so a retry loop collapses to one row.
    """
    group_keys = ("application_id", "status")
    is_first = (
        row_number().over(Window.partitionBy(*group_keys).orderBy("earliest")) == 1
    )

    def aggregate_by_source(distinct_events: DataFrame) -> DataFrame:
        return (
            distinct_events.groupBy(*group_keys, "event_source")
            .agg(
                expr("sum(copies) as log_rows"),
                expr("count(*) as events"),
                expr("min(struct(status_at is null, status_at, event_id)) as earliest"),
            )
            .withColumn("firsts", is_first.cast("bigint"))
        )

    keyed_events = events.where("application_id is not null")
    projected = keyed_events.select(
        *group_keys, "event_source", "status_at", "event_id"
    )
    return (
        SlicedWindow.of(projected, "application_id", ["event_id"])
        .counted("copies")
        .summarize(aggregate_by_source)
        .groupBy("event_source", "status")
        .agg(
            expr("sum(log_rows) as log_rows"),
            expr("sum(log_rows - events) as replays"),
            expr("sum(firsts) as first_events"),
            expr("sum(events - firsts) as repeat_events"),
            expr("count_if(events > firsts) as repeating_applications"),
        )
    )


def compute_arrival_lag(events: DataFrame) -> DataFrame:
    """Compute arrival lag statistics per source in seconds, including exact percentiles."""
    lags = materialize(
        events.where("status_at is not null")
        .select(
            "event_id",
            "event_source",
            micros_between("status_at", "loaded_at").alias("lag"),
        )
        .distinct()
        .drop("event_id"),
        "lags",
    )
    totals = lags.groupBy("event_source").agg(
        expr("count(*) as events"),
        expr("max(lag) as longest"),
        expr(f"count_if(lag > {3 * _MICROS_PER_DAY}) as over_3_days"),
        expr(f"count_if(lag > {7 * _MICROS_PER_DAY}) as over_7_days"),
        expr("count_if(lag < 0) as ahead_of_arrival"),
    )
    percentiles = compute_exact_percentiles(
        lags, ["event_source"], "lag", {"p50": 0.5, "p99": 0.99}
    )
    return join_null_safe(totals, percentiles, ["event_source"]).selectExpr(
        "event_source",
        "events",
        "p50 / 1e6 as median_lag_seconds",
        "p99 / 1e6 as p99_lag_seconds",
        "longest / 1e6 as max_lag_seconds",
        "over_3_days",
        "over_7_days",
        "ahead_of_arrival",
    )


def audit_lookback_window(
    events: DataFrame,
    first_day: date,
    last_day: date,
    lookback_days: float = LOOKBACK_DAYS,
) -> DataFrame:
    """Report each midnight's high-water mark and count that day's arrivals older than the lookback.

    `window_in_future` is true when a future-dated event pushed the window past the refresh time.
    """
    arrivals = events.where("application_id is not null").selectExpr(
        "event_id", "application_id", "status_at", "date(loaded_at) as day"
    )
    first_refresh_day = greatest(date_add("day", 1), lit(first_day)).alias("day")
    high_water_marks = materialize(
        arrivals.where(col("day") < last_day)
        .select(first_refresh_day, "status_at")
        .unionByName(
            build_date_spine(events.sparkSession, first_day, last_day),
            allowMissingColumns=True,
        )
        .groupBy("day")
        .agg(F.max("status_at").alias("latest"))
        .select(
            "day", F.max("latest").over(Window.orderBy("day")).alias("high_water_mark")
        )
        .withColumn("window_start", col("high_water_mark") - days(lookback_days)),
        "marks",
    )
    counts = (
        arrivals.where(col("day").between(first_day, last_day))
        .distinct()
        .join(broadcast(high_water_marks), "day")
        .selectExpr(
            "day", "if(status_at < window_start, application_id, null) as affected"
        )
        .groupBy("day")
        .agg(
            count("*").alias("arrived"),
            count("affected").alias("behind_window"),
            count_distinct("affected").alias("affected_applications"),
        )
    )
    return (
        high_water_marks.join(counts, "day", "left")
        .fillna(0)
        .withColumn(
            "window_in_future", expr("(window_start > day::timestamp_ntz) is true")
        )
        .drop("window_start")
    )
