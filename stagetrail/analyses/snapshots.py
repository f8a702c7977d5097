"""Point-in-time funnel snapshots reconstructed from cleaned events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lead,
    least,
    lit,
    posexplode,
)

from stagetrail.functions.times import days, timestamp_literal
from stagetrail.operators.standings import get_open_intervals
from stagetrail.settings import STALE_DAYS


def status_counts_at(events: DataFrame, snapshots: Sequence[datetime]) -> DataFrame:
    """Count applications per status at a few snapshots, by event time and as known at the time.

    `events` must include `loaded_at`. In both views, an event is valid from the first snapshot
    where it is visible until the first where a later event is. Only the latest of the events
    visible in the same snapshots is kept, so the number of snapshots bounds the window partition
    size, even for a hot key.
    """
    times = [timestamp_literal(snapshot) for snapshot in sorted(set(snapshots))]
    visible_at = {
        "actual": col("status_at"),
        "known": greatest("status_at", "loaded_at"),
    }
    start_indices = {
        f"{view}_since": sum((time <= visible_time).cast("int") for time in times)
        for view, visible_time in visible_at.items()
    }
    newest_first = Window.partitionBy("application_id").orderBy(desc("event"))
    later_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    end_indices = {
        f"{view}_until": coalesce(
            F.min(f"{view}_since").over(later_window), lit(len(times))
        )
        for view in visible_at
    }
    count_exprs = (
        f"sum(if({view}_since <= nth and nth < {view}_until, count, 0)) as {view}_applications"
        for view in visible_at
    )
    return (
        events.where(col("application_id").isNotNull() & (col("status_at") < times[-1]))
        .withColumns(start_indices)
        .groupBy("application_id", *start_indices)
        .agg(expr("max(struct(status_at, event_id, status)) as event"))
        .withColumns(end_indices)
        .groupBy("event.status", *start_indices, *end_indices)
        .count()
        .select("*", posexplode(array(*times)).alias("nth", "snapshot_at"))
        .groupBy("snapshot_at", "status")
        .agg(*map(expr, count_exprs))
        .where("actual_applications + known_applications > 0")
    )


def daily_backlog(
    events: DataFrame, first_day: date, last_day: date, stale_days: float = STALE_DAYS
) -> DataFrame:
    """Count open and stale applications per status at the end of each day.

    Each open interval emits three deltas: when it starts, becomes stale and ends. Only the running
    totals of these deltas are exploded into daily rows.
    """
    stale_date = (col("current_status_at") + days(stale_days)).cast("date")
    deltas = (
        get_open_intervals(events, "status_at", first_day, last_day)
        .withColumn("stale_since", least(greatest(stale_date, "since"), "until"))
        .selectExpr(
            "current_status as status",
            "stack(3, since, 1, 0, stale_since, 0, 1, until, -1, -1) as (changed_on, open, stale)",
        )
        .groupBy("status", "changed_on")
        .agg(F.sum("open").alias("open"), F.sum("stale").alias("stale"))
    )
    running_window = Window.partitionBy("status").orderBy("changed_on")
    return (
        deltas.withColumns(
            {
                "open_applications": F.sum("open").over(running_window),
                "stale_applications": F.sum("stale").over(running_window),
                "next_change": lead("changed_on").over(running_window),
            }
        )
        .where("open_applications > 0")
        .selectExpr(
            "explode(sequence(changed_on, next_change - 1)) as day",
            "status",
            "open_applications",
            "stale_applications",
        )
    )
