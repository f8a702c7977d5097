"""Streaming metrics for dashboards and alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, pmod

from stagetrail.functions.text import is_in_sql
from stagetrail.functions.times import interval_literal, micros_between
from stagetrail.lifecycle import LOAN_FUNNEL, Funnel
from stagetrail.operators.joins import KeySet
from stagetrail.operators.staging import clean_applications, clean_events
from stagetrail.session import materialize
from stagetrail.settings import LOOKBACK_DAYS
from stagetrail.sources.tables import DELETE_MARKER
from stagetrail.sources.warehouse import Warehouse
from stagetrail.streaming.intake import diversion_reason
from stagetrail.streaming.ledger import SeenKeyStore
from stagetrail.streaming.runner import (
    StreamJob,
    merge_batch_aggregates,
    is_batch_committed,
)

BURST_GAP = timedelta(minutes=10)
STORM_MIN_EVENTS = 3

_SERIES_KEY = ("application_id", "status")
_BURST_KEY = (*_SERIES_KEY, "burst_start")


def count_applications_by_status(
    raw_events: DataFrame,
    raw_applications: DataFrame,
    warehouse: Warehouse,
    funnel: Funnel = LOAN_FUNNEL,
) -> StreamJob:
    """Maintain an exact count of applications that ever reached each status, per channel."""
    counts = warehouse.table("live", "funnel_counts")
    seen_keys = SeenKeyStore(warehouse.table("state", "reached_statuses"), _SERIES_KEY)
    channels = clean_applications(raw_applications).select("application_id", "channel")
    events = (
        clean_events(raw_events)
        .dropna(subset=["application_id", "status_at"])
        .where(is_in_sql("status", funnel.statuses))
        .select(*_SERIES_KEY, "status_at")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy(*_SERIES_KEY).agg(
            F.max("status_at").alias("last_event_at")
        )
        reached_statuses = seen_keys.enter(latest, batch_id).withColumn(
            "applications", expr("bigint(is_new)")
        )
        affected_keys = KeySet.measured(reached_statuses.select("application_id"))
        increments = reached_statuses.join(
            affected_keys.keep(channels), "application_id", "left"
        )
        aggregations = {"applications": "sum", "last_event_at": "max"}
        merge_batch_aggregates(
            counts, increments, batch_id, ("channel", "status"), aggregations
        )

    return StreamJob(
        events, process_batch, warehouse.checkpoint("funnel_counts"), counts
    )


def count_daily(
    raw_events: DataFrame, warehouse: Warehouse, tolerance_days: float = LOOKBACK_DAYS
) -> StreamJob:
    """Maintain counts of distinct events per day and status, and of those loaded on a later day.

    An event is counted if its load time is within `tolerance_days` of its event time, regardless
    of arrival order.
    """
    volume = warehouse.table("live", "daily_volume")
    seen_keys = SeenKeyStore(warehouse.table("state", "daily_volume_ids"))
    timely = clean_events(raw_events, keep=["loaded_at"]).where(
        diversion_reason(tolerance_days).isNull()
    )
    events = timely.selectExpr(
        "event_id",
        "date(status_at) as day",
        "status",
        "bigint(date(loaded_at) > date(status_at)) as late_events",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        increments = seen_keys.first_sightings(batch, batch_id).withColumn(
            "events", lit(1)
        )
        aggregations = {"events": "sum", "late_events": "sum"}
        merge_batch_aggregates(
            volume, increments, batch_id, ("day", "status"), aggregations
        )

    return StreamJob(
        events, process_batch, warehouse.checkpoint("daily_volume"), volume
    )


def track_bursts(
    raw_events: DataFrame, warehouse: Warehouse, gap: timedelta = BURST_GAP
) -> StreamJob:
    """Sessionize events into bursts per application and status, splitting on gaps over `gap`.

    Bursts of every size are stored because a late event may extend one or merge two;
    `find_retry_storms` selects the large ones. A session window would require a watermark and
    would process all events of a high-volume application in a single task.
    """
    bursts = warehouse.table("live", "event_bursts")
    seen_keys = SeenKeyStore(warehouse.table("state", "event_burst_ids"))
    events = (
        clean_events(raw_events).select("event_id", *_SERIES_KEY, "status_at").dropna()
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(bursts, batch_id):
            return
        intervals = _pieces(seen_keys.first_sightings(batch, batch_id), gap)
        if bursts.exists():
            intervals = materialize(intervals, "burst-pieces")
            affected_keys = KeySet.measured(intervals.select(*_SERIES_KEY))
            intervals = intervals.unionByName(bursts.read_keys(affected_keys.keep))
        metadata = {"batch_id": batch_id}
        bursts.merge(
            _merge_bursts(intervals, gap),
            _BURST_KEY,
            notes=metadata,
            is_read_by_key=True,
        )

    return StreamJob(
        events, process_batch, warehouse.checkpoint("event_bursts"), bursts
    )


def find_retry_storms(
    bursts: DataFrame, min_events: int = STORM_MIN_EVENTS
) -> DataFrame:
    return bursts.where(col("events") >= min_events)


def _pieces(events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each series into time buckets of width `gap`.

    Events in the same bucket always belong to the same burst. The number of rows per series is
    then bounded by its time span, regardless of its event count.
    """
    epoch_micros = micros_between("timestamp_ntz'1970-01-01'", "status_at")
    bucket_start = epoch_micros - pmod(epoch_micros, gap // timedelta(microseconds=1))
    return (
        events.groupBy(*_SERIES_KEY, bucket_start.alias("slot"))
        .agg(
            F.min("status_at").alias("burst_start"),
            F.max("status_at").alias("burst_end"),
            count("*").alias("events"),
        )
        .drop("slot")
    )


def _merge_bursts(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge intervals at most `gap` apart into the earliest, and mark the rest for deletion."""
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("burst_start", "burst_end")
    prev_max_end = F.max("burst_end").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    burst_window = Window.partitionBy(*_SERIES_KEY, "burst")
    return (
        intervals.withColumn(
            DELETE_MARKER,
            (col("burst_start") <= prev_max_end + interval_literal(gap)).eqNullSafe(
                True
            ),
        )
        .withColumn("burst", count_if(~col(DELETE_MARKER)).over(series_window))
        .select(
            *_BURST_KEY,
            F.max("burst_end").over(burst_window).alias("burst_end"),
            F.sum("events").over(burst_window).alias("events"),
            DELETE_MARKER,
        )
    )
