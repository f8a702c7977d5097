"""Streaming upserts into tables with one row per application.

Each application's funnel row is held as streaming aggregation state, so a batch only processes its
own events. Rows contain full values rather than increments, so merging a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from stagetrail.functions.times import minutes_between
from stagetrail.operators.facts import is_inactive, is_terminal
from stagetrail.operators.funnel import funnel_stages
from stagetrail.operators.joins import KeySet
from stagetrail.operators.staging import clean_applications, clean_events
from stagetrail.plans.models import Models
from stagetrail.plans.refresh import MERGE_KEY
from stagetrail.session import materialize
from stagetrail.settings import GAP_TOLERANCE_MINUTES, STALE_DAYS
from stagetrail.sources.tables import DELETE_MARKER
from stagetrail.sources.warehouse import Warehouse
from stagetrail.streaming.runner import StreamJob


def stream_fact_upserts(
    raw_events: DataFrame, warehouse: Warehouse, get_models: Callable[[], Models]
) -> StreamJob:
    """Upsert the fact rows of the applications affected by each batch.

    `get_models` is called for every batch. It provides the application records, the products and
    the reference time for staleness, all of which may change while the stream runs.
    """
    fact_table = warehouse.table("live", "live_applications")

    def upsert_batch(batch: DataFrame, _: int) -> None:
        models = get_models()
        stages = materialize(batch, "stages")
        affected_keys = KeySet.measured(stages.select(*MERGE_KEY))
        fact_table.merge(
            models.fact_of(affected_keys.keep(models.stg_applications), stages),
            MERGE_KEY,
        )

    changes = get_models().stages_of(clean_events(raw_events))
    return StreamJob(
        changes, upsert_batch, warehouse.checkpoint("live_applications"), fact_table
    )


def follow_queue(raw_events: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain the open application queue: delete on a terminal status, reinsert on appeal."""
    queue = warehouse.table("live", "open_queue")
    changes = funnel_stages(clean_events(raw_events)).select(
        *MERGE_KEY,
        "current_status",
        "current_status_at",
        is_terminal().alias(DELETE_MARKER),
    )
    return StreamJob(
        changes,
        lambda batch, _: queue.merge(batch, MERGE_KEY),
        warehouse.checkpoint("open_queue"),
        queue,
    )


def flag_stale(
    queue: DataFrame, run_at: datetime, stale_days: float = STALE_DAYS
) -> DataFrame:
    """Add `is_stale` at read time, since applications go stale without any new event."""
    return queue.withColumn("is_stale", is_inactive(run_at, stale_days))


def reconcile_submissions(
    raw_applications: DataFrame,
    raw_events: DataFrame,
    warehouse: Warehouse,
    tolerance_minutes: int = GAP_TOLERANCE_MINUTES,
) -> StreamJob:
    """Reconcile each application's record with its first submission event and upsert the result.

    A stream-stream outer join must eventually stop waiting for a match. Aggregating the union of
    both streams lets a late record or event update the result after any delay.
    """
    records = clean_applications(raw_applications).selectExpr(
        *MERGE_KEY, "created_at", "true as record"
    )
    submissions = (
        clean_events(raw_events)
        .where("status = 'SUBMITTED' and application_id is not null")
        .selectExpr(*MERGE_KEY, "status_at", "false as record")
    )
    match_status = (
        when(~col("has_record"), "NO_RECORD")
        .when(~col("has_event"), "NO_EVENT")
        .when(isnull("gap_minutes"), "UNTIMED")
        .when(F.abs("gap_minutes") > tolerance_minutes, "GAP")
        .otherwise("MATCHED")
    )
    reconciled = (
        records.unionByName(submissions, allowMissingColumns=True)
        .groupBy(*MERGE_KEY)
        .agg(
            expr("min(created_at) as created_at"),
            expr("min(status_at) as first_submitted_at"),
            expr("any(record) as has_record"),
            expr("any(not record) as has_event"),
        )
        .withColumn("gap_minutes", minutes_between("created_at", "first_submitted_at"))
        .withColumn("verdict", match_status)
        .drop("has_record", "has_event")
    )
    table = warehouse.table("live", "submission_matches")
    checkpoint = warehouse.checkpoint("submission_matches")
    return StreamJob(
        reconciled, lambda batch, _: table.merge(batch, MERGE_KEY), checkpoint, table
    )
