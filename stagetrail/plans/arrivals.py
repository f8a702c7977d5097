"""Incremental refreshes driven by arrival, including late-arriving and future-dated rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame

from stagetrail.operators.changes import (
    RECORD_FIELDS,
    corrected_applications,
    get_latest_corrections,
)
from stagetrail.operators.joins import AllKeys, KeySet
from stagetrail.operators.staging import clean_applications
from stagetrail.plans.models import Models
from stagetrail.plans.refresh import MERGE_KEY, fold_arrivals
from stagetrail.session import run_concurrently, transient_scratch
from stagetrail.sources.feeds import Feed
from stagetrail.sources.tables import Table
from stagetrail.sources.warehouse import Warehouse


@transient_scratch()
def refresh_by_arrival(
    models: Models,
    corrections: DataFrame,
    warehouse: Warehouse,
    stamp: Mapping[str, Column] | None = None,
    afresh: bool = False,
) -> Table:
    """Rebuild the `fct_corrected_applications` rows that have a new record, event or correction.

    Each input's read position is committed together with the rows, so a retry after a failure
    reprocesses the same input. `stamp` holds extra columns for the rows that this run writes. With
    `afresh`, saved positions are ignored. A cutoff on the raw tables also applies to `corrections`.
    """
    fact = warehouse.table("marts", "fct_corrected_applications")
    raw = models.raw
    correction_feed = Feed(
        corrections, raw.cutoff, rising=("corrected_at", "correction_id")
    )
    feeds = {
        "applications": raw.application_feed,
        "events": raw.event_feed,
        "corrections": correction_feed,
    }
    saved_positions = {} if afresh else fact.notes().get("positions", {})
    state, *batches = run_concurrently(
        fact.spark,
        partial(
            fold_arrivals, warehouse, raw.event_feed, models.settings.funnel, afresh
        ),
        *(
            partial(feed.since, saved_positions.get(name, {}))
            for name, feed in feeds.items()
        ),
    )
    scope = AllKeys()
    if not any(batch.are_everything for batch in batches):
        scope = KeySet.of(
            reduce(
                DataFrame.union, (batch.rows.select(*MERGE_KEY) for batch in batches)
            )
        )
    applications = scope.keep(
        corrected_applications(raw.application_feed.arrived, correction_feed.arrived)
    )
    updates_df = models.fact_of(
        clean_applications(applications), state.read_keys(scope.keep)
    )
    positions = {
        name: batch.position for name, batch in zip(feeds, batches, strict=True)
    }
    return fact.merge(
        updates_df.withColumns(dict(stamp or {})),
        MERGE_KEY,
        notes={"positions": positions},
    )


def copy_applications(applications: DataFrame, table: Table) -> Table:
    """Overwrite `table` with raw application records in the schema used by `apply_corrections`."""
    return table.replace(
        applications.selectExpr(
            *MERGE_KEY,
            *RECORD_FIELDS,
            "'ORIGINAL' as origin",
            "bigint(null) as correction_id",
            "cast(null as timestamp_ntz) as corrected_at",
        )
    )


def apply_corrections(corrections: DataFrame, table: Table) -> Table:
    """Upsert each application's latest correction into `table`.

    Each record tracks the correction it came from and is only overwritten by a later one, so the
    merge is idempotent and batches can be applied in any order.
    """
    existing_df = table.read().selectExpr(
        *MERGE_KEY,
        "origin as earlier_origin",
        "struct(corrected_at, correction_id) as applied",
    )
    updates_df = (
        get_latest_corrections(corrections)
        .join(existing_df, MERGE_KEY, "left")
        .where("applied is null or struct(corrected_at, correction_id) > applied")
        .selectExpr(
            *MERGE_KEY,
            *RECORD_FIELDS,
            "if(earlier_origin in ('ORIGINAL', 'UPDATED'), 'UPDATED', 'INSERTED') as origin",
            "correction_id",
            "corrected_at",
        )
    )
    return table.merge(updates_df, MERGE_KEY)
