"""Scheduled incremental refresh that republishes only recently active applications.

Each refresh first merges the events received since the previous run into `funnel_state`, so that
table always reflects each application's full history. No event is aggregated twice.

A table's high-water mark is its latest event timestamp. Applications with an event since the mark,
minus a lookback window for late-arriving data, are read from the state table and upserted by key.
Each table tracks its own mark, so a run that fails between two tables can safely be retried.

This approach has limitations: an event that arrives outside the lookback window is not published, a
future-dated event advances the mark past all real activity, and an application without events is
never inserted. A full refresh repairs these cases; `stagetrail.plans.arrivals` avoids them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from stagetrail.lifecycle import Funnel
from stagetrail.operators.changes import high_water_mark, lookback_start
from stagetrail.operators.facts import is_stale
from stagetrail.operators.funnel import combine_states, funnel_state
from stagetrail.operators.joins import AllKeys, KeySet, Scope
from stagetrail.operators.staging import clean_events
from stagetrail.plans.models import Models
from stagetrail.session import materialize, run_concurrently, transient_scratch
from stagetrail.settings import STALE_DAYS, RunSettings
from stagetrail.sources.feeds import Feed
from stagetrail.sources.raw import RawTables
from stagetrail.sources.tables import Table
from stagetrail.sources.warehouse import Warehouse

MERGE_KEY = ["application_id"]


@dataclass(frozen=True)
class ActiveApplications:
    """States of applications active since `mark` minus the lookback, or all if `mark` is None."""

    mark: str | None
    states: DataFrame

    @cached_property
    def scope(self) -> Scope:
        """The active application keys. If `mark` is None, includes applications with no events."""
        return (
            AllKeys()
            if self.mark is None
            else KeySet.of(self.states.select(*MERGE_KEY))
        )


@dataclass(frozen=True)
class TableUpdate:
    """Rows recomputed for a table, starting from its high-water `mark`."""

    table: Table
    mark: str | None
    rows: DataFrame
    replaces: bool
    sync_columns: bool

    @cached_property
    def scope(self) -> Scope:
        """The keys of a published update. If `mark` is None, all applications are in scope."""
        return (
            AllKeys()
            if self.mark is None
            else KeySet.measured(self.rows.select(*MERGE_KEY))
        )

    def publish(self) -> TableUpdate:
        """Commit the rows and the new high-water mark; the rows always include the latest event.

        The returned update reads its rows from the newly written files to avoid recomputation.
        """
        published = self

        def build_commit_metadata(written_df: DataFrame) -> dict[str, object]:
            nonlocal published
            published = replace(self, rows=written_df)
            return {"mark": high_water_mark(written_df) or self.mark}

        if self.replaces:
            self.table.replace(self.rows, build_commit_metadata)
        else:
            self.table.merge(
                self.rows,
                MERGE_KEY,
                notes=build_commit_metadata,
                sync_columns=self.sync_columns,
            )
        return published


@dataclass(frozen=True)
class Refresh:
    """A single run of the scheduled refresh. Missing tables are built in full.

    Attributes:
        full_refresh: Ignore stored state, rows and high-water marks, and rebuild from the full log.
        stamp: Extra columns added to every row this run writes, such as a run number.
        audit: Callback invoked with the name and rows of each merged model before publishing.
            Raise an exception from it to abort the run.
    """

    warehouse: Warehouse
    settings: RunSettings
    full_refresh: bool = False
    stamp: Mapping[str, Column] = field(default_factory=dict)
    audit: Callable[[str, DataFrame], None] | None = None

    def everything(self, raw: RawTables) -> None:
        """Upsert the funnel and application fact tables, and rebuild the other marts."""
        models = Models(raw, self.settings)
        run_concurrently(
            self.warehouse.spark,
            partial(self.funnel_and_fact, raw),
            partial(models.store, self.warehouse, "fct_events"),
            partial(models.store, self.warehouse, "dim_products"),
        )

    @transient_scratch()
    def funnel_and_fact(self, raw: RawTables) -> None:
        """Upsert the funnel table, then the derived fact table, which supports schema evolution."""
        states = self.states(raw.event_feed)
        funnel_update = self.funnel_update(states).publish()
        self.fact_update(Models(raw, self.settings), states, funnel_update).publish()

    def funnel(self, events: Feed) -> TableUpdate:
        """Upsert only the funnel table. Changing its stages requires a full refresh."""
        return self.funnel_update(self.states(events)).publish()

    def states(self, events: Feed) -> DataFrame:
        """Apply any unprocessed `events` and return the current state of every application."""
        return fold_arrivals(
            self.warehouse, events, self.settings.funnel, self.full_refresh
        ).read()

    def funnel_update(self, states: DataFrame) -> TableUpdate:
        columns = (*MERGE_KEY, *self.settings.funnel.columns)
        table = self._model("int_funnel_stages")
        return self.update(table, states, lambda active: active.states.select(*columns))

    def fact_update(
        self, models: Models, states: DataFrame, funnel: TableUpdate
    ) -> TableUpdate:
        """Compute the fact update from the funnel table as of the published `funnel` update."""

        def build_fact_rows(active: ActiveApplications) -> DataFrame:
            # The rows just published are sufficient unless an earlier run failed between tables.
            in_sync = active.mark == funnel.mark
            scope = funnel.scope if in_sync else active.scope
            stages = funnel.rows if in_sync else funnel.table.read_keys(scope.keep)
            return models.fact_of(scope.keep(models.stg_applications), stages)

        return self.update(
            self._model("fct_applications"), states, build_fact_rows, sync_columns=True
        )

    def update(
        self,
        table: Table,
        states: DataFrame,
        build_rows: Callable[[ActiveApplications], DataFrame],
        *,
        sync_columns: bool = False,
    ) -> TableUpdate:
        """Compute the update for any table with `application_id` and `current_status_at` columns.

        `build_rows` defines the table's contents by returning its rows for the active applications.
        """
        overwrite = self.full_refresh or not table.exists()
        mark = None if overwrite else get_high_water_mark(table)
        if mark is not None:
            window_start = lookback_start(mark, self.settings.lookback_days)
            states = states.where(col("active_on") >= window_start.cast("date"))
            states = states.where(col("current_status_at") >= window_start)
        updates_df = build_rows(ActiveApplications(mark, states)).withColumns(
            dict(self.stamp)
        )
        return TableUpdate(table, mark, updates_df, overwrite, sync_columns)

    def _model(self, name: str) -> Table:
        return self.warehouse.model(name, self.audit and partial(self.audit, name))


@transient_scratch()
def fold_arrivals(
    warehouse: Warehouse, events: Feed, funnel: Funnel, afresh: bool = False
) -> Table:
    """Merge unprocessed events into the `funnel_state` table.

    The read checkpoint is committed with the rows, so each event is processed exactly once.
    The state is rebuilt if the funnel definition changed or the log had a non-append change.
    """
    state_table = warehouse.table("state", "funnel_state")
    previous_metadata = {} if afresh else state_table.notes()
    checkpoint = (
        previous_metadata["read_up_to"]
        if previous_metadata.get("funnel") == repr(funnel)
        else {}
    )
    batch = events.since(checkpoint)
    metadata = {"read_up_to": batch.position, "funnel": repr(funnel)}
    # Spark pushes date filters down to Parquet for data skipping, but not TIMESTAMP_NTZ filters.
    date_column = {"active_on": expr("date(current_status_at)")}
    batch_states = funnel_state(clean_events(batch.rows), funnel).withColumns(
        date_column
    )
    if batch.are_everything:
        return state_table.replace(batch_states, metadata, order_by=MERGE_KEY)
    if batch.position == checkpoint:
        return state_table
    batch_states = materialize(batch_states, "news")
    existing_states = state_table.read_keys(
        KeySet.measured(batch_states.select(*MERGE_KEY)).keep
    )
    combined_states = combine_states(batch_states.unionByName(existing_states), funnel)
    return state_table.merge(
        combined_states.withColumns(date_column), MERGE_KEY, notes=metadata
    )


def get_high_water_mark(table: Table) -> str | None:
    """Return the high-water mark from refresh metadata, or scan the table if none was recorded."""
    metadata = table.notes()
    return metadata["mark"] if "mark" in metadata else high_water_mark(table.read())


def update_stale_flags(
    fact_table: Table, run_at: datetime, stale_days: float = STALE_DAYS
) -> DataFrame:
    """Recompute `is_stale` for all stored rows, and return the changed rows with `was_stale`.

    An incremental refresh updates only active applications, so it misses those that become stale.
    """
    existing_df = fact_table.read()
    changed_df = (
        existing_df.withColumnRenamed("is_stale", "was_stale")
        .withColumn("is_stale", is_stale(run_at, stale_days))
        .where("not (was_stale <=> is_stale)")
    )
    fact_table.merge(changed_df.selectExpr(*existing_df.columns), MERGE_KEY)
    return changed_df
