"""Predefined backfill scenarios that replay refreshes over a directory of input tables.

Each builds the tables as of an earlier time, `built_at`, from the rows loaded by then, and replays
the scheduled refreshes from there. This reproduces what dashboards showed, and reveals what a
lookback window or refresh cadence misses before it goes into production.
Tables are written under `output_dir`, or to a new scratch directory by default.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from stagetrail.functions.times import timestamp_literal
from stagetrail.operators.changes import compare_versions, is_recent
from stagetrail.operators.staging import clean_applications
from stagetrail.plans.adhoc import MART_LAG_SQL, run_sql
from stagetrail.plans.arrivals import (
    apply_corrections,
    copy_applications,
    refresh_by_arrival,
)
from stagetrail.plans.build import build
from stagetrail.plans.gates import refresh_with_gates
from stagetrail.plans.models import Models
from stagetrail.plans.refresh import (
    MERGE_KEY,
    ActiveApplications,
    Refresh,
    update_stale_flags,
)
from stagetrail.quality.checks import AuditFailedError
from stagetrail.settings import (
    LOOKBACK_DAYS,
    PERIOD_CLOSE,
    PREVIOUS_CLOSE,
    STALE_DAYS,
    RunSettings,
)
from stagetrail.sources.feeds import Feed, arrived_before
from stagetrail.sources.raw import (
    APPLICATIONS,
    CORRECTIONS,
    PRODUCTS,
    STATUS_EVENTS,
    VETTED_APPLICATIONS,
    VETTED_EVENTS,
    RawTables,
)
from stagetrail.sources.tables import Table
from stagetrail.sources.warehouse import Warehouse

WEEKLY_RUNS = tuple(
    PERIOD_CLOSE - timedelta(weeks=weeks_ago) for weeks_ago in (3, 2, 1, 0)
)


def incremental_funnel_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: datetime = PREVIOUS_CLOSE,
    lookback_days: float = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the funnel table after one incremental refresh with no cutoff on the event log."""
    events = STATUS_EVENTS.read(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    table = _build_initial_funnel(events, warehouse, built_at)
    Refresh(warehouse, RunSettings(PERIOD_CLOSE, lookback_days=lookback_days)).funnel(
        Feed(events)
    )
    return table.read()


def incremental_lookback_override(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: datetime = PREVIOUS_CLOSE,
    run_at: datetime = datetime(2025, 6, 4),
    lookback_days: float = 7,
) -> DataFrame:
    """Refresh with a wider lookback and return the merge action for each reprocessed application.

    `needs_wider_lookback` flags those that the default lookback would have missed.
    """
    events = STATUS_EVENTS.read(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    table = _build_initial_funnel(events, warehouse, built_at)
    before_df = table.read()
    refresh = Refresh(warehouse, RunSettings(run_at, lookback_days=lookback_days))
    update = refresh.funnel(Feed(events, run_at))
    outside_default_lookback = ~is_recent(
        "current_status_at", update.mark, LOOKBACK_DAYS
    )
    action = (
        when(isnull("old"), "INSERTED")
        .when(col("changed_columns") != "", "UPDATED")
        .otherwise("UNCHANGED")
    )
    return compare_versions(
        update.scope.keep(before_df), update.rows, MERGE_KEY
    ).select(
        *MERGE_KEY,
        action.alias("merge_action"),
        outside_default_lookback.alias("needs_wider_lookback"),
        "current_status",
        "current_status_at",
    )


def short_cadence_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: datetime = datetime(2025, 6, 3, 9),
    every: timedelta = timedelta(minutes=15),
    refreshes: int = 4,
    lookback_days: float = 0.25,
) -> DataFrame:
    """Return the funnel table after frequent refreshes, with the run that last wrote each row."""
    events = STATUS_EVENTS.read(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    for run_index in range(refreshes + 1):
        run_at = built_at + run_index * every
        settings = RunSettings(run_at, lookback_days=lookback_days)
        metadata_cols = {"last_run_at": timestamp_literal(run_at)}
        refresh = Refresh(
            warehouse, settings, full_refresh=run_index == 0, stamp=metadata_cols
        )
        refresh.funnel(Feed(events, run_at))
    return warehouse.model("int_funnel_stages").read()


def incremental_fact_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: datetime = PREVIOUS_CLOSE,
    run_at: datetime = PERIOD_CLOSE,
    lookback_days: float = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> DataFrame:
    """Return the application fact table after one refresh of all marts with no input cutoff."""
    raw = RawTables.read(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    fact = _build_initial_fact(raw, warehouse, built_at)
    settings = RunSettings(run_at, lookback_days=lookback_days)
    Refresh(warehouse, settings, full_refresh).everything(raw)
    return fact.read()


def incremental_run_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: datetime = PREVIOUS_CLOSE,
    stopped_at: datetime = datetime(2025, 6, 15),
    run_at: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Simulate a refresh that fails midway, and return the fact table after the next run.

    The failed run merges the funnel table and writes its fact rows, but never commits those rows.
    The next run recovers from the persisted state alone.
    """
    raw = RawTables.read(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)

    def run_refresh(run_id: int, run_time: datetime, **options) -> None:
        refresh = Refresh(
            warehouse, RunSettings(run_time), stamp=_run_id_column(run_id), **options
        )
        refresh.funnel_and_fact(raw.as_loaded_by(run_time))

    def fail_fact_audit(model: str, _: DataFrame) -> None:
        if model == "fct_applications":
            raise AuditFailedError("stopped for the drill")

    run_refresh(1, built_at, full_refresh=True)
    with suppress(AuditFailedError):
        run_refresh(2, stopped_at, audit=fail_fact_audit)
    run_refresh(3, run_at)
    fact_df = warehouse.model("fct_applications").read()
    return fact_df.select(
        *MERGE_KEY,
        "current_status",
        "current_status_at",
        "decision_count",
        "final_decision_outcome",
        "furthest_stage_reached",
        "is_terminal",
        "is_stale",
        "written_by_run",
    )


def full_refresh_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: datetime = PREVIOUS_CLOSE,
    run_at: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Run a full refresh after an incremental one, and return the fact rows it added or changed."""
    raw = RawTables.read(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    fact = _build_initial_fact(raw, warehouse, built_at)
    Refresh(warehouse, RunSettings(run_at)).funnel_and_fact(raw)
    incremental_df = fact.read()
    Refresh(warehouse, RunSettings(run_at), full_refresh=True).funnel_and_fact(raw)
    return (
        compare_versions(incremental_df, fact.read(), MERGE_KEY)
        .where("old is null or changed_columns <> ''")
        .selectExpr(
            *MERGE_KEY,
            "if(old is null, 'ADDED', 'CHANGED') as change_type",
            "changed_columns",
            "old.current_status as old_status",
            "current_status as new_status",
        )
    )


def stale_flag_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: datetime = PREVIOUS_CLOSE,
    run_at: datetime = PERIOD_CLOSE,
    stale_days: float = STALE_DAYS,
) -> DataFrame:
    """Recompute stale flags after an incremental refresh, and return the rows that changed."""
    raw = RawTables.read(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    fact = _build_initial_fact(raw, warehouse, built_at)
    Refresh(warehouse, RunSettings(run_at, stale_days)).funnel_and_fact(raw)
    return update_stale_flags(fact, run_at, stale_days).select(
        *MERGE_KEY, "current_status", "current_status_at", "was_stale", "is_stale"
    )


def fact_schema_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: datetime = PREVIOUS_CLOSE,
) -> DataFrame:
    """Return a narrow status fact table after a refresh that drops one column and adds two.

    The schema evolves without a rebuild: rows that the refresh skips have null in the new columns.
    """
    warehouse = Warehouse.at(spark, output_dir)
    table = warehouse.table("marts", "fct_application_status")
    common_cols = ("channel", "current_status", "current_status_at")

    def run_refresh(
        cutoff: datetime | None, columns: tuple[str, ...], full_refresh: bool
    ) -> None:
        applications = clean_applications(
            arrived_before(APPLICATIONS.read(spark, data_dir), cutoff)
        )
        event_feed = Feed(STATUS_EVENTS.read(spark, data_dir), cutoff)

        def build_fact_rows(active: ActiveApplications) -> DataFrame:
            joined_df = active.scope.keep(applications).join(
                active.states, MERGE_KEY, "left"
            )
            return joined_df.fillna({"event_count": 0}).select(*MERGE_KEY, *columns)

        refresh = Refresh(warehouse, RunSettings(cutoff or PERIOD_CLOSE), full_refresh)
        refresh.update(
            table, refresh.states(event_feed), build_fact_rows, sync_columns=True
        ).publish()

    run_refresh(built_at, ("applicant_id", *common_cols), full_refresh=True)
    run_refresh(
        None, (*common_cols, "requested_amount", "event_count"), full_refresh=False
    )
    return table.read()


def application_corrections_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all corrections into a stored copy of the application records and return the result."""
    table = Warehouse.at(spark, output_dir).table("raw", "corrected_applications")
    copy_applications(APPLICATIONS.read(spark, data_dir), table)
    return (
        apply_corrections(CORRECTIONS.read(spark, data_dir), table)
        .read()
        .drop("corrected_at")
    )


def change_driven_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: datetime = PREVIOUS_CLOSE,
    run_at: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Return the corrected fact table after an arrival-based refresh, which misses no changes."""
    raw = RawTables.read(spark, data_dir)
    corrections = CORRECTIONS.read(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    for run_id, cutoff in enumerate((built_at, None), start=1):
        fact = refresh_by_arrival(
            Models(raw.as_loaded_by(cutoff), RunSettings(cutoff or run_at)),
            corrections,
            warehouse,
            afresh=run_id == 1,
            stamp=_run_id_column(run_id),
        )
    return fact.read().select(
        *MERGE_KEY,
        "product_type",
        "product_name",
        "channel",
        "requested_amount",
        "current_status",
        "current_status_at",
        "furthest_stage_reached",
        "is_terminal",
        "written_by_run",
    )


def gated_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = WEEKLY_RUNS,
    lookback_days: float = LOOKBACK_DAYS,
) -> DataFrame:
    """Refresh from the vetted feed with all checks, and return the outcome per run and model."""
    inputs = (VETTED_APPLICATIONS, VETTED_EVENTS, PRODUCTS)
    raw = RawTables(*(table.read(spark, data_dir) for table in inputs))
    warehouse = Warehouse.at(spark, output_dir)

    def run_refresh(run_at: datetime) -> DataFrame:
        models = Models(
            raw.as_loaded_by(run_at), RunSettings(run_at, lookback_days=lookback_days)
        )
        return refresh_with_gates(models, warehouse).report

    return reduce(DataFrame.union, map(run_refresh, run_times))


def adhoc_sql_over_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: datetime = PREVIOUS_CLOSE,
    statement: str = MART_LAG_SQL,
) -> DataFrame:
    """Query live staging views and marts as of `built_at`. The default query reports mart lag."""
    raw = RawTables.read(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    build(Models(raw.as_loaded_by(built_at), RunSettings(built_at)), warehouse)
    return run_sql(statement, warehouse, Models(raw, RunSettings(PERIOD_CLOSE)))


def _run_id_column(run: int) -> dict[str, Column]:
    return {"written_by_run": lit(run).cast("bigint")}


def _build_initial_funnel(
    events: DataFrame, warehouse: Warehouse, built_at: datetime
) -> Table:
    first_run = Refresh(warehouse, RunSettings(built_at), full_refresh=True)
    first_run.funnel(Feed(events, built_at))
    return warehouse.model("int_funnel_stages")


def _build_initial_fact(
    raw: RawTables, warehouse: Warehouse, built_at: datetime
) -> Table:
    first_run = Refresh(warehouse, RunSettings(built_at), full_refresh=True)
    first_run.funnel_and_fact(raw.as_loaded_by(built_at))
    return warehouse.model("fct_applications")
