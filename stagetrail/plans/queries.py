"""Entry points for building tables from a directory of input tables.

Every function takes a SparkSession and `data_dir`. Functions that write output overwrite any previous
results under `output_dir`, or use a new temporary directory if it is not set.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stagetrail.lifecycle import LOAN_FUNNEL, LOAN_FUNNEL_WITH_OFFER, SUBMITTED, Funnel
from stagetrail.operators import funnel as funnel_operators
from stagetrail.operators.facts import application_progress, event_fact
from stagetrail.operators.staging import (
    clean_applications,
    clean_events,
    clean_products,
)
from stagetrail.plans.build import build
from stagetrail.plans.csv_load import (
    build_from_exports,
    summarize_file_loads,
    load_exports,
)
from stagetrail.plans.gates import build_with_gates
from stagetrail.plans.models import Models
from stagetrail.quality.quarantine import split_log
from stagetrail.settings import PERIOD_CLOSE, STALE_DAYS, RunSettings
from stagetrail.sources.raw import (
    APPLICATIONS,
    EXPORT_LINES,
    PRODUCTS,
    STATUS_EVENTS,
    RawTables,
)
from stagetrail.sources.warehouse import Warehouse


def stage_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all application records with normalised product and channel values."""
    return clean_applications(APPLICATIONS.read(spark, data_dir))


def stage_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all status events, normalised but not deduplicated."""
    return clean_events(STATUS_EVENTS.read(spark, data_dir))


def staged_with_arrival(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned applications and events, retaining `loaded_at` on both."""
    return (
        clean_applications(APPLICATIONS.read(spark, data_dir), keep=["loaded_at"]),
        clean_events(STATUS_EVENTS.read(spark, data_dir), keep=["loaded_at"]),
    )


def status_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first and last timestamps, count and latest details per application and status."""
    return funnel_operators.status_occurrences(stage_status_events(spark, data_dir))


def application_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's latest status, status timestamp and event count."""
    return funnel_operators.current_status(stage_status_events(spark, data_dir))


def build_application_progress(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = PERIOD_CLOSE,
    stale_days: float = STALE_DAYS,
    funnel: Funnel = LOAN_FUNNEL,
) -> DataFrame:
    """Build the application fact directly from the inputs, without product labels.

    The result is not materialized, so downstream queries benefit from column pruning.
    """
    stages = funnel_operators.funnel_stages(
        stage_status_events(spark, data_dir), funnel
    )
    settings = RunSettings(run_at, stale_days, funnel=funnel)
    return application_progress(stage_applications(spark, data_dir), stages, settings)


def decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned applications that have a decision, joined to their final decision."""
    events = stage_status_events(spark, data_dir).where("status = 'DECISIONED'")
    final_decisions = funnel_operators.funnel_stages(events).selectExpr(
        *(
            "application_id",
            "final_decision_at",
            "decision_count",
            "final_decline_reason_code",
        ),
        "final_decision_outcome = 'DECLINED' as is_declined",
    )
    return stage_applications(spark, data_dir).join(final_decisions, "application_id")


def get_submitted_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned applications that were submitted, with their `submitted_at`."""
    submission_times = funnel_operators.get_stage_entry_times(
        stage_status_events(spark, data_dir), SUBMITTED
    )
    return stage_applications(spark, data_dir).join(submission_times, "application_id")


def add_funnel_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the fact gains from an offer stage between underwriting and decision."""
    return build_application_progress(
        spark, data_dir, funnel=LOAN_FUNNEL_WITH_OFFER
    ).select(
        "application_id",
        "offer_presented_at",
        "furthest_stage_reached",
        "hours_underwriting_to_offer",
        "hours_offer_to_decision",
    )


def funnel_stages_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the funnel table: stage times, final decision and current status per application."""
    stages = funnel_operators.funnel_stages(stage_status_events(spark, data_dir))
    return (
        Warehouse.at(spark, output_dir)
        .model("int_funnel_stages")
        .replace(stages)
        .read()
    )


def event_fact_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the event fact table: every event with its product, channel and sequence position."""
    fact = event_fact(
        stage_status_events(spark, data_dir), stage_applications(spark, data_dir)
    )
    return Warehouse.at(spark, output_dir).model("fct_events").replace(fact).read()


def product_dimension_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product dimension from the cleaned products."""
    products = clean_products(PRODUCTS.read(spark, data_dir))
    return (
        Warehouse.at(spark, output_dir).model("dim_products").replace(products).read()
    )


def full_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_CLOSE,
    stale_days: float = STALE_DAYS,
    funnel: Funnel = LOAN_FUNNEL,
) -> DataFrame:
    """Write the funnel table and all three marts, and return the stored application fact."""
    models = Models(
        RawTables.read(spark, data_dir), RunSettings(run_at, stale_days, funnel=funnel)
    )
    return build(models, Warehouse.at(spark, output_dir)).fct_applications


def build_from_valid_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Quarantine invalid events, deduplicate replays, and build the marts from the valid events."""
    raw = RawTables.read(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    valid_inputs = replace(
        raw, events=split_log(raw.events, raw.applications, warehouse).valid
    )
    return build(Models(valid_inputs, RunSettings(run_at)), warehouse).fct_applications


def build_with_check_gates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Build only models whose inputs pass the quality gates, and report each model's status."""
    models = Models(RawTables.read(spark, data_dir), RunSettings(run_at))
    return build_with_gates(models, Warehouse.at(spark, output_dir)).report


def load_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV exports into three typed tables, and return a per-file load summary."""
    lines = EXPORT_LINES.read(spark, data_dir)
    return summarize_file_loads(
        lines, load_exports(lines, Warehouse.at(spark, output_dir))
    )


def load_application_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the application exports, and return their typed rows."""
    lines = EXPORT_LINES.read(spark, data_dir).where("target_table = 'applications'")
    loaded = load_exports(
        lines, Warehouse.at(spark, output_dir), targets=["applications"]
    )
    return loaded.tables["applications"].drop("file_name")


def build_from_csv_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Load the CSV exports, build the marts, and return the stored application fact."""
    warehouse = Warehouse.at(spark, output_dir)
    loaded = load_exports(EXPORT_LINES.read(spark, data_dir), warehouse)
    return build_from_exports(loaded, warehouse, RunSettings(run_at)).fct_applications
