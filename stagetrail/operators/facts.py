"""The two fact tables: one wide row per application, and one sequenced row per event."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull

from stagetrail.functions.times import hours_between, timestamp_literal
from stagetrail.lifecycle import FUNDED, LOAN_FUNNEL, Funnel
from stagetrail.operators.funnel import furthest_stage
from stagetrail.operators.histories import SlicedWindow
from stagetrail.operators.joins import Lookup
from stagetrail.settings import STALE_DAYS, RunSettings

RECORD_COLUMNS = (
    "application_id",
    "applicant_id",
    "product_type",
    "channel",
    "requested_amount",
    "created_at",
)
PRODUCT_LABELS = ("product_name", "product_category")
EVENT_DETAILS = (
    "status",
    "status_at",
    "decision_outcome",
    "decline_reason_code",
    "event_source",
)


def is_terminal(funnel: Funnel = LOAN_FUNNEL) -> Column:
    """Check if an application is funded, has exited or is currently declined. Never null."""
    has_ended = " or ".join(
        f"{stage.first_at} is not null" for stage in (FUNDED, *funnel.exits)
    )
    return expr(f"{has_ended} or final_decision_outcome <=> 'DECLINED'")


def is_stale(run_at: datetime, stale_days: float = STALE_DAYS) -> Column:
    """Check if an open application is inactive beyond `stale_days`; null with no event time."""
    return ~col("is_terminal") & is_inactive(run_at, stale_days)


def is_inactive(run_at: datetime, stale_days: float = STALE_DAYS) -> Column:
    return col("current_status_at") < timestamp_literal(
        run_at - timedelta(days=stale_days)
    )


def application_progress(
    applications: DataFrame, stages: DataFrame, settings: RunSettings
) -> DataFrame:
    """Enrich cleaned applications with stage timestamps, outcome flags, durations and staleness.

    `is_declined` stays null until a decision has an outcome, so that undecided applications are
    not mistaken for approved ones.
    """
    funnel = settings.funnel
    derived_cols = {
        "is_funded": expr("funded_at is not null"),
        "is_declined": expr("final_decision_outcome = 'DECLINED'"),
        **{
            f"is_{stage.label}": expr(f"{stage.first_at} is not null")
            for stage in funnel.exits
        },
        "was_redecisioned": expr("(decision_count > 1) is true"),
        "furthest_stage_reached": furthest_stage(funnel),
        "is_terminal": is_terminal(funnel),
        **{step.hours: hours_between(step.start, step.end) for step in funnel.steps},
    }
    return (
        applications.selectExpr(*RECORD_COLUMNS)
        .join(
            stages.selectExpr("application_id", *funnel.columns),
            "application_id",
            "left",
        )
        .withColumns(derived_cols)
        .withColumn("is_stale", is_stale(settings.run_at, settings.stale_days))
    )


def application_fact(
    applications: DataFrame, stages: DataFrame, products: Lookup, settings: RunSettings
) -> DataFrame:
    """Return `application_progress` joined with each application's product labels."""
    progress = application_progress(applications, stages, settings)
    columns = progress.columns
    insert_pos = columns.index("product_type") + 1
    enriched = products.attach(progress, spread_by="application_id")
    return enriched.selectExpr(
        *columns[:insert_pos], *PRODUCT_LABELS, *columns[insert_pos:]
    )


def with_event_sequence(
    events: DataFrame, funnel: Funnel = LOAN_FUNNEL
) -> SlicedWindow:
    """Add `event_sequence_number` per application: oldest first, null timestamps last."""
    histories = SlicedWindow.of(
        events.withColumn("_untimed", isnull("status_at")),
        key="application_id",
        order=("_untimed", "status_at", *funnel.tie_breakers),
    )
    return histories.numbered("event_sequence_number")


def event_fact(
    events: DataFrame, applications: DataFrame, funnel: Funnel = LOAN_FUNNEL
) -> DataFrame:
    """Enrich cleaned events with a sequence number and their application's product and channel."""
    application_lookup = applications.select(
        "application_id", "product_type", "channel"
    )
    return (
        with_event_sequence(events, funnel)
        .with_lookup(application_lookup)
        .rows()
        .select(
            "event_id",
            "application_id",
            "product_type",
            "channel",
            *EVENT_DETAILS,
            "event_sequence_number",
        )
    )
