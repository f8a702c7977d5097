"""Predefined checks and audits. Each takes a Spark session and a directory of input tables.

Violations are returned, never raised. `stagetrail.quality.suite` defines which ones fail a run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stagetrail.operators.staging import clean_products, build_product_lookup
from stagetrail.plans.models import Models
from stagetrail.plans.queries import (
    decisions,
    build_application_progress,
    stage_applications,
    stage_status_events,
    staged_with_arrival,
    get_submitted_applications,
)
from stagetrail.quality import delivery, findings, volume
from stagetrail.quality.checks import run_checks
from stagetrail.quality.quarantine import split_log
from stagetrail.quality.suite import build_suite, run_suite, read_violations
from stagetrail.session import transient_scratch
from stagetrail.settings import (
    FIRST_DAY,
    GAP_TOLERANCE_MINUTES,
    LAST_DAY,
    LOOKBACK_DAYS,
    PERIOD_CLOSE,
    PREVIOUS_CLOSE,
    RunSettings,
)
from stagetrail.sources import raw
from stagetrail.sources.warehouse import Warehouse


class VolumeCheckConfig(NamedTuple):
    """Settings for the daily volume check on one table."""

    table: raw.InputTable
    column: str
    baseline_days: int
    threshold: float


VOLUME_CHECK_CONFIGS = (
    VolumeCheckConfig(raw.ORDERS, "o_orderdate", baseline_days=14, threshold=3),
    VolumeCheckConfig(raw.WEB_EVENTS, "ts", baseline_days=7, threshold=2),
    VolumeCheckConfig(raw.ORDER_LINES, "l_shipdate", baseline_days=28, threshold=3),
)


@transient_scratch()
def check_suite_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_offenders: bool = False,
) -> DataFrame:
    """Run all checks and write the report. `run_result` is ERROR only if an error-level check fails.

    Models already stored under `output_dir` are checked as is, and the rest are built from the
    inputs. The per-layer checks behave the same way.
    """
    models = _models(spark, data_dir, output_dir).ready_for_checks()
    warehouse = Warehouse.at(spark, output_dir)
    return run_suite(build_suite(), models, warehouse, store_offenders).report


def check_offenders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all checks, then store and return the violations of every failing check."""
    warehouse = Warehouse.at(spark, output_dir)
    check_suite_run(spark, data_dir, warehouse.root, store_offenders=True)
    return read_violations(build_suite(), warehouse)


def staging_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check keys, nulls, accepted values, ranges and foreign keys in the three staging tables."""
    return run_checks(
        build_suite(layer="staging"), _models(spark, data_dir, output_dir)
    )


def intermediate_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the status occurrence and funnel stage tables."""
    return run_checks(
        build_suite(layer="intermediate"), _models(spark, data_dir, output_dir)
    )


def mart_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check fact and dimension tables for invalid keys, outcome conflicts and timing anomalies."""
    return run_checks(build_suite(layer="marts"), _models(spark, data_dir, output_dir))


def created_at_gap_check(
    spark: SparkSession, data_dir: str, tolerance_minutes: int = GAP_TOLERANCE_MINUTES
) -> DataFrame:
    """Return applications whose creation and first submission are too far apart (severity: warn)."""
    return findings.find_created_at_gaps(
        get_submitted_applications(spark, data_dir), tolerance_minutes
    )


def declines_without_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return declined applications with no reason code (severity: error)."""
    return findings.find_unexplained_declines(decisions(spark, data_dir))


def stage_sequence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application steps with a negative duration (severity: warn)."""
    return findings.find_out_of_order_steps(build_application_progress(spark, data_dir))


def outcome_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications with conflicting outcomes, such as funding without approval."""
    return findings.find_outcome_conflicts(build_application_progress(spark, data_dir))


def amount_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications with an amount outside the product's limits or an inactive product."""
    products = build_product_lookup(raw.PRODUCTS.read(spark, data_dir))
    return findings.find_amount_violations(
        stage_applications(spark, data_dir), products
    )


def illegal_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transitions that the state machine does not allow."""
    return findings.illegal_transitions(stage_status_events(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan foreign keys: application IDs in events and product types in applications."""
    applications, events = staged_with_arrival(spark, data_dir)
    products = clean_products(raw.PRODUCTS.read(spark, data_dir))
    return findings.find_orphan_keys(
        "event_to_application", events, applications, "application_id"
    ).union(
        findings.find_orphan_keys(
            "application_to_product", applications, products, "product_type"
        )
    )


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid channels, statuses and outcomes with their counts and first load times."""
    return findings.find_unaccepted_values(*staged_with_arrival(spark, data_dir))


def quarantine_invalid_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid events separately; return the invalid ones with their failed rules."""
    events = raw.STATUS_EVENTS.read(spark, data_dir)
    result = split_log(
        events, raw.APPLICATIONS.read(spark, data_dir), Warehouse.at(spark, output_dir)
    )
    return result.quarantined.select("event_id", "application_id", "failed_rules")


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event IDs that appear more than once in the event log."""
    return delivery.find_replayed_events(raw.STATUS_EVENTS.read(spark, data_dir))


def replay_inflated_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications whose decision count is inflated by replayed events."""
    return delivery.find_inflated_decision_counts(stage_status_events(spark, data_dir))


def retry_noise_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact replays and repeats with a new event ID, per source and status."""
    return delivery.summarize_retries(stage_status_events(spark, data_dir))


def arrival_lag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival lag per source, to help size the lookback window."""
    return delivery.compute_arrival_lag(raw.STATUS_EVENTS.read(spark, data_dir))


def high_water_mark_audit(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PREVIOUS_CLOSE.date(),
    last_day: date = LAST_DAY,
    lookback_days: float = LOOKBACK_DAYS,
) -> DataFrame:
    """Count the events each daily refresh would miss, and flag windows that start in the future."""
    events = raw.STATUS_EVENTS.read(spark, data_dir)
    return delivery.audit_lookback_window(events, first_day, last_day, lookback_days)


def volume_anomaly_days(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = volume.BASELINE_DAYS,
    threshold: float = volume.THRESHOLD,
) -> DataFrame:
    """Return days with unusually high or low submission volume (severity: warn)."""
    submitted = get_submitted_applications(spark, data_dir)
    return volume.detect_volume_anomalies(
        submitted, "submitted_at", baseline_days, threshold
    )


def volume_anomaly_any_table(
    spark: SparkSession,
    data_dir: str,
    watches: Sequence[VolumeCheckConfig] = VOLUME_CHECK_CONFIGS,
) -> DataFrame:
    """Run the volume anomaly check on each configured table, using its own settings."""
    anomalies = (
        volume.detect_volume_anomalies(table.read(spark, data_dir), *settings).select(
            lit(table.name).alias("source_table"), "*"
        )
        for table, *settings in watches
    )
    return reduce(DataFrame.union, anomalies)


def channel_volume_outages(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return days on which a channel's submissions stopped, spiked or dropped."""
    return volume.detect_channel_outages(
        get_submitted_applications(spark, data_dir), "submitted_at", first_day, last_day
    )


def robust_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compare each day's submission count with a baseline that excludes earlier anomalies."""
    submitted = get_submitted_applications(spark, data_dir)
    return volume.detect_robust_anomalies(
        submitted, "submitted_at", first_day, last_day
    )


def _models(spark: SparkSession, data_dir: str, output_dir: str | None) -> Models:
    models = Models(raw.RawTables.read(spark, data_dir), RunSettings(PERIOD_CLOSE))
    return (
        models.adopt_stored(Warehouse.at(spark, output_dir)) if output_dir else models
    )
