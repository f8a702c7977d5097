"""Entry points for the streaming jobs. Each takes a session and a directory of input tables.

Each job streams all available input files and returns its output. Rerunning it with the same
`output_dir` resumes from the checkpoint and processes only new files. Without an `output_dir`, it
starts over in a new scratch directory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stagetrail.lifecycle import LOAN_FUNNEL
from stagetrail.plans.models import Models
from stagetrail.settings import PERIOD_CLOSE, RunSettings
from stagetrail.sources.raw import APPLICATIONS, MESSAGES, STATUS_EVENTS, RawTables
from stagetrail.sources.warehouse import Warehouse
from stagetrail.streaming import intake, monitors, upserts
from stagetrail.streaming.continuation import ContinuedLog


def stream_append_raw_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the events parsed from bus messages, storing invalid messages as dead letters."""
    messages = MESSAGES.watch(spark, data_dir)
    return intake.append_messages(messages, Warehouse.at(spark, output_dir)).drain()


def stream_ingest_and_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the event log from the bus, skipping redeliveries, and return the funnel table."""
    event_log = ContinuedLog(Warehouse.at(spark, output_dir))
    event_log.begin_with(STATUS_EVENTS.read(spark, data_dir))
    states = event_log.follow(MESSAGES.watch(spark, data_dir)).drain()
    return states.select(*LOAN_FUNNEL.key, *LOAN_FUNNEL.columns)


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return cleaned, deduplicated status events."""
    events = STATUS_EVENTS.watch(spark, data_dir)
    return intake.deduplicate(events, Warehouse.at(spark, output_dir)).drain()


def stream_late_event_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the rows diverted for repair: late, future-dated or missing an event time."""
    events = STATUS_EVENTS.watch(spark, data_dir)
    diverted = intake.route_by_lateness(events, Warehouse.at(spark, output_dir)).drain()
    return diverted.select(
        "event_id", "application_id", "status_at", "loaded_at", "route"
    )


def stream_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Upsert and return the fact rows of all applications with at least one event."""
    models = Models(RawTables.read(spark, data_dir), RunSettings(run_at))
    events = STATUS_EVENTS.watch(spark, data_dir)
    return upserts.stream_fact_upserts(
        events, Warehouse.at(spark, output_dir), lambda: models
    ).drain()


def stream_in_flight_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Return the live queue of open applications, with stale ones flagged."""
    events = STATUS_EVENTS.watch(spark, data_dir)
    queue = upserts.follow_queue(events, Warehouse.at(spark, output_dir)).drain()
    return upserts.flag_stale(queue, run_at)


def stream_submission_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each application has both a record and a submission, and if they match."""
    streams = APPLICATIONS.watch(spark, data_dir), STATUS_EVENTS.watch(spark, data_dir)
    return upserts.reconcile_submissions(
        *streams, Warehouse.at(spark, output_dir)
    ).drain()


def stream_live_funnel_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the applications that have reached each status, per channel."""
    events = STATUS_EVENTS.watch(spark, data_dir)
    applications = APPLICATIONS.read(spark, data_dir)
    return monitors.count_applications_by_status(
        events, applications, Warehouse.at(spark, output_dir)
    ).drain()


def stream_daily_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count events per day and status, updating past days for events up to three days late."""
    events = STATUS_EVENTS.watch(spark, data_dir)
    return monitors.count_daily(events, Warehouse.at(spark, output_dir)).drain()


def stream_retry_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect retry storms: the same status sent for one application in quick succession."""
    events = STATUS_EVENTS.watch(spark, data_dir)
    return monitors.find_retry_storms(
        monitors.track_bursts(events, Warehouse.at(spark, output_dir)).drain()
    )
