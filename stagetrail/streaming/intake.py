"""Event ingestion: append bus messages to logs, deduplicate events and route them by lateness."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from stagetrail.functions.times import days
from stagetrail.operators.staging import clean_events
from stagetrail.session import materialize, run_concurrently
from stagetrail.settings import LOOKBACK_DAYS
from stagetrail.sources.messages import (
    get_accepted_events,
    dead_letters,
    parse_messages,
)
from stagetrail.sources.warehouse import Warehouse
from stagetrail.streaming.ledger import SeenKeyStore
from stagetrail.streaming.runner import StreamJob


def append_messages(messages: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Append valid messages to the raw log unchanged, and invalid ones to the dead-letter log."""
    event_log = warehouse.log("bus_events")
    dead_letter_log = warehouse.log("bus_dead_letters")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(batch, "messages")
        event_log.append(get_accepted_events(parsed), batch_id)
        dead_letter_log.append(dead_letters(parsed), batch_id)

    return StreamJob(
        parse_messages(messages),
        process_batch,
        warehouse.checkpoint("bus_events"),
        event_log,
    )


def deduplicate(raw_events: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Clean events and append each exactly once, no matter how late its duplicates arrive."""
    output = warehouse.log("distinct_events")
    seen_keys = SeenKeyStore(warehouse.table("state", "distinct_event_ids"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        output.append(seen_keys.first_sightings(batch, batch_id), batch_id)

    events = clean_events(raw_events, keep=["loaded_at"])
    return StreamJob(
        events, process_batch, warehouse.checkpoint("distinct_events"), output
    )


def diversion_reason(tolerance_days: float = LOOKBACK_DAYS) -> Column:
    """Return the reason a lookback refresh could mishandle an event, or null if it is on time."""
    status_at = col("status_at")
    loaded_at = col("loaded_at")
    tolerance = days(tolerance_days)
    return (
        when(status_at.isNull(), "UNTIMED")
        .when(status_at < loaded_at - tolerance, "LATE")
        .when(status_at > loaded_at + tolerance, "FUTURE")
    )


def route_by_lateness(
    raw_events: DataFrame, warehouse: Warehouse, tolerance_days: float = LOOKBACK_DAYS
) -> StreamJob:
    """Append on-time rows to the main log and the rest, with their `route`, to a side log."""
    timely_log = warehouse.log("timely_events")
    diverted_log = warehouse.log("diverted_events")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch.sparkSession,
            partial(
                timely_log.append, batch.where("route is null").drop("route"), batch_id
            ),
            partial(diverted_log.append, batch.where("route is not null"), batch_id),
        )

    routed = raw_events.withColumn("route", diversion_reason(tolerance_days))
    return StreamJob(
        routed, process_batch, warehouse.checkpoint("diverted_events"), diverted_log
    )
