"""Reports for the operations and support teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from stagetrail.operators.facts import EVENT_DETAILS


def in_flight(fact: DataFrame) -> DataFrame:
    """Return open applications, longest inactive first."""
    return (
        fact.where("not is_terminal")
        .select(
            "application_id",
            "applicant_id",
            "channel",
            "current_status",
            "current_status_at",
            "requested_amount",
            "is_stale",
        )
        .orderBy(asc_nulls_last("current_status_at"), "application_id")
    )


def timeline(event_fact: DataFrame, application_id: str) -> DataFrame:
    """Return all events for one application in sequence order."""
    return (
        event_fact.where(col("application_id") == application_id)
        .select("event_sequence_number", *EVENT_DETAILS)
        .orderBy("event_sequence_number")
    )
