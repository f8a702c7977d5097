"""Parse and validate status events from the message bus, one JSON object per message."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from stagetrail.functions.json_fields import (
    json_has_value,
    json_string,
    with_json_object,
)
from stagetrail.functions.times import parse_iso_time

PAYLOAD_FIELDS = (
    "event_id",
    "application_id",
    "status",
    "status_at",
    "decision_outcome",
    "decline_reason_code",
    "event_source",
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload into raw event fields and a `problem` code (null if valid).

    The payload is retained only for invalid messages.
    """
    type_errors = (
        isnull(name) & json_has_value("body", name) for name in PAYLOAD_FIELDS
    )
    problem = (
        when(isnull("body"), "not_a_json_object")
        .when(reduce(or_, type_errors), "field_is_not_text")
        .when(expr("coalesce(event_id, '') = ''"), "no_event_id")
        .when(expr("status_at is not null and parsed_time is null"), "invalid_time")
    )
    return (
        with_json_object(messages, "payload", "body")
        .withColumns({name: json_string("body", name) for name in PAYLOAD_FIELDS})
        .withColumn("parsed_time", parse_iso_time("status_at", fraction=True))
        .withColumns({"problem": problem, "status_at": col("parsed_time")})
        .withColumn("payload", expr("if(problem is null, null, payload)"))
        .drop("body", "parsed_time")
    )


def get_accepted_events(parsed_df: DataFrame) -> DataFrame:
    """Return valid messages as raw event log rows, each with its source `message_id`."""
    accepted_df = parsed_df.where("problem is null")
    return accepted_df.selectExpr(
        "message_id", *PAYLOAD_FIELDS, "published_at as loaded_at"
    )


def dead_letters(parsed_df: DataFrame) -> DataFrame:
    """Return rejected messages with their original payloads so they can be fixed and replayed."""
    rejected_df = parsed_df.where("problem is not null")
    return rejected_df.select("message_id", "published_at", "payload", "problem")
