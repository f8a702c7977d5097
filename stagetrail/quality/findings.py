"""Queries that list the applications, events and values violating a rule, for remediation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from stagetrail.functions.text import explode_true_names, is_in_sql, quoted
from stagetrail.functions.times import minutes_between
from stagetrail.lifecycle import (
    ALLOWED_TRANSITIONS,
    CHANNELS,
    LOAN_FUNNEL,
    OUTCOMES,
    START,
    Funnel,
)
from stagetrail.operators.histories import build_event_histories, previous_non_null
from stagetrail.operators.joins import Lookup
from stagetrail.settings import GAP_TOLERANCE_MINUTES

UNEXPLAINED_DECLINE = "is_declined and final_decline_reason_code is null"

_IS_DECIDED = is_in_sql("final_decision_outcome", OUTCOMES)
OUTCOME_CONFLICTS = {
    "funded_declined": "is_funded and is_declined",
    "declined_withdrawn": "is_withdrawn and is_declined",
    "funded_unapproved": f"is_funded and ({_IS_DECIDED}) is not true",
}

AMOUNT_RULES = {
    "negative_amount": "requested_amount < 0",
    "below_minimum": "requested_amount < min_amount",
    "above_maximum": "requested_amount > max_amount",
    "inactive_product": "not is_active",
}


def find_created_at_gaps(
    fact: DataFrame, tolerance_minutes: int = GAP_TOLERANCE_MINUTES
) -> DataFrame:
    """Return applications whose creation and first submission times differ beyond the tolerance.

    The two timestamps record the same moment in different systems.
    """
    return fact.select(
        "application_id",
        "created_at",
        col("submitted_at").alias("first_submitted_at"),
        minutes_between("created_at", "submitted_at").alias("gap_minutes"),
    ).where(F.abs("gap_minutes") > tolerance_minutes)


def find_unexplained_declines(fact: DataFrame) -> DataFrame:
    """Return declined applications missing the reason code required for compliance reporting."""
    return fact.where(UNEXPLAINED_DECLINE).select(
        "application_id",
        "applicant_id",
        "channel",
        "final_decision_at",
        "decision_count",
    )


def find_out_of_order_steps(fact: DataFrame, funnel: Funnel = LOAN_FUNNEL) -> DataFrame:
    """Return steps that end in an earlier hour than they start, which indicates clock skew."""
    step_structs = ", ".join(
        f"struct({quoted(step.name)} as step, {step.start} as started_at,"
        f" {step.end} as ended_at, {step.hours} as hours)"
        for step in funnel.partial_steps
    )
    return fact.selectExpr("application_id", f"inline(array({step_structs}))").where(
        "hours < 0"
    )


def find_outcome_conflicts(fact: DataFrame) -> DataFrame:
    """Return one row per application and violated rule in `OUTCOME_CONFLICTS`."""
    rule = explode_true_names(OUTCOME_CONFLICTS).alias("rule_name")
    return fact.select("application_id", rule, "final_decision_outcome")


def find_amount_violations(applications: DataFrame, products: Lookup) -> DataFrame:
    """Return one row per cleaned application and violated rule in `AMOUNT_RULES`."""
    finding = explode_true_names(AMOUNT_RULES).alias("finding")
    return products.attach(applications, spread_by="application_id").select(
        "application_id", finding, "product_type", "requested_amount"
    )


def find_orphan_keys(
    relation: str, child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return `key` values with no parent row, with child row counts and first and last load times."""
    return (
        child_df.where(col(key).isNotNull())
        .groupBy(col(key).alias("missing_key"))
        .agg(
            count("*").alias("child_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .join(
            parent_df.select(col(key).alias("missing_key")), "missing_key", "left_anti"
        )
        .select(lit(relation).alias("relation"), "*")
    )


def find_unaccepted_values(
    applications: DataFrame, events: DataFrame, funnel: Funnel = LOAN_FUNNEL
) -> DataFrame:
    """Return invalid channels, statuses and outcomes. Expects cleaned inputs with `loaded_at`."""
    return _count_unaccepted_values(applications, {"channel": CHANNELS}).unionByName(
        _count_unaccepted_values(
            events, {"status": funnel.statuses, "decision_outcome": OUTCOMES}
        )
    )


def illegal_transitions(events: DataFrame) -> DataFrame:
    """Return cleaned events whose status transition is not allowed by the state machine."""
    known_events = events.where(is_in_sql("status", LOAN_FUNNEL.statuses))
    known_events = known_events.withColumn(
        "declined", expr("decision_outcome <=> 'DECLINED'")
    )
    is_allowed = " or ".join(
        f"from_status = {quoted(status)} and {is_in_sql('to_status', successors)}"
        for status, successors in ALLOWED_TRANSITIONS.items()
    )
    follows_decline = "from_status = 'DECISIONED' and before.declined"
    return (
        build_event_histories(known_events, "status", "declined")
        .with_measures(before=previous_non_null("struct(status, declined)"))
        .rows()
        .withColumn("from_status", coalesce("before.status", lit(START)))
        .withColumnRenamed("status", "to_status")
        .where(
            f"from_status <> to_status and (not ({is_allowed}) or {follows_decline})"
        )
        .select("event_id", "application_id", "from_status", "to_status", "status_at")
    )


def _count_unaccepted_values(
    df: DataFrame, accepted_values: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    invalid_value_exprs = (
        f"if({is_in_sql(column, values)}, null, {column}) as {column}"
        for column, values in accepted_values.items()
    )
    return (
        df.selectExpr("loaded_at", *invalid_value_exprs)
        .unpivot("loaded_at", list(accepted_values), "column_name", "bad_value")
        .where("bad_value is not null")
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("n_records"), F.min("loaded_at").alias("first_loaded_at"))
    )
