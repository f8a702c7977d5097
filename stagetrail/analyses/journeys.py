"""Funnel path and status transition analyses computed from cleaned events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from stagetrail.functions.algebra import solve_linear_system
from stagetrail.functions.ratios import safe_ratio
from stagetrail.functions.text import is_in_sql
from stagetrail.functions.times import seconds_between
from stagetrail.lifecycle import LOAN_FUNNEL, OUTCOMES
from stagetrail.operators.histories import (
    build_event_histories,
    next_non_null,
    length,
    position,
    previous_non_null,
)

# An event's state is its status, or its decision outcome for DECISIONED events.
_PLAIN_STATES = tuple(
    status for status in LOAN_FUNNEL.statuses if status != "DECISIONED"
)
STATES = (*_PLAIN_STATES, *OUTCOMES)
STATE_SQL = f"""case
    when {is_in_sql("status", _PLAIN_STATES)} then status
    when status = 'DECISIONED' and {is_in_sql("decision_outcome", OUTCOMES)} then decision_outcome
end"""


def status_intervals(events: DataFrame) -> DataFrame:
    """Collapse consecutive same-status events into intervals, each valid until the next starts."""
    return (
        build_event_histories(events.where("status is not null"), "status")
        .with_measures(
            before=previous_non_null("status"), nth=position(), all_events=length()
        )
        .where("not (status <=> before)")
        .with_measures(
            interval_number=position(), next_run=next_non_null("struct(status_at, nth)")
        )
        .rows()
        .withColumn("seconds", seconds_between("status_at", "next_run.status_at"))
        .selectExpr(
            "application_id",
            "interval_number",
            "status",
            "status_at as valid_from",
            "next_run.status_at as valid_to",
            "coalesce(next_run.nth, all_events + 1) - nth as events",
            "bigint(seconds) as seconds_in_status",
        )
    )


def transition_counts(events: DataFrame) -> DataFrame:
    """Compute counts and mean durations of status transitions, including self-transitions."""
    seconds = seconds_between("before.status_at", "status_at")
    status_cols = col("before.status").alias("from_status"), col("status").alias(
        "to_status"
    )

    def aggregate_by_application(transitions: DataFrame) -> DataFrame:
        return transitions.groupBy("application_id", *status_cols).agg(
            count("*").alias("moves"), F.sum(seconds).alias("seconds")
        )

    return (
        build_event_histories(events.where("status is not null"), "status")
        .with_measures(before=previous_non_null("struct(status, status_at)"))
        .where("before is not null")
        .summarize(aggregate_by_application)
        .groupBy("from_status", "to_status")
        .agg(
            F.sum("moves").alias("moves"),
            count("*").alias("applications"),
            F.sum("seconds").alias("seconds"),
        )
        .withColumn(
            "departures", F.sum("moves").over(Window.partitionBy("from_status"))
        )
        .withColumn("share_of_from", safe_ratio("moves", "departures"))
        .withColumn("avg_seconds", safe_ratio("seconds", "moves"))
        .drop("departures", "seconds")
    )


def path_counts(applications: DataFrame, events: DataFrame) -> DataFrame:
    """Count applications per path. A path lists distinct statuses in order of first occurrence."""
    ordered_statuses_sql = "sort_array(collect_list(struct(first_event, status)))"
    paths = (
        events.where("status <> '' and status_at is not null")
        .groupBy("application_id", "status")
        .agg(expr("min(struct(status_at, event_id)) as first_event"))
        .groupBy("application_id")
        .agg(expr(f"array_join({ordered_statuses_sql}.status, '>') as path"))
    )
    return (
        applications.join(paths, "application_id", "left")
        .groupBy(coalesce("path", lit("")).alias("path"))
        .agg(count("*").alias("applications"))
        .withColumn("records", applications.selectExpr("count(*)").scalar())
        .withColumn("share", safe_ratio("applications", "records"))
        .drop("records")
    )


def funding_probabilities(applications: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the probability of eventual funding by channel and state.

    Observed transitions form a Markov chain, with the end of each history treated as an exit.
    Counting transitions is the expensive step. It yields a few dozen counts per channel, and the
    resulting linear system is solved exactly.
    """
    transitions = (
        build_event_histories(
            events.withColumn("state", expr(STATE_SQL)).dropna(subset="state"), "state"
        )
        .with_measures(before=previous_non_null("state"))
        .where("not (state <=> before)")
        .with_lookup(
            applications.selectExpr("application_id", "channel", "true as has_record")
        )
        .rows()
        .where("has_record")
        .groupBy("channel", "before", "state")
        .count()
    )

    def count_transitions_sql(condition: str) -> str:
        return f"aggregate(moves, 0L, (so_far, move) -> so_far + if({condition}, move.count, 0))"

    # For each state: visits * P(state) - sum(transitions to target * P(target)) = 0.
    visits_sql = count_transitions_sql("move.state = origin")
    equations_sql = f"""transform(states, origin -> transform(states, target -> case
        when origin = 'FUNDED' then double(target = origin)
        when target = origin then greatest({visits_sql}, 1)
        else -{count_transitions_sql("move.before = origin and move.state = target")}
    end) || array(double(origin = 'FUNDED')))"""
    return (
        transitions.groupBy("channel")
        .agg(expr("collect_list(struct(before, state, count)) as moves"))
        .withColumn("states", lit(list(STATES)))
        .withColumn("equations", expr(equations_sql))
        .select(
            "channel",
            col("states").alias("state"),
            expr(f"transform(states, origin -> {visits_sql}) as visits"),
            solve_linear_system("equations").alias("funding_probability"),
        )
        .selectExpr("channel", "inline(arrays_zip(state, visits, funding_probability))")
        .where("visits > 0")
    )
