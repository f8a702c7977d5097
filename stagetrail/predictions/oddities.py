"""Histories that are odd in ways for which nobody has written a check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, expr, lit

from stagetrail.analyses.journeys import STATE_SQL
from stagetrail.functions.text import is_in_sql
from stagetrail.functions.times import minutes_between, seconds_between
from stagetrail.lifecycle import CHANNELS, START
from stagetrail.operators.histories import (
    build_event_histories,
    previous_non_null,
    compute_num_tasks,
)
from stagetrail.quality.checks import RowCheck
from stagetrail.quality.findings import OUTCOME_CONFLICTS, illegal_transitions
from stagetrail.quality.suite import build_suite
from stagetrail.session import override_parallelism, materialize
from stagetrail.settings import GAP_TOLERANCE_MINUTES

# The classes of waits between two events, by the seconds that they stay under.
WAIT_BUCKETS = {
    "at once": 60,
    "within an hour": 3600,
    "within 6 hours": 6 * 3600,
    "within a day": 86400,
    "within 4 days": 4 * 86400,
    "within 16 days": 16 * 86400,
    "within 64 days": 64 * 86400,
}

_CONTEXT_COLUMNS = ("channel_group", "origin")
_TRANSITION_COLUMNS = (*_CONTEXT_COLUMNS, "state", "wait")


def score_journey_anomalies(fact: DataFrame, events: DataFrame) -> DataFrame:
    """Rank the applications that have timed events by how surprising their history is.

    A step is a move to a state after some wait. It is as surprising, in bits, as it is rare among
    the moves from the same state in the same channel. Rarity counts applications, not events, so
    that a resend loop cannot make itself normal. `score` adds up by how much an application's steps
    exceed the usual surprise, and grows slowly with their repeats. Those that a fixed check on
    their record, their events or their fact row already reports come last.
    """
    group = f"if({is_in_sql('channel', CHANNELS)}, channel, 'other') as channel_group"
    records = _with_check_failure_flag(fact, events)
    records = records.selectExpr("application_id", "channel", group, "fails_a_check")
    steps = _count_transitions(events).join(records, "application_id")
    spark = events.sparkSession
    with override_parallelism(spark, compute_num_tasks(spark, events.count())):
        scores = materialize(
            _compute_surprisal_scores(materialize(steps, "steps")), "scores"
        )
    rank = ("fails_a_check", desc("score"), "application_id")
    return scores.repartitionByRange(
        compute_num_tasks(spark, scores.count()), *rank
    ).orderBy(*rank)


def _compute_surprisal_scores(steps: DataFrame) -> DataFrame:
    """Learn how rare each kind of step is, and add up each application's."""
    context = Window.partitionBy(*_CONTEXT_COLUMNS)
    # Channels, states and waits all come from fixed lists, so this has a few thousand rows at most.
    rarities = (
        steps.groupBy(*_TRANSITION_COLUMNS)
        .count()
        .withColumn("share", col("count") / F.sum("count").over(context))
        .withColumn("usual_bits", F.sum(expr("-share * log2(share)")).over(context))
        .selectExpr(
            *_TRANSITION_COLUMNS,
            "greatest(-log2(share) - usual_bits, 0D) as excess_bits",
        )
    )
    return (
        steps.join(broadcast(rarities), list(_TRANSITION_COLUMNS))
        .withColumn(
            "bits", expr("round(excess_bits * (1 + log2(times)), 6)::decimal(18, 6)")
        )
        .withColumn("step", expr("concat(origin, '>', state, ' ', wait)"))
        .groupBy("application_id", "channel", "fails_a_check")
        .agg(
            expr("sum(times) as events"),
            expr("double(sum(bits)) as score"),
            expr("max(struct(bits, step)).step as oddest_step"),
        )
    )


def _with_check_failure_flag(fact: DataFrame, events: DataFrame) -> DataFrame:
    """Findings on events are reduced to one row per application before they meet the fact."""

    def failures(*models: str) -> list[str]:
        checks = (check for model in models for check in build_suite()[model])
        return [check.fails for check in checks if isinstance(check, RowCheck)]

    is_faulty = expr(
        f"count(*) > 1 or any({' or '.join(failures('stg_events'))}) as is_faulty"
    )
    faulty = (
        events.groupBy("application_id", "event_id").agg(is_faulty).where("is_faulty")
    )
    illegal = illegal_transitions(events).select("application_id")
    reported = faulty.select("application_id").union(illegal).distinct()
    rules = [
        "is_reported",
        *failures("stg_applications", "fct_applications"),
        *OUTCOME_CONFLICTS.values(),
    ]
    has_gap = (
        F.abs(minutes_between("created_at", "submitted_at")) > GAP_TOLERANCE_MINUTES
    )
    judged = fact.join(
        reported.withColumn("is_reported", lit(True)), "application_id", "left"
    )
    return judged.withColumn(
        "fails_a_check", (expr(" or ".join(rules)) | has_gap).eqNullSafe(True)
    )


def _count_transitions(events: DataFrame) -> DataFrame:
    """How many `times` each application took each kind of step."""
    classes = " ".join(
        f"when seconds < {limit} then '{name}'" for name, limit in WAIT_BUCKETS.items()
    )
    waited = seconds_between("coalesce(before.status_at, status_at)", "status_at")

    def count_steps(moves: DataFrame) -> DataFrame:
        return (
            moves.withColumn("seconds", waited)
            .groupBy(
                "application_id",
                coalesce("before.state", lit(START)).alias("origin"),
                "state",
                expr(f"case {classes} else 'much later' end as wait"),
            )
            .agg(count("*").alias("times"))
        )

    return (
        build_event_histories(
            events.withColumn("state", expr(f"coalesce({STATE_SQL}, 'OTHER')")), "state"
        )
        .with_measures(before=previous_non_null("struct(state, status_at)"))
        .summarize(count_steps)
    )
