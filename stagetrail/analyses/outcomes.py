"""Analyses of declines, funnel drop-off, appeals and reapplications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, desc, expr, least, when

from stagetrail.analyses.conversion import TOTAL_AMOUNT_SQL
from stagetrail.functions.ratios import grand_total, percent
from stagetrail.functions.times import hours_between
from stagetrail.operators.histories import SlicedWindow, next_non_null
from stagetrail.session import materialize


def decline_reasons(fact: DataFrame) -> DataFrame:
    """Return the count and percentage of final declines by reason, most frequent first."""
    reason_counts = (
        fact.where("is_declined")
        .groupBy("final_decline_reason_code")
        .agg(count("*").alias("declined_applications"))
    )
    return (
        reason_counts.withColumn(
            "declines", grand_total(reason_counts, "declined_applications")
        )
        .withColumn("pct_of_declines", percent("declined_applications", "declines"))
        .drop("declines")
        .orderBy(desc("declined_applications"), "final_decline_reason_code")
    )


def exits(fact: DataFrame) -> DataFrame:
    """Aggregate unfunded withdrawn or expired applications by channel and furthest stage."""
    return (
        fact.where("(is_withdrawn or is_expired) and not is_funded")
        .withColumn("exit_at", least("withdrawn_at", "expired_at"))
        .withColumn(
            "exit_type", expr("if(exit_at = withdrawn_at, 'WITHDRAWN', 'EXPIRED')")
        )
        .groupBy("channel", "exit_type", "furthest_stage_reached")
        .agg(
            count("*").alias("applications"),
            expr(TOTAL_AMOUNT_SQL).alias("requested_total"),
            avg(hours_between("submitted_at", "exit_at")).alias("avg_hours_to_exit"),
        )
    )


def appeals(applications: DataFrame, events: DataFrame) -> DataFrame:
    """Count initial declines that were redecided, overturned and funded, by decline reason.

    Replayed events keep their original ID, so new decisions are detected without deduplicating.
    """
    decision_filter = "filter (where status = 'DECISIONED')"
    decision_struct = (
        "struct(status_at, event_id, decision_outcome, decline_reason_code)"
    )
    is_overturned = expr("final.decision_outcome = 'APPROVED'")
    hours = hours_between("initial.status_at", "final.status_at")
    return (
        events.where("status in ('DECISIONED', 'FUNDED') and status_at is not null")
        .groupBy("application_id")
        .agg(
            expr(f"min({decision_struct}) {decision_filter} as initial"),
            expr(f"max({decision_struct}) {decision_filter} as final"),
            expr("any(status = 'FUNDED') as is_funded"),
        )
        .where("initial.decision_outcome = 'DECLINED'")
        .join(applications, "application_id", "left_semi")
        .groupBy(col("initial.decline_reason_code").alias("first_reason"))
        .agg(
            count("*").alias("declined"),
            expr("count_if(final.event_id <> initial.event_id) as redecided"),
            count_if(is_overturned).alias("overturned"),
            count_if(is_overturned & col("is_funded")).alias("overturned_funded"),
            avg(when(is_overturned, hours)).alias("avg_hours_to_overturn"),
        )
    )


def reapplications(fact: DataFrame) -> DataFrame:
    """Match each declined application to the next one its applicant created after the decline.

    A self-join on applicant would pair all their declines with all their applications, so this
    uses a window over each applicant's creation and decline events instead. It looks two creation
    events ahead, because clock skew can place an application's creation after its own decline.
    """
    events_sql = """inline(array(
        struct(created_at as happened_at, false as is_decline),
        struct(final_decision_at as happened_at, true as is_decline)
    ))"""
    timeline = fact.selectExpr(
        "applicant_id", "application_id", "is_funded", events_sql
    ).where(
        "if(is_decline, is_declined, applicant_id is not null and happened_at is not null)"
    )
    creation_struct = "struct(application_id, happened_at, is_funded)"
    next_application_sql = """case
        when happened_at is null then null
        when ahead.application_id = application_id then further_ahead
        else ahead
    end"""
    order_by = ("happened_at", "is_decline", "application_id")
    return (
        SlicedWindow.of(
            materialize(timeline, "applicant-timelines"), "applicant_id", order_by
        )
        .with_measures(ahead=next_non_null(f"if(is_decline, null, {creation_struct})"))
        .with_measures(further_ahead=next_non_null("if(is_decline, null, ahead)"))
        .rows()
        .where("is_decline")
        .withColumn("successor", expr(next_application_sql))
        .selectExpr(
            "application_id",
            "applicant_id",
            "happened_at as declined_at",
            "successor.application_id as next_application_id",
            "bigint(datediff(date(successor.happened_at), date(happened_at))) as days_to_next",
            "successor.is_funded as next_funded",
        )
    )
