"""Funnel conversion metrics computed from the application fact table."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    expr,
    greatest,
    least,
    lit,
    when,
)

from stagetrail.functions.ratios import percent, safe_ratio
from stagetrail.functions.times import (
    timestamp_literal,
    month_start,
    ceil_days,
    week_start,
    floor_days,
)

CURVE_DAYS = 30

# Stages are counted independently, so a skipped stage can push a step's rate above 100 percent.
_STAGE_COUNTS = {
    "applications": "count(*)",
    "reached_underwriting": "count(underwriting_started_at)",
    "reached_decision": "count(first_decisioned_at)",
    "funded": "count(funded_at)",
}
_GROUPING_SETS = {
    "product_channel": ("product_type", "channel"),
    "product": ("product_type",),
    "channel": ("channel",),
    "total": (),
}

# sum() adds 10 digits of precision, which gives the maximum decimal precision of 38.
TOTAL_AMOUNT_SQL = "sum(cast(requested_amount as decimal(28, 3)))"


def conversion_rates(fact: DataFrame) -> DataFrame:
    """Return one row with application counts per stage and conversion rates between stages."""
    counts = fact.selectExpr(
        *(f"{count} as {name}" for name, count in _STAGE_COUNTS.items())
    )
    return counts.select(
        col("applications").alias("submitted"),
        "reached_underwriting",
        percent("reached_underwriting", "applications").alias("pct_to_underwriting"),
        "reached_decision",
        percent("reached_decision", "reached_underwriting").alias(
            "pct_underwriting_to_decision"
        ),
        "funded",
        percent("funded", "reached_decision").alias("pct_decision_to_funded"),
        percent("funded", "applications").alias("pct_overall_conversion"),
    )


def conversion_by_segment(fact: DataFrame) -> DataFrame:
    """Compute funnel metrics by product and channel, with subtotals and a grand total.

    Totals are rolled up from product-channel aggregates; a cube would expand each row into four.
    """
    measures = {
        **_STAGE_COUNTS,
        "funded_amount": f"{TOTAL_AMOUNT_SQL} filter (where is_funded)",
    }
    segment_totals = fact.groupBy("product_type", "channel").agg(
        *(expr(f"{measure} as {name}") for name, measure in measures.items())
    )
    rollups = (
        segment_totals.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(lit(level).alias("level"), "*")
        for level, keys in _GROUPING_SETS.items()
    )
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rollups)
        .fillna(0, subset=list(_STAGE_COUNTS))
        .withColumn("conversion", safe_ratio("funded", "applications"))
    )


def conversion_by_attempts(fact: DataFrame, chains: DataFrame) -> DataFrame:
    """Compute request-level conversion, grouped by number of attempts.

    A request is a root application plus its resubmissions, and is funded if any of them is. An
    application whose chain contains a cycle has no root and counts as a separate request.
    """
    return (
        fact.join(chains, "application_id")
        .groupBy(coalesce("root_application_id", "application_id"))
        .agg(F.count("*").alias("attempts"), F.count("funded_at").alias("loans"))
        .groupBy("attempts")
        .agg(
            expr("count(*) as requests"),
            expr("count_if(loans > 0) as funded_requests"),
            expr("count_if(loans > 1) as funded_repeatedly"),
        )
        .withColumn("conversion", safe_ratio("funded_requests", "requests"))
    )


def weekly_cohorts(fact: DataFrame, run_at: datetime) -> DataFrame:
    """Count applications decided within 7 days and funded within 7 and 14, by submission week.

    `is_mature` is true once 14 days have passed since the end of the cohort week.
    """

    def count_within_sql(timestamp_col: str, max_days: int) -> str:
        return f"count_if({timestamp_col} <= submitted_at + interval {max_days} days)"

    return (
        fact.where("submitted_at is not null")
        .groupBy(week_start("submitted_at").alias("cohort_week"))
        .agg(
            expr("count(*) as applications"),
            expr(f"{count_within_sql('first_decisioned_at', 7)} as decided_7d"),
            expr(f"{count_within_sql('funded_at', 7)} as funded_7d"),
            expr(f"{count_within_sql('funded_at', 14)} as funded_14d"),
        )
        .withColumn("conversion_14d", safe_ratio("funded_14d", "applications"))
        .withColumn("is_mature", date_add("cohort_week", 7 + 14) <= run_at.date())
    )


def funding_curve(
    fact: DataFrame, run_at: datetime, curve_days: int = CURVE_DAYS
) -> DataFrame:
    """Compute the cumulative funding rate by channel and days since submission.

    Each day's rate includes only applications at least that old. Applications are pre-aggregated
    by observed age and days to funding before being exploded into one row per day.
    """
    observed_days = floor_days(timestamp_literal(run_at) - col("submitted_at"))
    days_to_fund = ceil_days(col("funded_at") - col("submitted_at"))
    return (
        fact.where(observed_days >= 1)
        .groupBy(
            "channel",
            least(observed_days, lit(curve_days)).alias("observed_days"),
            when(days_to_fund <= curve_days, greatest(days_to_fund, lit(0))).alias(
                "funded_by"
            ),
        )
        .agg(F.count("*").alias("applications"))
        .withColumn("age_days", expr("explode(sequence(1L, observed_days))"))
        .groupBy("channel", "age_days")
        .agg(
            expr("sum(applications) as eligible"),
            expr("sum(if(funded_by <= age_days, applications, 0)) as funded"),
        )
        .withColumn("funded_share", safe_ratio("funded", "eligible"))
    )


def monthly_funded_volume(fact: DataFrame) -> DataFrame:
    """Aggregate funded loans and amounts by month and category, with running category totals."""
    running_window = Window.partitionBy("product_category").orderBy("funded_month")
    return (
        fact.where("is_funded")
        .groupBy(month_start("funded_at").alias("funded_month"), "product_category")
        .agg(
            expr("count(*) as funded"),
            expr("count_if(requested_amount is null) as missing_amounts"),
            expr(f"coalesce({TOTAL_AMOUNT_SQL}, 0) as funded_amount"),
        )
        .withColumn("cumulative_amount", F.sum("funded_amount").over(running_window))
    )


def same_day_funding(fact: DataFrame) -> DataFrame:
    """Compute the same-day funding rate by approval week and channel."""
    return (
        fact.where(
            "final_decision_outcome = 'APPROVED' and final_decision_at is not null"
        )
        .groupBy(week_start("final_decision_at").alias("decision_week"), "channel")
        .agg(
            expr("count(*) as approved"),
            expr("count(funded_at) as funded"),
            expr(
                "count_if(date(funded_at) = date(final_decision_at)) as funded_same_day"
            ),
        )
        .withColumn("same_day_rate", safe_ratio("funded_same_day", "funded"))
    )
