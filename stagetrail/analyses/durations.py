"""Cycle times and step durations by channel, computed from the application fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, percentile_approx

from stagetrail.lifecycle import LOAN_FUNNEL, Funnel
from stagetrail.operators.percentiles import (
    histogram_percentile,
    build_cumulative_histogram,
)

PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
RANK_ERROR = 0.001


def cycle_times(fact: DataFrame) -> DataFrame:
    """Compute mean and exact median cycle times of funded applications, slowest channel first."""
    funded_col = "hours_submitted_to_funded"
    decision_col = "hours_underwriting_to_decision"
    histogram = build_cumulative_histogram(
        fact.where("is_funded"),
        ["channel"],
        funded_col,
        F.count("*").alias("applications"),
        F.count(decision_col).alias("decisions"),
        F.sum(decision_col).alias("decision_hours"),
    )

    def mean(total: str, count: str) -> Column:
        return expr(f"round(try_divide(sum({total}), sum({count})), 1)")

    return (
        histogram.groupBy("channel")
        .agg(
            F.sum("applications").alias("funded_applications"),
            mean(f"{funded_col} * frequency", "frequency").alias(f"avg_{funded_col}"),
            F.round(histogram_percentile(funded_col, 0.5), 1).alias(
                f"median_{funded_col}"
            ),
            mean("decision_hours", "decisions").alias(f"avg_{decision_col}"),
        )
        .orderBy(desc_nulls_last(f"avg_{funded_col}"), "channel")
    )


def step_percentiles(fact: DataFrame, funnel: Funnel = LOAN_FUNNEL) -> DataFrame:
    """Compute exact duration percentiles per step, over all applications that completed it."""
    step_cols = [col(step.hours).alias(step.name) for step in funnel.steps]
    durations = fact.unpivot("channel", step_cols, "step", "hours").where(
        "hours is not null"
    )
    return (
        build_cumulative_histogram(durations, ["channel", "step"], "hours")
        .groupBy("channel", "step")
        .agg(
            F.sum("frequency").alias("applications"),
            *(
                histogram_percentile("hours", p).alias(name)
                for name, p in PERCENTILES.items()
            ),
            F.max("hours").alias("max_hours"),
        )
    )


def approx_cycle_times(fact: DataFrame, rank_error: float = RANK_ERROR) -> DataFrame:
    """Estimate time-to-funding percentiles with a relative rank error of at most `rank_error`."""
    hours_col = "hours_submitted_to_funded"
    estimates = percentile_approx(
        hours_col, list(PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        fact.where(f"{hours_col} is not null")
        .groupBy("channel")
        .agg(F.count("*").alias("applications"), estimates.alias("estimates"))
        .selectExpr(
            "channel",
            "applications",
            *(
                f"double(estimates[{index}]) as {name}"
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )
