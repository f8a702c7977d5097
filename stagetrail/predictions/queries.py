"""Prediction entry points. Each takes a SparkSession and a directory of input tables."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stagetrail.functions.times import timestamp_literal
from stagetrail.lifecycle import SUBMITTED
from stagetrail.operators.funnel import funnel_stages, get_stage_entry_times
from stagetrail.plans.queries import (
    build_application_progress,
    stage_status_events,
    staged_with_arrival,
)
from stagetrail.predictions import at_submission
from stagetrail.predictions.forecast import forecast_volume
from stagetrail.predictions.oddities import score_journey_anomalies
from stagetrail.predictions.propensity import (
    LABEL_MATURITY_DAYS,
    score_funding_propensity,
)
from stagetrail.predictions.registry import load_model, save_model
from stagetrail.settings import PREVIOUS_CLOSE, TRAINING_CUTOFF
from stagetrail.sources.feeds import arrived_before
from stagetrail.sources.warehouse import Warehouse


def decline_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a decline risk model, then score the applications loaded since `cutoff`."""
    applications, events = _get_inputs_as_of(spark, data_dir, cutoff)
    warehouse = Warehouse.at(spark, output_dir)
    model = at_submission.fit_decline_risk(applications, funnel_stages(events))
    save_model(warehouse, "decline_risk", model, cutoff)
    new_applications = _get_applications_loaded_since(spark, data_dir, cutoff)
    return at_submission.score_decline_risk(
        load_model(warehouse, "decline_risk"), new_applications
    )


def time_to_funding_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict hours to funding for each application loaded since `cutoff`, assuming it is funded."""
    applications, events = _get_inputs_as_of(spark, data_dir, cutoff)
    model = at_submission.fit_funding_time(applications, funnel_stages(events))
    return at_submission.score_funding_time(
        model, _get_applications_loaded_since(spark, data_dir, cutoff)
    )


def funding_propensity_model(
    spark: SparkSession,
    data_dir: str,
    morning: date = TRAINING_CUTOFF.date(),
    settling_days: int = LABEL_MATURITY_DAYS,
) -> DataFrame:
    """Predict the funding probability of each application open at the start of day `morning`."""
    applications, events = staged_with_arrival(spark, data_dir)
    return score_funding_propensity(
        applications, events, morning - timedelta(days=1), settling_days
    )


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = PREVIOUS_CLOSE.date()
) -> DataFrame:
    """Forecast four weeks of daily submissions per channel from data loaded before `first_day`."""
    applications, events = _get_inputs_as_of(
        spark, data_dir, datetime.combine(first_day, time())
    )
    submissions = applications.join(
        get_stage_entry_times(events, SUBMITTED), "application_id"
    )
    return forecast_volume(submissions, "submitted_at", first_day)


def unusual_journey_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank applications by anomaly score, listing those that pass all rule-based checks first."""
    return score_journey_anomalies(
        build_application_progress(spark, data_dir),
        stage_status_events(spark, data_dir),
    )


def _get_inputs_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> list[DataFrame]:
    return [arrived_before(df, cutoff) for df in staged_with_arrival(spark, data_dir)]


def _get_applications_loaded_since(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> DataFrame:
    applications, _ = staged_with_arrival(spark, data_dir)
    return applications.where(col("loaded_at") >= timestamp_literal(cutoff))
