"""Predict decline risk and time to funding using only the application record."""

from __future__ import annotations

from math import log1p

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stagetrail.analyses.attributes import with_attributes
from stagetrail.functions.json_fields import json_number, json_string
from stagetrail.functions.text import is_in_sql
from stagetrail.functions.times import hours_between
from stagetrail.lifecycle import OUTCOMES
from stagetrail.predictions.linear import (
    Features,
    positive_class_probability,
    fit_classifier,
    fit_regressor,
)

# Longer or negative funding times indicate clock errors and are excluded from training.
MAX_FUNDING_HOURS = 720

# Valid range and scaling expression for each feature. A typical value scales to 0.
_NUMERIC_FEATURE_SPECS = {
    "bureau_score": ((250, 900), "(bureau_score - 670) / 100"),
    "annual_income": ((1e3, 1e7), "ln(annual_income / 50000)"),
    "requested_amount": ((1e2, 1e6), "ln(double(requested_amount) / 10000)"),
}
_APPLICATION_FEATURES = Features(
    categories=("channel", "product_type", "employment"),
    numbers=tuple(
        f"{name}_{suffix}"
        for name in _NUMERIC_FEATURE_SPECS
        for suffix in ("scaled", "missing")
    ),
)


def fit_decline_risk(applications: DataFrame, stages: DataFrame) -> PipelineModel:
    """Train a decline classifier on cleaned applications with a final approval or decline."""
    labels = stages.where(is_in_sql("final_decision_outcome", OUTCOMES)).selectExpr(
        "application_id",
        "double(final_decision_outcome = 'DECLINED') as label",
        "1D as weight",
    )
    return fit_classifier(
        _with_features(applications).join(labels, "application_id"),
        _APPLICATION_FEATURES,
    )


def score_decline_risk(model: PipelineModel, applications: DataFrame) -> DataFrame:
    predictions = model.transform(_with_features(applications))
    return predictions.select(
        "application_id", positive_class_probability().alias("decline_probability")
    )


def fit_funding_time(applications: DataFrame, stages: DataFrame) -> PipelineModel:
    """Train a time-to-funding regressor on cleaned applications that were funded.

    Durations are long-tailed. A log transform targets the median, which minimises absolute error.
    """
    labels = (
        stages.withColumn("hours", hours_between("submitted_at", "funded_at"))
        .where(col("hours").between(0, MAX_FUNDING_HOURS))
        .selectExpr("application_id", "log1p(hours) as label", "1D as weight")
    )
    examples = _with_features(applications).join(labels, "application_id")
    return fit_regressor(examples, _APPLICATION_FEATURES, 0.0, log1p(MAX_FUNDING_HOURS))


def score_funding_time(model: PipelineModel, applications: DataFrame) -> DataFrame:
    hours_sql = f"greatest(0D, least(expm1(prediction), {MAX_FUNDING_HOURS}))"
    predictions = model.transform(_with_features(applications))
    return predictions.selectExpr("application_id", f"{hours_sql} as predicted_hours")


def _with_features(applications: DataFrame) -> DataFrame:
    attribute_columns = {
        "employment": json_string("attributes", "employment"),
        "bureau_score": json_number("attributes", "bureau_score"),
        "annual_income": json_number("attributes", "annual_income"),
    }
    numeric_exprs = []
    for name, ((min_value, max_value), scaled_sql) in _NUMERIC_FEATURE_SPECS.items():
        in_range_sql = f"{name} between {min_value} and {max_value}"
        numeric_exprs += [
            f"if({in_range_sql}, {scaled_sql}, 0D) as {name}_scaled",
            f"if({in_range_sql}, 0D, 1D) as {name}_missing",
        ]
    return with_attributes(applications, attribute_columns).selectExpr(
        "application_id", *_APPLICATION_FEATURES.categories, *numeric_exprs
    )
