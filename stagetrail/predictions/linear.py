"""Spark ML linear models with hashed categorical features.

Feature hashing needs no vocabulary, so model size is fixed regardless of cardinality, and
categories not seen during training need no special handling at scoring time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from stagetrail.session import materialize, transient_scratch

_REG_PARAM = 0.005


@dataclass(frozen=True)
class Features:
    """A model's feature columns: nullable string `categories` and non-null `numbers`."""

    categories: tuple[str, ...]
    numbers: tuple[str, ...] = ()
    slots: int = 512


def fit_classifier(examples: DataFrame, features: Features) -> PipelineModel:
    """Fit a logistic regression weighted by `weight`. Score with `positive_class_probability`."""
    learner = LogisticRegression(
        weightCol="weight", regParam=_REG_PARAM, maxIter=50, tol=1e-4
    )
    return _fit(learner, examples, features, prior_labels=(0.0, 1.0))


def fit_regressor(
    examples: DataFrame, features: Features, min_label: float, max_label: float
) -> PipelineModel:
    """Fit a linear regression in a single pass, for a `label` between `min_label` and `max_label`."""
    learner = LinearRegression(weightCol="weight", regParam=_REG_PARAM, solver="normal")
    return _fit(learner, examples, features, prior_labels=(min_label, max_label))


def positive_class_probability() -> Column:
    return vector_to_array(col("probability"))[1]


@transient_scratch()
def _fit(
    learner: Estimator,
    examples: DataFrame,
    features: Features,
    prior_labels: tuple[float, float],
) -> PipelineModel:
    """Fit the pipeline, adding two featureless rows as a weak prior so the fit is always defined."""
    prior_df = examples.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(prior_labels))).alias("label"),
        lit(0.5).alias("weight"),
        *(lit(0.0).alias(name) for name in features.numbers),
    )
    examples = examples.select(
        "label", "weight", *features.categories, *features.numbers
    )
    stages = [
        FeatureHasher(
            inputCols=list(features.categories),
            outputCol="hashed",
            numFeatures=features.slots,
        ),
        VectorAssembler(inputCols=["hashed", *features.numbers], outputCol="features"),
        learner,
    ]
    training_df = materialize(examples, "examples").unionByName(
        prior_df, allowMissingColumns=True
    )
    return Pipeline(stages=stages).fit(training_df)
