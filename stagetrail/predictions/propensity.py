"""Predict the probability that an open application will be funded.

The model trains on point-in-time snapshots of open applications at the end of each past day,
labelled by whether they were later funded. The main features are an application's current status
and its time in that status.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, explode, expr, least, lit, sequence

from stagetrail.lifecycle import FUNDED
from stagetrail.operators.funnel import get_stage_entry_times
from stagetrail.operators.standings import get_open_intervals
from stagetrail.predictions.linear import (
    Features,
    positive_class_probability,
    fit_classifier,
)
from stagetrail.session import materialize

LABEL_MATURITY_DAYS = 14

_QUEUE_FEATURES = Features(
    ("standing", "quiet", "standing_quiet", "channel_quiet"), slots=4096
)


def score_funding_propensity(
    applications: DataFrame,
    events: DataFrame,
    as_of_date: date,
    label_maturity_days: int = LABEL_MATURITY_DAYS,
) -> DataFrame:
    """Score the applications known to be open at the end of `as_of_date`.

    Both inputs must be cleaned and include `loaded_at`. Rows loaded after that date are ignored.
    Training uses all earlier daily snapshots except the last `label_maturity_days`, where many
    applications are yet to be funded and would be mislabelled as negatives.
    """
    loaded_before_cutoff = col("loaded_at") < lit(as_of_date + timedelta(days=1)).cast(
        "timestamp_ntz"
    )
    events = events.where(loaded_before_cutoff)
    open_intervals = materialize(
        get_open_intervals(events, "loaded_at", None, as_of_date)
        .join(
            applications.where(loaded_before_cutoff).select(
                "application_id", "channel"
            ),
            "application_id",
        )
        .join(get_stage_entry_times(events, FUNDED), "application_id", "left"),
        "open-spells",
    )
    maturity_cutoff = lit(as_of_date - timedelta(days=label_maturity_days))
    training_snapshots = open_intervals.where(
        col("since") <= maturity_cutoff
    ).withColumn(
        "day", explode(sequence("since", least(date_sub("until", 1), maturity_cutoff)))
    )
    examples = (
        _with_features(training_snapshots)
        .groupBy(
            *_QUEUE_FEATURES.categories, expr("double(funded_at is not null) as label")
        )
        .agg(expr("double(count(*)) as weight"))
    )
    current_snapshot = open_intervals.where(col("until") > as_of_date).withColumn(
        "day", lit(as_of_date)
    )
    predictions = fit_classifier(examples, _QUEUE_FEATURES).transform(
        _with_features(current_snapshot)
    )
    return predictions.select(
        "application_id", positive_class_probability().alias("funding_probability")
    )


def _with_features(snapshots: DataFrame) -> DataFrame:
    """Add status and idle-time features as of the end of each row's `day`."""
    idle_hours_sql = (
        "timestampdiff(hour, current_status_at, cast(day + 1 as timestamp_ntz))"
    )
    # Idle-time buckets double in width, from under half a day to over a month.
    idle_bucket_sql = (
        f"string(least(7, floor(log2(greatest({idle_hours_sql}, 6) / 6))))"
    )
    return snapshots.selectExpr(
        "*",
        "concat_ws(' ', current_status, final_decision_outcome) as standing",
        f"{idle_bucket_sql} as quiet",
        "concat_ws(' ', standing, quiet) as standing_quiet",
        "concat_ws(' ', channel, quiet) as channel_quiet",
    )
