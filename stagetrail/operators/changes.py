"""Watermarks, change detection and corrections for incremental runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from stagetrail.functions.text import concat_true_names
from stagetrail.functions.times import days

RECORD_FIELDS = (
    "applicant_id",
    "product_type",
    "channel",
    "requested_amount",
    "created_at",
    "attributes",
)


def high_water_mark(stored: DataFrame) -> str | None:
    """Return the latest event time in a stored table, if any.

    The value is a string, because a faulty clock can produce a year outside the `datetime` range.
    """
    return stored.selectExpr("string(max(current_status_at))").first()[0]


def lookback_start(watermark: str, lookback_days: float) -> Column:
    return lit(watermark).cast("timestamp_ntz") - days(lookback_days)


def is_recent(time_col: str, watermark: str | None, lookback_days: float) -> Column:
    """Check that `time_col` is at most `lookback_days` before the watermark; true without one."""
    return (
        lit(True)
        if watermark is None
        else col(time_col) >= lookback_start(watermark, lookback_days)
    )


def compare_versions(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each `new` row with its `old` version as a struct and `changed_columns` as a string.

    Both are null for rows with no old version. The comparison is null-safe and covers only columns
    present in both versions.
    """
    common_cols = sorted(set(new.columns) & set(old.columns) - set(key))
    old_versions = old.selectExpr(*key, f"struct({', '.join(common_cols)}) as old")
    changed_cols = concat_true_names(
        {name: f"not ({name} <=> old.{name})" for name in common_cols}
    )
    return new.join(old_versions, list(key), "left").withColumn(
        "changed_columns", when(col("old").isNotNull(), changed_cols)
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each application, regardless of arrival order."""
    latest = F.max(struct("corrected_at", "correction_id", *RECORD_FIELDS)).alias(
        "latest"
    )
    return (
        corrections.groupBy("application_id")
        .agg(latest)
        .select("application_id", "latest.*")
    )


def corrected_applications(
    applications: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Upsert the latest corrections into the raw applications, replacing whole records."""
    columns = ("application_id", *RECORD_FIELDS)
    upserts = get_latest_corrections(corrections).select(*columns)
    uncorrected = applications.select(*columns).join(
        upserts, "application_id", "left_anti"
    )
    return uncorrected.unionByName(upserts)
