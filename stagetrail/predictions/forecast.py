"""Forecast daily submissions per channel: linear trend with multiplicative weekly seasonality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    median,
    regr_intercept,
    regr_slope,
    try_divide,
    weekday,
    when,
)

from stagetrail.lifecycle import CHANNELS

HORIZON_DAYS = 28


def forecast_volume(
    df: DataFrame,
    timestamp_col: str,
    first_day: date,
    horizon_days: int = HORIZON_DAYS,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Forecast row counts per `channel` and date of `timestamp_col`, starting on `first_day`.

    The fit uses all history except spikes, outages and days before a channel's first activity.
    Weekly seasonality is pooled across channels, as small ones have too little data to estimate it.
    """
    day = date_add(lit(first_day), col("offset"))
    day_offset = datediff(col(timestamp_col).cast("date"), lit(first_day))
    daily_volumes = _build_volume_series(df, day_offset, horizon_days, channels)
    daily_volumes = daily_volumes.withColumns({"day": day, "weekday": weekday(day)})
    channel_window = Window.partitionBy("channel")
    has_launched = F.sum("volume").over(channel_window.orderBy("day")) > 0
    # Poisson noise scales with the square root of the count; the other term allows for the trend.
    is_inlier = expr("abs(volume - typical) <= typical / 4 + 3 * sqrt(typical + 1)")
    weekday_window = Window.partitionBy("weekday")
    seasonal_index = try_divide(
        F.sum("volume").over(weekday_window), F.sum("mean").over(weekday_window)
    )
    adjusted_volume = try_divide("volume", "rhythm")
    slope = regr_slope(adjusted_volume, "offset").over(channel_window)
    trend = regr_intercept(adjusted_volume, "offset").over(
        channel_window
    ) + slope * col("offset")
    return (
        daily_volumes.withColumn("volume", when(has_launched, col("volume")))
        .withColumn(
            "typical", median("volume").over(Window.partitionBy("channel", "weekday"))
        )
        .withColumn("volume", when(is_inlier, col("volume")))
        .withColumn(
            "mean", when(col("volume").isNotNull(), avg("volume").over(channel_window))
        )
        .withColumn("rhythm", coalesce(seasonal_index, lit(1.0)))
        .withColumn("level", coalesce(trend, avg(adjusted_volume).over(channel_window)))
        .where("offset >= 0")
        .selectExpr("channel", "day", "greatest(level * rhythm, 0D) as forecast")
    )


def _build_volume_series(
    df: DataFrame, day_offset: Column, horizon_days: int, channels: Sequence[str]
) -> DataFrame:
    """Return `volume` per `channel` and day `offset`: zero-filled before offset 0, then null.

    Weeks with no rows in any channel are treated as outages and are not zero-filled. Otherwise, a
    single row misdated by decades would add enough zeros to dominate the real history.
    """
    counts = df.where(col("channel").isin(*channels) & (day_offset < 0))
    counts = counts.groupBy("channel", day_offset.alias("offset")).count()
    active_weeks = counts.selectExpr("offset - pmod(offset, 7) as start").distinct()
    horizon = df.sparkSession.range(horizon_days, numPartitions=1).selectExpr("int(id)")
    return (
        active_weeks.selectExpr("explode(sequence(start, start + 6)) as offset")
        .union(horizon)
        .withColumn("channel", explode(lit(list(channels))))
        .join(counts, ["channel", "offset"], "left")
        .selectExpr(
            "channel", "offset", "if(offset < 0, nvl(count, 0), null) as volume"
        )
    )
