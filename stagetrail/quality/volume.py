"""Detect anomalies in a table's daily row counts against a trailing baseline.

Rows are aggregated by day first. All later steps work on daily counts, so their input is bounded
by the date range regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from stagetrail.functions.times import build_date_spine
from stagetrail.lifecycle import CHANNELS

BASELINE_DAYS = 14
THRESHOLD = 3

_EXACT_INTEGER_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class _Baseline:
    """Builds SQL for daily volume statistics from the day count, sum and sum of squares.

    All three are integers, so a day exactly on the threshold is compared without rounding error.
    """

    days: str
    total: str
    squares: str

    @classmethod
    def of_array(cls, counts: str) -> _Baseline:
        def build_sum_sql(term: str) -> str:
            return f"aggregate({counts}, cast(0 as {_EXACT_INTEGER_TYPE}), (so_far, n) -> so_far + {term})"

        return cls(
            f"size({counts})",
            build_sum_sql("n"),
            build_sum_sql(f"cast(n as {_EXACT_INTEGER_TYPE}) * n"),
        )

    @property
    def mean(self) -> str:
        return f"try_divide(double({self.total}), {self.days})"

    @property
    def stddev(self) -> str:
        return f"sqrt(try_divide(double({self._spread}), {self.days} * ({self.days} - 1L)))"

    @property
    def _spread(self) -> str:
        return f"({self.days} * {self.squares} - {self.total} * {self.total})"

    def is_far_from(self, count_expr: str, threshold: float) -> str:
        """Return a SQL predicate for nonzero variance and an absolute z-score above `threshold`."""
        threshold_squared = Fraction(str(threshold)) ** 2
        scaled_deviation = f"({self.days} * {count_expr} - {self.total})"
        return f"""(
            {self._spread} > 0
            and {scaled_deviation} * {scaled_deviation} * ({self.days} - 1) * {threshold_squared.denominator}
                > {self._spread} * {self.days} * {threshold_squared.numerator}
        )"""


_TRAILING_BASELINE = _Baseline("_days", "_total", "_squares")


def detect_volume_anomalies(
    df: DataFrame,
    column: str,
    baseline_days: int = BASELINE_DAYS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return days whose row count is over `threshold` standard deviations from the trailing mean.

    Only days with rows are evaluated, so a full-day outage is not detected.
    `detect_channel_outages` and `detect_robust_anomalies` also cover days with no rows.
    """
    return (
        _with_trailing_baseline(_count_by_day(df, column), baseline_days)
        .where(_TRAILING_BASELINE.is_far_from("row_count", threshold))
        .select("day", "row_count", "rolling_avg", "rolling_stddev")
    )


def count_daily_channel_volumes(
    df: DataFrame,
    column: str,
    first_day: date,
    last_day: date,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Return `row_count` for every `channel` and `day` in the date range, including zeros."""
    date_spine = build_date_spine(df.sparkSession, first_day, last_day)
    channel_spine = date_spine.withColumn("channel", explode(lit(list(channels))))
    return _fill_missing_counts(channel_spine, _count_by_day(df, column, "channel"))


def detect_channel_outages(
    df: DataFrame,
    column: str,
    first_day: date,
    last_day: date,
    baseline_days: int = BASELINE_DAYS,
    threshold: float = THRESHOLD,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Return volume alerts per channel and day, starting on the first day with a full baseline.

    SILENT means no rows from a channel averaging at least one a day. Other alerts are SPIKE or DROP.
    """
    counts = count_daily_channel_volumes(df, column, first_day, last_day, channels)
    alert = f"""case
        when row_count = 0 and rolling_avg >= 1 then 'SILENT'
        when {_TRAILING_BASELINE.is_far_from("row_count", threshold)}
            then if(row_count > rolling_avg, 'SPIKE', 'DROP')
    end"""
    return (
        _with_trailing_baseline(counts, baseline_days, "channel")
        .withColumn("alert", expr(alert))
        .where(f"_days = {baseline_days} and alert is not null")
        .select("channel", "day", "alert", "row_count", "rolling_avg", "rolling_stddev")
    )


def detect_robust_anomalies(
    df: DataFrame,
    column: str,
    first_day: date,
    last_day: date,
    baseline_days: int = BASELINE_DAYS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compare each day's row count with a baseline of the most recent non-anomalous days.

    A spike inflates a plain rolling baseline and masks the next spike. Excluding anomalies makes
    each result depend on earlier ones, so days are processed sequentially.
    """
    date_spine = build_date_spine(df.sparkSession, first_day, last_day)
    counts = _fill_missing_counts(date_spine, _count_by_day(df, column))
    has_full_baseline = f"size(past.normal) = {baseline_days}"
    is_outlier = _Baseline.of_array("past.normal").is_far_from(
        "today.row_count", threshold
    )
    result_type = (
        "struct<day date, row_count bigint, baseline array<bigint>, is_anomaly boolean>"
    )
    results_expr = f"""aggregate(
        days,
        struct(array()::array<bigint> as normal, array()::array<{result_type}> as verdicts),
        (past, today) -> struct(
            if(
                {has_full_baseline} and {is_outlier},
                past.normal,
                slice(array(today.row_count) || past.normal, 1, {baseline_days})
            ) as normal,
            past.verdicts || array(struct(
                today.day as day,
                today.row_count as row_count,
                if({has_full_baseline}, past.normal, null) as baseline,
                {has_full_baseline} and {is_outlier} as is_anomaly
            )) as verdicts
        ),
        past -> past.verdicts
    )"""
    baseline = _Baseline.of_array("baseline")
    return (
        counts.selectExpr("sort_array(collect_list(struct(day, row_count))) as days")
        .selectExpr(f"inline({results_expr})")
        .selectExpr(
            "day",
            "row_count",
            f"{baseline.mean} as baseline_avg",
            f"{baseline.stddev} as baseline_stddev",
            "is_anomaly",
        )
    )


def _count_by_day(df: DataFrame, column: str, *group_keys: str) -> DataFrame:
    non_null_df = df.where(col(column).isNotNull())
    day = col(column).cast("date").alias("day")
    return non_null_df.groupBy(*group_keys, day).agg(count("*").alias("row_count"))


def _fill_missing_counts(spine: DataFrame, counts: DataFrame) -> DataFrame:
    return spine.join(counts, spine.columns, "left").fillna({"row_count": 0})


def _with_trailing_baseline(
    counts: DataFrame, baseline_days: int, *partition_keys: str
) -> DataFrame:
    if baseline_days < 2:
        raise ValueError("a baseline needs at least two days")
    trailing_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("day")
        .rowsBetween(-baseline_days, -1)
    )
    row_count = col("row_count").cast(_EXACT_INTEGER_TYPE)
    aggregates = {
        _TRAILING_BASELINE.days: count("*").over(trailing_window),
        _TRAILING_BASELINE.total: F.sum(row_count).over(trailing_window),
        _TRAILING_BASELINE.squares: F.sum(row_count * row_count).over(trailing_window),
    }
    return counts.withColumns(aggregates).selectExpr(
        "*",
        f"{_TRAILING_BASELINE.mean} as rolling_avg",
        f"{_TRAILING_BASELINE.stddev} as rolling_stddev",
    )
