"""Ratios and percentages that return null instead of failing on division by zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def safe_ratio(numerator: str, denominator: str) -> Column:
    return expr(f"try_divide(double({numerator}), {denominator})")


def percent(numerator: str, denominator: str) -> Column:
    """Return a percentage to one decimal place, rounding half away from zero."""
    return expr(f"round(try_divide(100 * double({numerator}), {denominator}), 1)")


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of a column over all rows of `df`, as a scalar subquery.

    An unpartitioned window would give the same result, but would shuffle every row to one task.
    """
    return df.selectExpr(f"sum({column})").scalar()
