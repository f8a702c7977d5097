"""Normalise codes that source systems format inconsistently.

Only spaces are trimmed. Tabs are preserved so that the accepted-values checks report them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, lit, nullif, split


def lower_code(column: str) -> Column:
    return expr(f"lower(trim({column}))")


def upper_code(column: str) -> Column:
    return expr(f"upper(trim({column}))")


def optional_upper_code(column: str) -> Column:
    """Like `upper_code`, but convert blank values to null."""
    return expr(f"upper(nullif(trim({column}), ''))")


def quoted(value: str) -> str:
    """Return `value` as a SQL string literal, escaped to prevent `${variable}` substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
    return f"'{escaped}'"


def is_in_sql(column: str, values: Iterable[str]) -> str:
    """Return a SQL `IN` predicate over `values`, which evaluates to null if `column` is null."""
    return f"{column} in ({', '.join(map(quoted, values))})"


def concat_true_names(conditions: Mapping[str, str]) -> Column:
    """Return the comma-separated names whose SQL condition is true, in the order given."""
    name_exprs = (
        f"if({condition}, {quoted(name)}, null)"
        for name, condition in conditions.items()
    )
    return expr(f"concat_ws(',', {', '.join(name_exprs)})")


def explode_true_names(conditions: Mapping[str, str]) -> Column:
    """Generate a row for each name whose SQL condition is true."""
    return explode(split(nullif(concat_true_names(conditions), lit("")), ","))
