"""Strict parsing of a single CSV line.

A field either contains no commas or double quotes, or is wrapped in double quotes with inner quotes
doubled. `from_csv` silently repairs malformed quoting and numbers, but these must be rejected so
that an export can be reconciled line by line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

from stagetrail.functions.times import parse_iso_time

# Possessive quantifiers match a field of any length without backtracking.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def split_fields(line: str) -> Column:
    """Split a line into fields, keeping quotes and stopping at the first malformed field."""
    matches_sql = (
        rf"regexp_extract_all(concat({line}, ','), r'\G({_FIELD_PATTERN}),', 1)"
    )
    return expr(f"""if(contains({line}, '"'), {matches_sql}, split({line}, ','))""")


def is_fully_parsed(fields: str, line: str) -> Column:
    """Return whether `split_fields` consumed the whole line, meaning its quoting is valid."""
    return expr(f"array_join({fields}, ',') = {line}")


def unquote_sql(field: str) -> str:
    """Return SQL that unquotes a field produced by `split_fields`."""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unquoted}, {field})"""


def field_text(fields: str, index: int | str) -> Column:
    """Return the unquoted field at `index`, or null if it is empty or missing."""
    field = f"get({fields}, {index})"
    return expr(f"nullif({unquote_sql(field)}, '')")


def parse_field(text: str, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null unless it exactly matches that type's format."""
    match data_type:
        case StringType():
            return expr(text)
        case TimestampNTZType():
            return parse_iso_time(text)
        case DecimalType(precision=precision, scale=scale):
            pattern = rf"-?\d{{1,{precision - scale}}}(\.\d{{1,{scale}}})?"
        case LongType():
            pattern = r"-?\d{1,18}"
        case BooleanType():
            pattern = "(?i:true|false)"
        case _:
            raise TypeError(
                f"no CSV spelling is defined for {data_type.simpleString()}"
            )
    cast_sql = f"try_cast({text} as {data_type.simpleString()})"
    return expr(rf"if({text} rlike r'\A{pattern}\z', {cast_sql}, null)")
