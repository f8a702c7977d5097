"""Strict JSON parsing.

`get_json_object` and `from_json` accept trailing garbage and coerce numbers to strings. These
helpers parse the whole document once into a variant, so fields keep their JSON type.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from stagetrail.functions.text import quoted
from stagetrail.session import overridden

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_PLANNING_LOCK = Lock()


def with_json_object(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Parse `text` into `output_col`, which is null unless `text` is exactly one valid JSON object.

    For duplicate keys, the last value is kept. `try_parse_json` rejects duplicate keys unless they
    are enabled session-wide, so rejected text falls back to a slower parse that allows them.

    Spark's parser stops after the first value. To detect trailing content, the text is wrapped in
    an array with its own hash as a sentinel, which is parsed as the second element only if nothing
    else follows the object. The accessors below read from inside that array.
    """
    sentinel = f"xxhash64({text})"
    wrapped = f"concat('[', {text}, ',', {sentinel}, ']')"
    is_valid = f"get(from_json({wrapped}, 'array<string>', {_STRICT_JSON_OPTIONS}), 1) = string({sentinel})"
    fallback_sql = f"from_json(if({is_valid}, {wrapped}, null), 'variant')"
    parse_sql = f"coalesce(try_parse_json({wrapped}), {fallback_sql})"
    is_object = rf"{text} rlike r'\A\s*\{{'"
    is_fully_parsed = f"try_variant_get(_sealed, '$[1]', 'bigint') = {sentinel}"
    document = f"if({is_object} and {is_fully_parsed}, _sealed, null)"
    # `from_json` captures this setting when the plan is built.
    with _PLANNING_LOCK, overridden(
        df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        # `explode` stops the optimizer from inlining the parse into every downstream filter.
        df = df.withColumn("_sealed", expr(f"explode(array({parse_sql}))"))
    return df.withColumn(output_col, expr(document)).drop("_sealed")


def may_have_key(text: str, key: str) -> Column:
    """Check, without parsing, whether `text` may contain an alphabetic key, literal or escaped."""
    return col(text).contains(key) | col(text).contains("\\u")


def json_string(document: str, *path: str) -> Column:
    """Return the string at `path`, or null if it is missing or has another type."""
    # Every JSON type can be cast to string, but only a string can be cast to binary.
    return expr(f"string({_variant_get_sql(document, path, 'binary')})")


def json_integer(document: str, *path: str) -> Column:
    """Return the number at `path` if it is an integer literal that fits in 64 bits."""
    is_integer = (
        f"schema_of_variant({_variant_get_sql(document, path, 'variant')}) = 'BIGINT'"
    )
    return expr(f"if({is_integer}, {_variant_get_sql(document, path, 'bigint')}, null)")


def json_number(document: str, *path: str) -> Column:
    """Return the number at `path` as a double. Quoted numbers return null."""
    cast_sql = f"try_cast({_variant_get_sql(document, path, 'string')} as double)"
    return expr(
        f"if({_variant_get_sql(document, path, 'binary')} is null, {cast_sql}, null)"
    )


def json_has_value(document: str, *path: str) -> Column:
    """Return whether `path` exists and is not JSON null."""
    return expr(f"{_variant_get_sql(document, path, 'string')} is not null")


def json_members(document: str) -> Column:
    """Return a map of the top-level keys to their variant values."""
    return expr(_variant_get_sql(document, (), "map<string, variant>"))


def _variant_get_sql(document: str, path: tuple[str, ...], sql_type: str) -> str:
    json_path = "".join(f'["{key}"]' for key in path)
    return f"try_variant_get({document}, {quoted('$[0]' + json_path)}, '{sql_type}')"
