"""Unit tests for scalar column expressions. Malformed inputs are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import array, col, struct, when
from pyspark.sql.types import BooleanType, DecimalType, LongType, TimestampNTZType

from stagetrail.functions import csv_fields, json_fields, ratios, text, times
from stagetrail.functions.algebra import solve_linear_system
from stagetrail.session import create_literal_df
from tests.samples import at


def texts(spark, values):
    return create_literal_df(
        spark, [{"text": value} for value in values], "text string"
    )


def evaluate(df, column) -> dict:
    return dict(df.select("text", column).collect())


def between(spark, start, end, column):
    rows = [{"start": at(start), "end": at(end)}]
    df = create_literal_df(spark, rows, "start timestamp_ntz, end timestamp_ntz")
    return df.select(column).first()[0]


@pytest.mark.parametrize(
    ("start", "end", "hours", "minutes"),
    [
        ("05-01 08:59", "05-01 09:01", 1, 2),
        ("05-01 09:00", "05-01 09:59:59.999999", 0, 59),
        ("05-01 09:01", "05-01 08:59", -1, -2),
        ("05-01 10:00:59", "05-01 10:06", 0, 6),
        ("03-09 01:30", "03-09 03:30", 2, 120),
        ("05-01", None, None, None),
    ],
)
def test_time_diffs_count_unit_boundaries_regardless_of_timezone(
    spark, start, end, hours, minutes
):
    assert between(spark, start, end, times.hours_between("start", "end")) == hours
    assert between(spark, start, end, times.minutes_between("start", "end")) == minutes


@pytest.mark.parametrize(
    ("end", "whole", "started"),
    [
        ("05-01", 0, 0),
        ("05-01 00:00:00.000001", 0, 1),
        ("05-03", 2, 2),
        ("05-03 23:59", 2, 3),
    ],
)
def test_floor_and_ceil_days_of_interval(spark, end, whole, started):
    interval = col("end") - col("start")
    assert between(spark, "05-01", end, times.floor_days(interval)) == whole
    assert between(spark, "05-01", end, times.ceil_days(interval)) == started


def test_rejects_timezone_aware_timestamps_and_reversed_date_ranges(spark):
    with pytest.raises(ValueError, match="without a zone"):
        times.timestamp_literal(datetime(2025, 1, 1, tzinfo=UTC))
    with pytest.raises(ValueError, match="lies before"):
        times.build_date_spine(spark, date(2025, 1, 2), date(2025, 1, 1))


def test_optional_upper_code_trims_only_spaces(spark):
    expected = {" é ok ": "É OK", "\tok": "\tOK", " ok": " OK", "  ": None, None: None}
    assert (
        evaluate(texts(spark, expected), text.optional_upper_code("text")) == expected
    )


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash", "\\'", "${spark.app.name}", "%_\n"]
)
def test_quoted_string_round_trips(spark, value):
    assert spark.range(1).selectExpr(text.quoted(value)).first()[0] == value


def test_percent_rounds_half_up_and_handles_zero_denominator(spark):
    cases = [
        ratios.percent(*pair) for pair in (("1", "16"), ("29", "2000"), ("1", "0"))
    ]
    assert tuple(spark.range(1).select(*cases).first()) == (6.3, 1.5, None)


def test_only_well_formed_json_objects_are_parsed(spark):
    valid = ["{}", ' {"a": [1, {"b": "}"}]}\n', '{"a": 1, "a": 2}', '{"a": "\\"}"}']
    invalid = [
        None,
        "",
        "[]",
        "1",
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        "{},{}",
        "{} {}",
        "{}]",
    ]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        "{},1]",
    ]
    parsed_df = json_fields.with_json_object(
        texts(spark, valid + invalid), "text", "body"
    )
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(parsed_df, col("body").isNotNull()) == expected


def test_json_field_extraction_respects_types(spark):
    expected = {
        '{"a": 7}': (None, 7, 7.0),
        '{"a": 7.0}': (None, None, 7.0),
        '{"a": 7e0}': (None, None, 7.0),
        '{"a": "7"}': ("7", None, None),
        '{"a": -9223372036854775808}': (None, -(2**63), -(2.0**63)),
        '{"a": 9223372036854775808}': (None, None, 2.0**63),
        '{"\\u0061": "\\u00e9\\n"}': ("é\n", None, None),
        '{"a": 1, "a": "last"}': ("last", None, None),
        '{"A": 1, "b": {"a": 1}}': (None, None, None),
        '{"a": ["x"]}': (None, None, None),
        '{"a": true}': (None, None, None),
    }
    readers = (
        json_fields.json_string,
        json_fields.json_integer,
        json_fields.json_number,
    )
    parsed_df = json_fields.with_json_object(texts(spark, expected), "text", "body")
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) is None
    assert (
        evaluate(parsed_df, struct(*(read("body", "a") for read in readers)))
        == expected
    )


def test_csv_quoting_is_strict_and_long_fields_are_not_truncated(spark):
    long_field = 'x""' * 100_000
    expected = {
        'a,"b,""c""",': ["a", 'b,"c"', None],
        '"", a\\,"\\"': [None, " a\\", "\\"],
        f'"{long_field}",,': ['x"' * 100_000, None, None],
        'a,b"c,d': None,
        'a,"b"c,d': None,
        'a,b,"open': None,
    }
    df = texts(spark, expected).withColumn("fields", csv_fields.split_fields("text"))
    fields = array(*(csv_fields.field_text("fields", index) for index in range(3)))
    assert (
        evaluate(df, when(csv_fields.is_fully_parsed("fields", "text"), fields))
        == expected
    )


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            DecimalType(18, 3),
            {"-1.5": Decimal("-1.5")},
            ["1.", ".5", "+1", "1.2345", "1e3", " 1"],
        ),
        (LongType(), {"-007": -7}, ["9" * 19, "1.0", "1\n", "١"]),
        (BooleanType(), {"TRUE": True, "false": False}, ["t", "1", "yes"]),
        (
            TimestampNTZType(),
            {"2025-03-09T02:30:00": at("03-09 02:30")},
            [
                "2025-02-29T00:00:00",
                "2025-03-09 02:30:00",
                "2025-03-09T24:00:00",
                "2025-03-09",
            ],
        ),
    ],
)
def test_csv_field_parsing_enforces_strict_formats(spark, data_type, valid, invalid):
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate(texts(spark, expected), csv_fields.parse_field("text", data_type))
        == expected
    )


def test_solve_linear_system_matches_numpy(spark):
    rng = np.random.default_rng(3)
    matrix = rng.random((6, 6)) + 6 * np.eye(6)
    rhs = rng.random(6)
    system = [{"equations": np.column_stack([matrix, rhs]).tolist()}]
    df = create_literal_df(spark, system, "equations array<array<double>>")
    solution = df.select(solve_linear_system("equations")).first()[0]
    assert solution == pytest.approx(np.linalg.solve(matrix, rhs))
