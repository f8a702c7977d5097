"""Helpers for comparing Spark results with DuckDB reference queries and with each other."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def create_database(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"create view {path.stem} as from '{files}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that `result` has the query's column names, order and types, and rows in any order."""
    expected = create_database(data_dir).sql(sql)
    dtypes = (str(dtype).lower() for dtype in expected.types)
    columns = zip(expected.columns, dtypes, strict=True)
    assert result.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in columns
    ]
    assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def index_rows_by(result: DataFrame, key: str) -> dict:
    rows = result.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
