"""Verify that every catalog query with a reference SQL statement returns the same rows as it."""

from __future__ import annotations

import re
from functools import partial

import pytest

from stagetrail import plain_sql
from stagetrail.catalog import QUERIES
from stagetrail.session import run_concurrently
from stagetrail.settings import PREVIOUS_CLOSE
from stagetrail.sources.raw import STATUS_EVENTS
from tests.compare import assert_matches_sql
from tests.samples import AdversarialDataset, write_tables

QUERIES_WITH_SQL = [name for name in QUERIES if name in plain_sql.names()]

# Queries whose execution plan depends on the input size.
SIZE_AWARE_QUERIES = [
    "event_fact_build",
    "incremental_fact_merge",
    "fact_schema_sync",
    "change_driven_fact_refresh",
    "quarantine_invalid_events",
    "amount_limit_check",
    "illegal_transitions",
    "arrival_lag_by_source",
    "retry_noise_by_source",
    "application_timeline_lookup",
    "status_intervals",
    "status_transition_counts",
    "eventual_funding_odds",
    "reapplication_after_decline",
    "resubmission_chains",
    "stream_ingest_and_refresh",
    "stream_fact_upsert",
    "attribute_key_profile",
]


@pytest.fixture(scope="module")
def cases(spark, data_root, hostile_dir, tmp_path_factory) -> dict:
    """Pair each test dataset with its own Spark session so the cases can run concurrently."""
    data_dirs = {
        "the sample tables": data_root / "sf0.01",
        "ties, nulls and boundaries": hostile_dir,
        "empty tables": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
    return {
        label: (spark.newSession(), data_dir) for label, data_dir in data_dirs.items()
    }


def check(name: str, label: str, spark, data_dir) -> None:
    try:
        result_df = QUERIES[name](spark, str(data_dir))
        assert_matches_sql(result_df, plain_sql.statement(name), data_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    except Exception as error:
        error.add_note(f"on {label}")
        raise


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, cases, as_if_large, hostile_dir, name):
    if name in SIZE_AWARE_QUERIES:
        cases = cases | {"the plans for large tables": (as_if_large, hostile_dir)}
    run_concurrently(
        spark, *(partial(check, name, label, *case) for label, case in cases.items())
    )


@pytest.mark.parametrize(
    "name",
    ["incremental_fact_merge", "incremental_lookback_override", "fact_schema_sync"],
)
def test_refresh_matches_reference_sql_without_high_water_mark(spark, tmp_path, name):
    tables = AdversarialDataset(seed=2).tables()
    for row in tables[STATUS_EVENTS]:
        if row["loaded_at"] < PREVIOUS_CLOSE:
            row["status_at"] = None
    check(
        name,
        "a log whose early events are untimed",
        spark,
        write_tables(tmp_path, tables),
    )
