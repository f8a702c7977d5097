"""Compare a series of quality-gated refreshes with a plain SQL reference implementation."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from unittest.mock import patch

from stagetrail import plain_sql
from stagetrail.plans.backfills import WEEKLY_RUNS, gated_fact_refresh
from stagetrail.plans.gates import BUILD_PHASES
from tests.compare import assert_same_rows, create_database

# Maps each published model to the name of the SQL statement that builds it.
REFERENCE_QUERIES = {
    "int_funnel_stages": "funnel_stages_build",
    "fct_applications": "full_build",
    "fct_events": "event_fact_build",
    "dim_products": "product_dimension_build",
}
MERGED_MODELS = ("int_funnel_stages", "fct_applications")


def statement(name: str, model: str) -> str:
    """Return the named SQL statement with `model` replaced by this run's candidate table."""
    get_sql = plain_sql.statement
    overrides = {REFERENCE_QUERIES.get(model): f"from {model}_candidate"}
    with patch.object(
        plain_sql,
        "statement",
        lambda include: overrides.get(include) or get_sql(include),
    ):
        return get_sql(name)


def replay_weekly_runs(data_dir: Path) -> Iterator[tuple]:
    sql = create_database(data_dir).sql
    for model, name in REFERENCE_QUERIES.items():
        sql(f"create table {model} as from ({plain_sql.statement(name)}) limit 0")

    def fetch_scalar(query: str) -> object:
        return sql(query).fetchall()[0][0]

    def build_candidate(model: str) -> int | None:
        watermark_sql = f"(select max(current_status_at) from {model})"
        recent_sql = (
            f"raw_status_events where status_at >= {watermark_sql} - interval 3 day"
        )
        is_affected = f"{watermark_sql} is null or application_id in (select application_id from {recent_sql})"
        model_sql = statement(REFERENCE_QUERIES[model], "int_funnel_stages")
        if model not in MERGED_MODELS:
            sql(f"create or replace table {model}_candidate as {model_sql}")
            return None
        sql(f"create or replace table redone as from ({model_sql}) where {is_affected}")
        unchanged_sql = f"from {model} anti join redone using (application_id)"
        sql(
            f"create or replace table {model}_candidate as from redone union all {unchanged_sql}"
        )
        return fetch_scalar("select count(*) from redone")

    for run_at in WEEKLY_RUNS:
        for table in ("applications", "status_events"):
            loaded_sql = f"select * exclude (row_id) from vetted_{table} where loaded_at < '{run_at}'"
            sql(f"create or replace view raw_{table} as {loaded_sql}")
        states = {}
        for model, parents in (
            entry for phase in BUILD_PHASES for entry in phase.items()
        ):
            states[model], errors, warnings, rebuilt_count = "SKIPPED", None, None, None
            if all(states[parent] == "PASSED" for parent in parents):
                rebuilt_count = (
                    build_candidate(model) if model in REFERENCE_QUERIES else None
                )
                checks_sql = (
                    f"({statement('check_suite_run', model)}) where model = '{model}'"
                )
                results = fetch_scalar(f"select list(result) from {checks_sql}")
                errors = results.count("ERROR")
                warnings = results.count("WARN")
                states[model] = "FAILED" if errors else "PASSED"
                if model in REFERENCE_QUERIES and not errors:
                    sql(f"create or replace table {model} as from {model}_candidate")
            watermark = (
                fetch_scalar(f"select max(current_status_at) from {model}")
                if model in MERGED_MODELS
                else None
            )
            row_count = (
                fetch_scalar(f"select count(*) from {model}")
                if model in REFERENCE_QUERIES
                else None
            )
            yield run_at, model, states[
                model
            ], errors, warnings, rebuilt_count, watermark, row_count


def test_weekly_gated_refreshes_match_sql_reference(spark, data_root):
    expected = list(replay_weekly_runs(data_root / "sf0.01"))
    assert {row[2] for row in expected} == {"PASSED", "FAILED", "SKIPPED"}
    assert_same_rows(
        gated_fact_refresh(spark, str(data_root / "sf0.01")).collect(), expected
    )
