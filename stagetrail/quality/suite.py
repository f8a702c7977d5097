"""The warehouse's suite of 50 data quality checks.

Invalid keys and conflicting outcomes are errors. Clock skew and volume anomalies are warnings:
they should be investigated, but should not block dashboard refreshes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row

from stagetrail.functions.text import quoted
from stagetrail.lifecycle import CHANNELS, LOAN_FUNNEL, OUTCOMES, Funnel
from stagetrail.quality import findings
from stagetrail.quality.checks import (
    ERROR,
    Check,
    CheckedRun,
    RowCheck,
    Suite,
    TableProvider,
    accepted_range,
    accepted_values,
    run_table_checks,
    expression,
    not_null,
    relationships,
    singular,
    unique,
    volume_anomaly,
    get_worst_result,
)
from stagetrail.session import create_literal_df, run_concurrently
from stagetrail.sources.tables import Table
from stagetrail.sources.warehouse import MODEL_LAYERS, Warehouse

_REPORT_SCHEMA = (
    "layer string, model string, check_type string, subject string, severity string, "
    "failures bigint, result string, run_result string"
)
_VIOLATION_SCHEMA = (
    "model string, check_type string, subject string, severity string, offender string, "
    "bad_value string, measure decimal(18,3)"
)
# Row ID columns for models that are not keyed by `application_id`.
_ROW_ID_COLUMNS = {
    "stg_events": "event_id",
    "fct_events": "event_id",
    "stg_products": "product_type",
    "dim_products": "product_type",
}


def build_suite(funnel: Funnel = LOAN_FUNNEL, layer: str | None = None) -> Suite:
    """Build the checks by model, for one layer or all. `funnel` defines the statuses and steps."""
    suite = {
        "stg_applications": [
            *_primary_key_checks("application_id"),
            not_null("applicant_id"),
            not_null("product_type"),
            relationships("product_type", to="stg_products"),
            not_null("channel"),
            accepted_values("channel", CHANNELS),
            accepted_range("requested_amount", minimum=0),
            not_null("created_at"),
        ],
        "stg_events": [
            *_primary_key_checks("event_id"),
            not_null("application_id"),
            relationships(
                "application_id",
                to="stg_applications",
                counted_in=("int_occurrences", "occurrence_count"),
            ),
            not_null("status"),
            accepted_values("status", funnel.statuses),
            not_null("status_at"),
            accepted_values("decision_outcome", OUTCOMES),
            expression(
                "decision_outcome",
                "decision_outcome is not null",
                where="status = 'DECISIONED'",
                severity="warn",
            ),
        ],
        "stg_products": _primary_key_checks("product_type"),
        "int_occurrences": [
            not_null("application_id"),
            not_null("status"),
            not_null("occurrence_count"),
            singular(
                "created_at_gap",
                _find_created_at_gaps,
                severity="warn",
                measure="gap_minutes",
            ),
        ],
        "int_funnel_stages": [
            *_primary_key_checks("application_id"),
            not_null("current_status"),
            accepted_values("current_status", funnel.statuses),
        ],
        "fct_applications": [
            *_primary_key_checks("application_id"),
            not_null("current_status"),
            not_null("submitted_at"),
            volume_anomaly("submitted_at", severity="warn"),
            not_null("furthest_stage_reached"),
            # Exclude UNKNOWN: an application that reached no stage should be investigated.
            accepted_values(
                "furthest_stage_reached", [stage.status for stage in funnel.stages]
            ),
            accepted_values("final_decision_outcome", OUTCOMES),
            not_null("is_funded"),
            not_null("is_terminal"),
            *(
                expression(
                    step.hours,
                    f"{step.hours} >= 0",
                    severity="warn",
                    measure=step.hours,
                )
                for step in funnel.partial_steps
            ),
            expression("funded_declined", "not is_declined", where="is_funded"),
            expression("declined_withdrawn", "not is_declined", where="is_withdrawn"),
            RowCheck(
                check_type="singular",
                subject="decline_without_reason",
                must_hold=f"not ({findings.UNEXPLAINED_DECLINE})",
            ),
        ],
        "fct_events": [
            *_primary_key_checks("event_id"),
            not_null("application_id"),
            not_null("event_sequence_number"),
        ],
        "dim_products": _primary_key_checks("product_type"),
    }
    return {
        model: suite[model] for model in suite if layer in (None, MODEL_LAYERS[model])
    }


def run_suite(
    suite: Suite,
    tables: TableProvider,
    warehouse: Warehouse,
    store_offenders: bool = False,
) -> CheckedRun:
    """Run the checks and write the report. Violations do not raise; see `CheckedRun.failed`.

    With `store_offenders`, each check's violations are saved to the `offenders` layer for review.
    """

    def run_model_checks(model: str) -> list[Row]:
        rows = run_table_checks(model, tables[model], suite[model], tables).collect()
        failed_checks = {(row.check_type, row.subject) for row in rows if row.failures}
        for check in suite[model] if store_offenders else ():
            table = _get_violations_table(model, check, warehouse)
            if (check.check_type, check.subject) in failed_checks:
                table.replace(check.offenders(tables[model], tables))
            elif table.exists():
                table.replace(table.read().limit(0))
        return rows

    model_results = run_concurrently(
        warehouse.spark, *(partial(run_model_checks, model) for model in suite)
    )
    return store_report([row for rows in model_results for row in rows], warehouse)


def store_report(check_results: Sequence[Row], warehouse: Warehouse) -> CheckedRun:
    """Write a run's check results to the `check_report` table."""
    run_result = get_worst_result(row.result for row in check_results)
    report = [
        {"layer": MODEL_LAYERS.get(row.model), **row.asDict(), "run_result": run_result}
        for row in check_results
    ]
    report_table = warehouse.table("quality", "check_report")
    report_table.replace(
        create_literal_df(warehouse.spark, report, _REPORT_SCHEMA).coalesce(1)
    )
    error_rows = (row for row in check_results if row.result == ERROR)
    errors = [f"{row.model}: {row.check_type} {row.subject}" for row in error_rows]
    return CheckedRun(report_table.read(), run_result, errors)


def read_violations(suite: Suite, warehouse: Warehouse) -> DataFrame:
    """Return one row per stored violation, with its check, row ID, and invalid value or measure."""
    violation_dfs = [create_literal_df(warehouse.spark, [], _VIOLATION_SCHEMA)]
    for model, checks in suite.items():
        for check in checks:
            if (table := _get_violations_table(model, check, warehouse)).exists():
                violation_dfs.append(
                    table.read().selectExpr(*_build_violation_exprs(model, check))
                )
    return reduce(DataFrame.union, violation_dfs)


def _get_violations_table(model: str, check: Check, warehouse: Warehouse) -> Table:
    return warehouse.table("offenders", f"{model}_{check.check_type}_{check.subject}")


def _build_violation_exprs(model: str, check: Check) -> list[str]:
    is_volume_check = check.check_type == "volume_anomaly"
    has_bad_value = check.check_type in ("accepted_values", "relationships")
    return [
        *map(quoted, (model, check.check_type, check.subject, check.severity)),
        (
            "string(day)"
            if is_volume_check
            else _ROW_ID_COLUMNS.get(model, "application_id")
        ),
        check.subject if has_bad_value else "string(null)",
        f"cast({check.measure} as decimal(18, 3))",
    ]


def _primary_key_checks(column: str) -> list[Check]:
    return [unique(column), not_null(column)]


def _find_created_at_gaps(occurrences: DataFrame, tables: TableProvider) -> DataFrame:
    submissions = occurrences.where("status = 'SUBMITTED'").selectExpr(
        "application_id", "first_status_at as submitted_at"
    )
    return findings.find_created_at_gaps(
        tables["stg_applications"].join(submissions, "application_id")
    )
