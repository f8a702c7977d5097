"""Test the full build and its data quality checks against manually calculated results."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from stagetrail import plain_sql
from stagetrail.lifecycle import LOAN_FUNNEL, LOAN_FUNNEL_WITH_OFFER, UNDERWRITING
from stagetrail.plans.build import build
from stagetrail.plans.gates import build_with_gates
from stagetrail.plans.models import Models
from stagetrail.quality.suite import build_suite, run_suite
from stagetrail.settings import PERIOD_CLOSE, RunSettings
from stagetrail.sources.raw import RawTables
from stagetrail.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, index_rows_by
from tests.samples import (
    make_application,
    at,
    make_event,
    make_product,
    make_raw_tables,
)

SETTINGS = RunSettings(at("05-20"))
APPLICATIONS = [
    make_application(app_id)
    for app_id in ("paid", "appealed", "refused", "stuck", "skewed")
]
EVENTS = [
    *(
        make_event(row["application_id"], "SUBMITTED", "05-01 00:05:59")
        for row in APPLICATIONS
    ),
    make_event("paid", " underwriting", "05-01 08:59"),
    make_event("paid", "UNDERWRITING", "05-01 09:02"),
    make_event("paid", "DECISIONED", "05-02 09:01", "approved"),
    make_event("paid", "FUNDED", "05-02 15:00"),
    make_event("appealed", "UNDERWRITING", "05-02"),
    make_event("appealed", "DECISIONED", "05-03", "DECLINED", "thin_file"),
    make_event("appealed", "DECISIONED", "05-06", "APPROVED"),
    make_event("refused", "DECISIONED", "05-03", "APPROVED"),
    make_event("refused", "DECISIONED", "05-03", "DECLINED", "thin_file"),
    make_event("skewed", "DECISIONED", "05-04 11:00", "APPROVED"),
    make_event("skewed", "FUNDED", "05-04 09:30"),
]


def make_models(
    spark, applications=(), events=(), products=None, settings=SETTINGS
) -> Models:
    raw_tables = make_raw_tables(
        spark, [*APPLICATIONS, *applications], [*EVENTS, *events], products
    )
    return Models(raw_tables, settings)


def states(run) -> dict[str, str]:
    return {row.model: row.state for row in run.report.collect()}


@pytest.fixture(scope="module")
def fact(spark) -> dict:
    return index_rows_by(
        make_models(spark, [make_application("silent")]).fct_applications,
        "application_id",
    )


def test_retried_event_does_not_change_stage_timestamp(fact):
    row = fact["paid"]
    assert row.underwriting_started_at == at("05-01 08:59")
    assert [row[step.hours] for step in LOAN_FUNNEL.steps] == [8, 25, 6, 39]
    assert (row.is_terminal, row.is_stale, row.was_redecisioned) == (True, False, False)


def test_appeal_reopens_application_and_clears_decline_reason(fact):
    row = fact["appealed"]
    assert (row.first_decisioned_at, row.final_decision_at) == (
        at("05-03"),
        at("05-06"),
    )
    assert (row.is_declined, row.final_decline_reason_code) == (False, None)
    assert row.was_redecisioned and not row.is_terminal


def test_highest_event_id_breaks_timestamp_tie(fact):
    assert (
        fact["refused"].final_decline_reason_code == "THIN_FILE"
        and fact["refused"].is_terminal
    )


def test_stale_threshold_is_exclusive(fact):
    assert (fact["stuck"].is_stale, fact["appealed"].is_stale) == (True, False)


def test_clock_skew_is_reported_without_correction(fact):
    row = fact["skewed"]
    assert (row.current_status, row.furthest_stage_reached) == ("DECISIONED", "FUNDED")
    assert row.hours_decision_to_funded == -2


def test_application_without_events_has_unknown_stage(fact):
    row = fact["silent"]
    assert (row.furthest_stage_reached, row.is_terminal) == ("UNKNOWN", False)
    assert (row.is_declined, row.is_stale, row.decision_count) == (None, None, None)


def test_rebuild_overwrites_all_tables(spark, warehouse):
    extra_inputs = (
        [make_application("gone")],
        [make_event("gone", "SUBMITTED", "05-01")],
        [make_product(), make_product("x")],
    )
    build(make_models(spark, *extra_inputs), warehouse)
    build(make_models(spark), warehouse)
    assert {
        name: table.read().count() for name, table in warehouse.tables().items()
    } == {
        "int_funnel_stages": 5,
        "fct_applications": 5,
        "fct_events": len(EVENTS),
        "dim_products": 1,
    }


def test_build_is_correct_after_task_retries(as_if_large, hostile_dir, tmp_path):
    @udf("boolean")
    def inject_task_failure(event_id):
        if event_id.endswith("7") and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made to fail")
        return True

    raw_tables = RawTables.read(as_if_large, hostile_dir)
    flaky_tables = replace(
        raw_tables, events=raw_tables.events.where(inject_task_failure("event_id"))
    )
    result = build(
        Models(flaky_tables, RunSettings(PERIOD_CLOSE)),
        Warehouse(as_if_large, str(tmp_path)),
    )
    assert_matches_sql(
        result.fct_applications, plain_sql.statement("full_build"), hostile_dir
    )
    assert_matches_sql(
        result.fct_events, plain_sql.statement("event_fact_build"), hostile_dir
    )


def test_warnings_do_not_fail_suite_or_quality_gates(spark, warehouse):
    early_inputs = [make_application("early", "04-30 23:00")], [
        make_event("early", "SUBMITTED", "05-01")
    ]
    gated_run = build_with_gates(models := make_models(spark, *early_inputs), warehouse)
    assert list(states(gated_run).values()) == ["PASSED"] * 8
    suite_run = run_suite(build_suite(), models, warehouse, store_offenders=True)
    assert (
        gated_run.result,
        suite_run.result,
        suite_run.failed,
        suite_run.report.count(),
    ) == ("WARN", "WARN", False, 50)
    flagged_subjects = {
        row.subject for row in suite_run.report.where("failures > 0").collect()
    }
    assert flagged_subjects == {"created_at_gap", "hours_decision_to_funded"}
    gaps_df = warehouse.table(
        "offenders", "int_occurrences_singular_created_at_gap"
    ).read()
    assert [(row.application_id, row.gap_minutes) for row in gaps_df.collect()] == [
        ("early", 60)
    ]


def test_failed_check_skips_only_downstream_models(spark, warehouse):
    build(make_models(spark), warehouse)
    invalid_inputs = [make_application("stray", channel="fax")], [
        make_event("stray", "SUBMITTED", "05-01")
    ]
    run = build_with_gates(make_models(spark, *invalid_inputs), warehouse)
    assert run.failed
    assert {
        model: state for model, state in states(run).items() if state != "PASSED"
    } == {
        "stg_applications": "FAILED",
        "fct_applications": "SKIPPED",
        "fct_events": "SKIPPED",
    }
    assert warehouse.model("fct_applications").read().count() == 5
    assert warehouse.model("int_funnel_stages").read().count() == 6


def test_new_stage_propagates_to_tables_and_checks(spark, warehouse):
    offer_events = [make_event("stuck", "OFFER_PRESENTED", "05-10")]
    default_funnel_run = build_with_gates(
        make_models(spark, events=offer_events), warehouse
    )
    assert states(default_funnel_run)["stg_events"] == "FAILED"
    settings = RunSettings(at("05-20"), funnel=LOAN_FUNNEL_WITH_OFFER)
    assert not build_with_gates(
        make_models(spark, events=offer_events, settings=settings), warehouse
    ).failed
    row = index_rows_by(warehouse.model("fct_applications").read(), "application_id")[
        "stuck"
    ]
    assert row.furthest_stage_reached == "OFFER_PRESENTED"
    assert row.offer_presented_at == at("05-10")


def test_duplicate_stage_is_rejected():
    with pytest.raises(ValueError, match="already has"):
        LOAN_FUNNEL.with_stage(UNDERWRITING, after=UNDERWRITING)
