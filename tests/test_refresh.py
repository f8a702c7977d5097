from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from stagetrail.lifecycle import LOAN_FUNNEL_WITH_OFFER
from stagetrail.plans.arrivals import (
    apply_corrections,
    copy_applications,
    refresh_by_arrival,
)
from stagetrail.plans.gates import refresh_with_gates
from stagetrail.plans.models import Models
from stagetrail.plans.refresh import Refresh, fold_arrivals, update_stale_flags
from stagetrail.settings import RunSettings
from stagetrail.sources import raw
from stagetrail.sources.feeds import Feed
from tests.compare import assert_same_rows, index_rows_by
from tests.samples import (
    make_application,
    at,
    append_input_file,
    make_event,
    make_df,
    make_raw_tables,
    write_tables,
)

APPLICATIONS = [make_application("quiet"), make_application("busy")]
EVENTS = [
    make_event("quiet", "SUBMITTED", "05-01"),
    make_event("busy", "SUBMITTED", "05-10"),
]
LATER_RUN_SETTINGS = RunSettings(at("05-20"))


def build_raw_tables(spark, *events: dict, applications=()) -> raw.RawTables:
    return make_raw_tables(spark, [*APPLICATIONS, *applications], [*EVENTS, *events])


def statuses(table) -> dict[str, str]:
    return {
        key: row.current_status
        for key, row in index_rows_by(table.read(), "application_id").items()
    }


def make_correction(
    correction_id: int, application_id: str, corrected_at: str, **fields
) -> dict:
    return make_application(
        application_id,
        correction_id=correction_id,
        corrected_at=at(corrected_at),
        **fields,
    )


@pytest.fixture
def fact(spark, warehouse):
    """Return a fact table built on May 11 with a high-water mark of May 10."""
    Refresh(warehouse, RunSettings(at("05-11"))).funnel_and_fact(
        build_raw_tables(spark)
    )
    return warehouse.model("fct_applications")


@pytest.mark.parametrize(
    ("time", "lookback_days", "status"),
    [
        ("05-07", 3, "WITHDRAWN"),
        ("05-06 23:59:59.999999", 3, "SUBMITTED"),
        ("05-06", 7, "WITHDRAWN"),
        ("05-09 18:00", 0.25, "WITHDRAWN"),
        ("05-09 17:59", 0.25, "SUBMITTED"),
    ],
)
def test_late_events_apply_only_within_lookback_window(
    spark, warehouse, fact, time, lookback_days, status
):
    updated_tables = build_raw_tables(spark, make_event("quiet", "WITHDRAWN", time))
    Refresh(
        warehouse, replace(LATER_RUN_SETTINGS, lookback_days=lookback_days)
    ).funnel_and_fact(updated_tables)
    assert statuses(fact)["quiet"] == status


def test_refresh_is_idempotent_and_other_marts_are_complete(spark, warehouse, fact):
    updated_tables = build_raw_tables(
        spark,
        make_event("busy", "FUNDED", "05-12"),
        make_event("quiet", "EXPIRED", "05-02"),
    )
    Refresh(warehouse, LATER_RUN_SETTINGS).everything(updated_tables)
    first_run_df = fact.read()
    Refresh(warehouse, LATER_RUN_SETTINGS).everything(updated_tables)
    assert_same_rows(fact.read().collect(), first_run_df.collect())
    assert warehouse.model("fct_events").read().count() == 4


def test_future_dated_event_masks_updates_until_full_refresh(spark, warehouse, fact):
    future_event = make_event("quiet", "UNDERWRITING", "12-31")
    Refresh(warehouse, LATER_RUN_SETTINGS).funnel_and_fact(
        build_raw_tables(spark, future_event)
    )
    expiry_event = make_event("busy", "EXPIRED", "05-19")
    updated_tables = build_raw_tables(
        spark, future_event, expiry_event, applications=[make_application("new")]
    )
    Refresh(warehouse, LATER_RUN_SETTINGS).funnel_and_fact(updated_tables)
    assert statuses(fact) == {"quiet": "UNDERWRITING", "busy": "SUBMITTED"}
    Refresh(warehouse, LATER_RUN_SETTINGS, full_refresh=True).funnel_and_fact(
        updated_tables
    )
    assert statuses(fact) == {"quiet": "UNDERWRITING", "busy": "EXPIRED", "new": None}


def test_table_without_watermark_loads_all_rows(spark, warehouse):
    Refresh(warehouse, LATER_RUN_SETTINGS).funnel_and_fact(
        make_raw_tables(spark, [], [])
    )
    Refresh(warehouse, LATER_RUN_SETTINGS).funnel_and_fact(build_raw_tables(spark))
    assert set(statuses(warehouse.model("fct_applications"))) == {"quiet", "busy"}


def test_refresh_can_be_retried_after_fact_build_failure(spark, warehouse, fact):
    updated_tables = build_raw_tables(
        spark,
        make_event("quiet", "EXPIRED", "05-11"),
        make_event("busy", "FUNDED", "05-19"),
    )
    failing_expr = expr(
        "if(application_id = 'busy', raise_error('made to fail'), channel)"
    )
    failing_tables = replace(
        updated_tables,
        applications=updated_tables.applications.withColumn("channel", failing_expr),
    )
    with pytest.raises(Exception, match="made to fail"):
        Refresh(warehouse, LATER_RUN_SETTINGS).funnel_and_fact(failing_tables)
    assert statuses(warehouse.model("int_funnel_stages")) == {
        "quiet": "EXPIRED",
        "busy": "FUNDED",
    }
    assert statuses(fact) == {"quiet": "SUBMITTED", "busy": "SUBMITTED"}
    Refresh(warehouse, LATER_RUN_SETTINGS).funnel_and_fact(updated_tables)
    assert statuses(fact) == {"quiet": "EXPIRED", "busy": "FUNDED"}


def test_new_funnel_stage_requires_full_refresh(spark, warehouse, fact):
    settings = replace(LATER_RUN_SETTINGS, funnel=LOAN_FUNNEL_WITH_OFFER)
    with pytest.raises(ValueError, match="offer_presented_at"):
        Refresh(warehouse, settings).funnel_and_fact(build_raw_tables(spark))
    Refresh(warehouse, settings, full_refresh=True).funnel_and_fact(
        build_raw_tables(spark)
    )
    assert "hours_offer_to_decision" in fact.read().columns


def test_update_stale_flags_covers_rows_skipped_by_refresh(spark, warehouse, fact):
    Refresh(warehouse, LATER_RUN_SETTINGS).funnel_and_fact(build_raw_tables(spark))
    before_df = fact.read()
    (changed,) = update_stale_flags(fact, LATER_RUN_SETTINGS.run_at).collect()
    assert (changed.application_id, changed.was_stale, changed.is_stale) == (
        "quiet",
        False,
        True,
    )
    assert_same_rows(
        fact.read().drop("is_stale").collect(), before_df.drop("is_stale").collect()
    )
    assert update_stale_flags(fact, LATER_RUN_SETTINGS.run_at).isEmpty()


def test_refresh_by_arrival_rebuilds_exactly_the_affected_rows(spark, warehouse):
    table = warehouse.table("marts", "fct_corrected_applications")

    def run_refresh(run_id: int, tables: raw.RawTables, *corrections: dict) -> dict:
        corrections_df = make_df(spark, raw.CORRECTIONS, list(corrections))
        refresh_by_arrival(
            Models(tables, LATER_RUN_SETTINGS),
            corrections_df,
            warehouse,
            {"run": lit(run_id)},
        )
        return {row.application_id: row.run for row in table.read().collect()}

    first_correction = make_correction(1, "busy", "05-10")
    assert run_refresh(1, build_raw_tables(spark), first_correction) == {
        "quiet": 1,
        "busy": 1,
    }
    updated_tables = build_raw_tables(
        spark,
        make_event("quiet", "WITHDRAWN", "05-02", loaded_at=at("05-19")),
        applications=[make_application("new", "05-19")],
    )
    assert run_refresh(2, updated_tables, first_correction) == {
        "quiet": 2,
        "busy": 1,
        "new": 2,
    }
    late_correction = make_correction(2, "other", "05-03")
    assert (
        run_refresh(3, updated_tables, first_correction, late_correction)["other"] == 3
    )
    assert (
        4
        not in run_refresh(
            4, updated_tables, first_correction, late_correction
        ).values()
    )
    assert statuses(table)["quiet"] == "WITHDRAWN"


def test_new_files_are_processed_regardless_of_row_timestamps(
    spark, tmp_path, warehouse
):
    input_dir = tmp_path / "in put"
    decision = make_event("replayed", "DECISIONED", "05-02", "APPROVED")
    applications = [
        make_application(app_id) for app_id in ("equal", "lower", "replayed")
    ]
    data_dir = write_tables(
        input_dir,
        {
            raw.APPLICATIONS: APPLICATIONS + applications,
            raw.STATUS_EVENTS: [*EVENTS, decision],
        },
    )

    def refresh_and_get_rebuilt_ids(run_id: int) -> set[str]:
        models = Models(raw.RawTables.read(spark, data_dir), LATER_RUN_SETTINGS)
        corrections_df = raw.CORRECTIONS.read(spark, data_dir)
        table = refresh_by_arrival(
            models, corrections_df, warehouse, {"run": lit(run_id)}
        )
        rows = table.read().collect()
        assert_same_rows([row[:-1] for row in rows], models.fct_applications.collect())
        return {row.application_id for row in rows if row.run == run_id}

    refresh_and_get_rebuilt_ids(1)
    for late_event in (
        make_event("equal", "FUNDED", "05-10"),
        make_event("lower", "FUNDED", "05-03"),
        decision,
    ):
        append_input_file(input_dir, raw.STATUS_EVENTS, [late_event])
    append_input_file(
        input_dir, raw.APPLICATIONS, [make_application("backdated", "01-01")]
    )
    assert refresh_and_get_rebuilt_ids(2) == {"equal", "lower", "replayed", "backdated"}
    assert refresh_and_get_rebuilt_ids(3) == set()


def test_rewritten_event_log_rebuilds_state_without_double_counting(
    spark, tmp_path, warehouse
):
    def refresh_decision_state() -> tuple:
        events = Feed(raw.STATUS_EVENTS.read(spark, str(tmp_path)))
        state = fold_arrivals(warehouse, events, LATER_RUN_SETTINGS.funnel)
        return (
            state.read().select("decision_count", "final_decline_reason_code").first()
        )

    decline = make_event("a", "DECISIONED", "05-02", "DECLINED")
    append_input_file(tmp_path, raw.STATUS_EVENTS, [decline])
    assert refresh_decision_state() == (1, None)
    (file,) = tmp_path.glob("*/*.parquet")
    corrected_table = pa.Table.from_pylist(
        [decline | {"decline_reason_code": "X"}], pq.read_schema(file)
    )
    pq.write_table(corrected_table, file)
    assert refresh_decision_state() == (1, "X")


def test_previously_filtered_rows_in_processed_file_are_not_lost(spark, tmp_path):
    events_df = raw.STATUS_EVENTS.read(
        spark, append_input_file(tmp_path, raw.STATUS_EVENTS, EVENTS)
    )
    first_batch = Feed(events_df.where("application_id = 'quiet'")).since({})
    second_batch = Feed(events_df.where("application_id is not null")).since(
        first_batch.position
    )
    assert [row.application_id for row in second_batch.rows.collect()] == ["busy"]


def test_gated_refresh_keeps_last_valid_fact_and_recovers_after_fix(
    spark, warehouse, fact
):
    def run_refresh(*events: dict) -> tuple:
        result = refresh_with_gates(
            Models(build_raw_tables(spark, *events), LATER_RUN_SETTINGS), warehouse
        )
        row = index_rows_by(result.report, "model")["fct_applications"]
        return result.failed, row.state, row.rebuilt_rows, row.mark, row.published_rows

    new_events = make_event("quiet", "DECISIONED", "05-11", "DECLINED"), make_event(
        "busy", "EXPIRED", "05-19"
    )
    assert run_refresh(*new_events) == (True, "FAILED", 2, at("05-10"), 2)
    assert statuses(fact) == {"quiet": "SUBMITTED", "busy": "SUBMITTED"}
    corrected_event = make_event("quiet", "DECISIONED", "05-18", "DECLINED", "income")
    assert run_refresh(*new_events, corrected_event) == (
        False,
        "PASSED",
        2,
        at("05-19"),
        2,
    )
    assert statuses(fact) == {"quiet": "DECISIONED", "busy": "EXPIRED"}
    assert warehouse.table("quality", "check_report").read().count() == 50


def test_apply_corrections_handles_out_of_order_and_replayed_batches(spark, warehouse):
    table = warehouse.table("raw", "records")
    copy_applications(make_df(spark, raw.APPLICATIONS, APPLICATIONS), table)
    newer_batch = [
        make_correction(1, "busy", "05-15", channel=None),
        make_correction(2, "new", "05-12"),
    ]
    mixed_batch = [
        make_correction(3, "busy", "05-14"),
        make_correction(4, "new", "05-12", channel="Branch "),
    ]
    for batch in (newer_batch, mixed_batch, newer_batch):
        apply_corrections(make_df(spark, raw.CORRECTIONS, batch), table)
    assert_same_rows(
        table.read()
        .select("application_id", "channel", "origin", "correction_id")
        .collect(),
        [
            ("quiet", "web", "ORIGINAL", None),
            ("busy", None, "UPDATED", 1),
            ("new", "Branch ", "INSERTED", 4),
        ],
    )
