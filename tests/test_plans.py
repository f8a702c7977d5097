"""Check physical plans for performance problems that would only show up at scale."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from stagetrail.catalog import QUERIES
from stagetrail.operators.funnel import funnel_stages
from stagetrail.operators.joins import KeySet
from stagetrail.plans.models import Models
from stagetrail.plans.queries import build_application_progress, stage_status_events
from stagetrail.plans.refresh import Refresh
from stagetrail.session import overridden
from stagetrail.settings import PERIOD_CLOSE, RunSettings
from stagetrail.sources.feeds import Feed
from stagetrail.sources.raw import STATUS_EVENTS, RawTables
from stagetrail.sources.warehouse import Warehouse
from tests.recording import recorded
from tests.samples import at, append_input_file, make_event

EVENT_LOG_TABLE = STATUS_EVENTS.name
OLD_APPLICATION_ID = "LN-0000001"


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's plan, with auto-broadcast joins disabled."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_fact_build_shuffles_each_input_once_and_preaggregates_events(
    spark, data_dir, plan_of
):
    plan = plan_of(build_application_progress(spark, data_dir))
    assert (
        get_plan_operators(plan).count("Exchange")
        == get_plan_operators(plan).count("Scan")
        == 2
    )
    assert "partial_max" in plan and "Window" not in get_plan_operators(plan)


def test_analysis_prunes_unused_columns(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["funnel_conversion_rates"](spark, data_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "application_id:string",
        "application_id:string,status:string,status_at:timestamp_ntz",
    ]


def test_timeline_lookup_uses_predicate_pushdown(spark, data_dir):
    with recorded(spark) as recording:
        QUERIES["application_timeline_lookup"](spark, data_dir, "wanted").collect()
    (plan,) = (plan for plan in recording.plans if EVENT_LOG_TABLE in plan)
    assert re.search(r"PushedFilters: .*EqualTo\(application_id,wanted\)", plan)


def test_check_suite_scans_event_log_at_most_five_times(spark, data_dir):
    with recorded(spark) as recording:
        assert QUERIES["check_suite_run"](spark, data_dir).count() == 50
    assert 0 < len(recording.scans(EVENT_LOG_TABLE)) <= 5


def write_history(directory: Path, num_files: int) -> str:
    """Write one event file per day with increasing IDs and the same old application in each."""
    for day in range(num_files):
        event_time = f"{date(2025, 1, 1) + timedelta(days=day):%m-%d}"
        ids = [f"LN-{number:07d}" for number in range(500 * day, 500 * (day + 1))]
        append_input_file(
            directory,
            STATUS_EVENTS,
            [
                make_event(id, "SUBMITTED", event_time)
                for id in ids + [OLD_APPLICATION_ID] * 250
            ],
        )
    return str(directory)


@pytest.mark.parametrize(
    ("session", "is_backfill"), [("spark", True), ("as_if_large", False)]
)
def test_refresh_reads_only_new_events_and_prunes_state_files(
    request, tmp_path, session, is_backfill
):
    spark, days = request.getfixturevalue(session), 40
    data_dir = write_history(tmp_path, days)
    warehouse = Warehouse.at(spark, str(tmp_path / "out"))
    refresh = Refresh(warehouse, RunSettings(PERIOD_CLOSE, lookback_days=0))
    history = Feed(STATUS_EVENTS.read(spark, data_dir))
    changed_ids = [
        OLD_APPLICATION_ID,
        *(f"LN-{500 * days + number:07d}" for number in range(-100, 100)),
    ]
    append_input_file(
        tmp_path,
        STATUS_EVENTS,
        [make_event(id, "UNDERWRITING", "03-01") for id in changed_ids],
    )
    events_df = STATUS_EVENTS.read(spark, data_dir)
    with overridden(spark, {"spark.sql.files.maxRecordsPerFile": "500"}):
        refresh.funnel(Feed(events_df, at("03-01")) if is_backfill else history)

    with recorded(spark) as recording:
        merged = refresh.funnel(Feed(events_df))
    assert max(recording.scans(EVENT_LOG_TABLE)) == len(changed_ids)
    # Only 2 of the 40 state files are read: the old application's and the last day's.
    assert max(recording.scans("funnel_state")) == 2 * 500
    assert (
        sum(recording.scans("int_funnel_stages"))
        == merged.rows.count()
        == 1 + 500 + 100
    )


def test_fact_merge_reuses_funnel_merge_output(spark, data_dir, warehouse):
    raw = RawTables.read(spark, data_dir)
    refresh = Refresh(warehouse, RunSettings(PERIOD_CLOSE))
    refresh.funnel_and_fact(raw.as_loaded_by(at("06-01")))
    states = refresh.states(raw.event_feed)
    funnel = refresh.funnel_update(states).publish()
    with recorded(spark) as recording:
        refresh.fact_update(Models(raw, refresh.settings), states, funnel).publish()
    assert recording.scans("int_funnel_stages") and not recording.scans("funnel_state")


def test_ordered_histories_require_one_shuffle(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["illegal_transitions"](spark, data_dir))
    assert get_plan_operators(plan).count("Exchange") == 1


@pytest.mark.parametrize("is_small", [True, False])
def test_refresh_aggregates_events_before_shuffle(spark, data_dir, plan_of, is_small):
    keys_df = spark.range(5).select(col("id").cast("string").alias("application_id"))
    key_set = replace(KeySet.measured(keys_df), is_small=is_small)
    rebuilt_df = key_set.summarize(stage_status_events(spark, data_dir), funnel_stages)
    plan = plan_of(rebuilt_df)
    operators = get_plan_operators(plan)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(application_id,4\)", plan)
    assert operators.index("SortAggregate") < operators.index("Exchange")
    assert ("BroadcastExchange" in operators) == is_small
