"""Task count must scale with event log size, keeping task size bounded and results unchanged."""

from __future__ import annotations

import pytest

from stagetrail import plain_sql
from stagetrail.catalog import QUERIES
from stagetrail.operators.histories import TASK_ROWS_SETTING, SlicedWindow, position
from stagetrail.sources.raw import APPLICATIONS, STATUS_EVENTS
from tests.compare import assert_matches_sql
from tests.recording import task_loads
from tests.samples import make_application, make_event, write_tables

TARGET_ROWS_PER_TASK = 1000
MAX_ROWS_PER_TASK = 3 * TARGET_ROWS_PER_TASK


@pytest.fixture(scope="module")
def small_tasks(spark):
    """Return a session with a small target task size and too few shuffle partitions for the log."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, str(TARGET_ROWS_PER_TASK))
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.fixture(
    scope="module", params=[0, 6000], ids=["few replays", "a flood of one row"]
)
def long_log(request, tmp_path_factory) -> str:
    """Write a dataset with many typical applications, one skewed by retries, and duplicate rows."""
    application_ids = [f"usual-{index}" for index in range(4000)]
    events = [
        row
        for index, application_id in enumerate(application_ids)
        for row in (
            make_event(application_id, "SUBMITTED", "05-01"),
            make_event(application_id, "UNDERWRITING", "05-01 03:00"),
            make_event(
                application_id, "DECISIONED", f"05-{2 + index % 20:02d}", "APPROVED"
            ),
        )
    ]
    events += [
        make_event(application_ids[0], "UNDERWRITING", "05-01 04:00")
        for _ in range(4000)
    ]
    events += events[::100] + events[4:5] * request.param
    tables = {
        APPLICATIONS: [
            make_application(application_id) for application_id in application_ids
        ],
        STATUS_EVENTS: events,
    }
    return write_tables(tmp_path_factory.mktemp("long"), tables)


@pytest.mark.parametrize(
    "key", ["id div 4", "0"], ids=["short histories", "one long history"]
)
def test_sliced_window_bounds_task_size(small_tasks, key):
    df = small_tasks.range(20_000).selectExpr(f"{key} as key", "id")
    with task_loads(small_tasks) as rows_per_task:
        numbered_rows = (
            SlicedWindow.of(df, "key", ["id"])
            .with_measures(place=position())
            .rows()
            .collect()
        )
    assert max(rows_per_task) < MAX_ROWS_PER_TASK
    assert len(numbered_rows) == 20_000 and all(
        row.place == row.id - 4 * row.key + 1 for row in numbered_rows
    )


def test_journeys_are_scored_and_ranked_in_small_tasks(spark, small_tasks, long_log):
    original_conf = small_tasks.conf.getAll
    with task_loads(small_tasks) as rows_per_task:
        ranked_rows = QUERIES["unusual_journey_scores"](small_tasks, long_log).collect()
    assert max(rows_per_task) < MAX_ROWS_PER_TASK
    assert small_tasks.conf.getAll == original_conf
    assert ranked_rows == QUERIES["unusual_journey_scores"](spark, long_log).collect()
    sort_keys = [
        (row.fails_a_check, -row.score, row.application_id) for row in ranked_rows
    ]
    assert len(sort_keys) == 4000 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("name", ["status_transition_counts", "retry_noise_by_source"])
def test_log_aggregation_uses_small_tasks_and_one_large_shuffle(
    small_tasks, long_log, name
):
    with task_loads(small_tasks) as rows_per_task:
        result_df = QUERIES[name](small_tasks, long_log)
        assert_matches_sql(result_df, plain_sql.statement(name), long_log)
    assert max(rows_per_task) < MAX_ROWS_PER_TASK
    assert (
        sum(rows_per_task)
        < 1.5 * STATUS_EVENTS.read(small_tasks, long_log).distinct().count()
    )
