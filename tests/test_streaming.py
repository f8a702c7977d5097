"""Streaming results must match the batch SQL regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stagetrail import plain_sql
from stagetrail.catalog import QUERIES
from stagetrail.session import overridden
from stagetrail.sources.raw import (
    APPLICATIONS,
    BATCH_FILES_SETTING,
    MESSAGES,
    STATUS_EVENTS,
)
from stagetrail.sources.tables import Table
from stagetrail.streaming import intake, queries
from stagetrail.streaming.continuation import ContinuedLog
from stagetrail.streaming.runner import StreamJob
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import (
    AdversarialDataset,
    make_application,
    at,
    append_input_file,
    make_event,
    make_message,
)

STREAMING_JOB_INPUTS = {
    "stream_append_raw_events": [MESSAGES],
    "stream_ingest_and_refresh": [MESSAGES],
    "stream_submission_match": [APPLICATIONS, STATUS_EVENTS],
}


def fail_before_checkpoint_commit(monkeypatch) -> None:
    """Fail the next stream after it writes a batch, but before Spark commits the checkpoint."""
    original_start = StreamJob.start

    def start_with_failure(job: StreamJob):
        def write_then_fail(batch_df, batch_id):
            job.on_batch(batch_df, batch_id)
            raise RuntimeError("made to fail")

        return original_start(replace(job, on_batch=write_then_fail))

    monkeypatch.setattr(StreamJob, "start", start_with_failure)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_incremental_runs_match_batch_sql_after_crash(
    spark, tmp_path, monkeypatch, warehouse, name
):
    tables = AdversarialDataset(seed=3).tables()
    data_dir = tmp_path / "inputs"
    streaming_tables = STREAMING_JOB_INPUTS.get(name, [STATUS_EVENTS])
    for table in tables.keys() - streaming_tables:
        append_input_file(data_dir, table, tables[table])
    for table in streaming_tables:
        random.Random(name).shuffle(tables[table])

    def append_and_run(batch_index: int):
        for table in streaming_tables:
            append_input_file(data_dir, table, tables[table][batch_index::3])
        return QUERIES[name](spark, str(data_dir), warehouse.root)

    append_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to"
    ):
        fail_before_checkpoint_commit(patch)
        append_and_run(1)
    assert_matches_sql(append_and_run(2), plain_sql.statement(name), data_dir)


@pytest.mark.parametrize(
    "name", ["stream_dedupe_events", "stream_live_funnel_counts", "stream_retry_bursts"]
)
def test_file_backlog_is_processed_in_separate_micro_batches(
    spark, tmp_path, warehouse, name
):
    tables = AdversarialDataset(seed=4).tables()
    append_input_file(tmp_path, APPLICATIONS, tables[APPLICATIONS])
    for file_index in range(4):
        append_input_file(tmp_path, STATUS_EVENTS, tables[STATUS_EVENTS][file_index::4])
    with overridden(spark, {BATCH_FILES_SETTING: "1"}):
        result_df = QUERIES[name](spark, str(tmp_path), warehouse.root)
    assert_matches_sql(result_df, plain_sql.statement(name), tmp_path)
    assert len(list(Path(warehouse.root).glob("checkpoints/*/commits/[0-9]"))) == 4


@pytest.fixture
def feed(spark, tmp_path, warehouse):
    """Return a helper that appends input rows, runs a streaming query and collects its output."""

    def run(query, *rows: dict, table=STATUS_EVENTS) -> list:
        return query(
            spark, append_input_file(tmp_path, table, list(rows)), warehouse.root
        ).collect()

    return run


def test_appeal_reopens_application_but_late_event_does_not(feed):
    def ingest_and_get_statuses(*events: dict) -> list[str]:
        return [
            row.current_status for row in feed(queries.stream_in_flight_queue, *events)
        ]

    assert ingest_and_get_statuses(make_event("a", "SUBMITTED", "05-01")) == [
        "SUBMITTED"
    ]
    assert (
        ingest_and_get_statuses(make_event("a", "DECISIONED", "05-03", "DECLINED"))
        == []
    )
    assert ingest_and_get_statuses(
        make_event("a", "DECISIONED", "05-05", "APPROVED")
    ) == ["DECISIONED"]
    assert ingest_and_get_statuses(make_event("a", "FUNDED", "05-06")) == []
    assert ingest_and_get_statuses(make_event("a", "UNDERWRITING", "05-07")) == []


def test_restart_after_clock_rollback_does_not_double_count(
    feed, tmp_path, warehouse, monkeypatch
):
    def ingest_and_get_counts(*events: dict) -> dict[str, int]:
        return {
            row.status: row.applications
            for row in feed(queries.stream_live_funnel_counts, *events)
        }

    append_input_file(tmp_path, APPLICATIONS, [make_application("a")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to"
    ):
        fail_before_checkpoint_commit(patch)
        ingest_and_get_counts(make_event("a", "SUBMITTED", "05-01"))
    # Spark replays the first batch with its checkpointed timestamp, set here to centuries ahead.
    (offsets_file,) = Path(warehouse.root).glob("checkpoints/*/offsets/0")
    offsets_file.write_text(
        offsets_file.read_text().replace('"batchTimestampMs":', '"batchTimestampMs":1')
    )
    offsets_file.with_name(".0.crc").write_bytes(b"")
    resent = make_event("a", "SUBMITTED", "05-02")
    funded = make_event("a", "FUNDED", "05-03")
    assert ingest_and_get_counts(resent, funded) == {"SUBMITTED": 1, "FUNDED": 1}


def test_deduplication_state_stores_only_ids(feed, warehouse):
    feed(
        queries.stream_dedupe_events,
        *[event := make_event("a", "SUBMITTED", "05-01")] * 3,
    )
    assert warehouse.table("state", "distinct_event_ids").read().collect() == [
        (event["event_id"], 0)
    ]
    assert not list(Path(warehouse.root).glob("checkpoints/*/state"))


def test_late_event_merges_two_bursts(feed):
    def ingest_and_get_bursts(*minutes: int) -> list[tuple]:
        events = (
            make_event("a", "SUBMITTED", f"05-01 09:{minute:02d}") for minute in minutes
        )
        rows = feed(queries.stream_retry_bursts, *events)
        return sorted(
            (row.burst_start.minute, row.burst_end.minute, row.events) for row in rows
        )

    assert ingest_and_get_bursts(10, 11, 31, 32, 33) == [(31, 33, 3)]
    assert ingest_and_get_bursts(10) == [(10, 11, 3), (31, 33, 3)]
    assert ingest_and_get_bursts(21) == [(10, 33, 7)]
    assert ingest_and_get_bursts(0, 44) == [(0, 33, 8)]


def test_submission_verdict_updates_as_matching_records_arrive(feed, tmp_path):
    def ingest_and_get_verdict(row: dict, table=STATUS_EVENTS) -> str:
        return feed(queries.stream_submission_match, row, table=table)[0].verdict

    append_input_file(tmp_path, APPLICATIONS, [])
    assert ingest_and_get_verdict(make_event("a", "SUBMITTED", None)) == "NO_RECORD"
    assert (
        ingest_and_get_verdict(make_application("a", "05-01"), APPLICATIONS)
        == "UNTIMED"
    )
    assert ingest_and_get_verdict(make_event("a", "SUBMITTED", "05-01 00:06")) == "GAP"
    assert (
        ingest_and_get_verdict(make_event("a", "SUBMITTED", "05-01 00:05:59"))
        == "MATCHED"
    )


def test_deduplication_keeps_lowest_message_id_even_if_it_arrives_last(
    feed, tmp_path, warehouse
):
    def ingest_and_get_application_ids(*messages: dict) -> set[str]:
        rows = feed(queries.stream_ingest_and_refresh, *messages, table=MESSAGES)
        return {row.application_id for row in rows}

    existing_event = make_event("old", "SUBMITTED", "05-01")
    incorrect_event = make_event("wrong", "SUBMITTED", "07-01")
    append_input_file(tmp_path, STATUS_EVENTS, [existing_event, existing_event])
    conflicting_event = existing_event | {"application_id": "never"}
    assert ingest_and_get_application_ids(
        make_message(1, conflicting_event), make_message(9, incorrect_event)
    ) == {"old", "wrong"}
    corrected_event = incorrect_event | {"application_id": "right"}
    assert ingest_and_get_application_ids(
        make_message(2, corrected_event), make_message(3, None)
    ) == {"old", "right"}
    log = ContinuedLog(warehouse)
    assert sorted(row.application_id for row in log.read().collect()) == [
        "old",
        "old",
        "right",
    ]
    assert [row.message_id for row in log.dead_letters.read().collect()] == [3]


def test_decision_is_counted_once_after_crash_between_funnel_and_log_merges(
    feed, tmp_path, monkeypatch
):
    def ingest_and_get_decision_count(*messages: dict) -> int:
        return feed(queries.stream_ingest_and_refresh, *messages, table=MESSAGES)[
            0
        ].decision_count

    def fail_on_event_log_merge(table: Table, rows, key, **options):
        if key == ["event_id"]:
            raise RuntimeError("made to fail")
        return original_merge(table, rows, key, **options)

    original_merge = Table.merge
    appeal = make_event("a", "DECISIONED", "07-01", "APPROVED")
    append_input_file(
        tmp_path, STATUS_EVENTS, [make_event("a", "DECISIONED", "05-01", "DECLINED")]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to"
    ):
        patch.setattr(Table, "merge", fail_on_event_log_merge)
        ingest_and_get_decision_count(make_message(5, appeal))
    assert ingest_and_get_decision_count(make_message(6, appeal)) == 2
    assert ingest_and_get_decision_count(make_message(4, appeal)) == 2


def test_every_message_is_parsed_or_dead_lettered_with_payload(
    spark, hostile_dir, warehouse
):
    events_df = queries.stream_append_raw_events(spark, hostile_dir, warehouse.root)
    rejected_df = MESSAGES.read(spark, hostile_dir).join(
        events_df, "message_id", "left_anti"
    )
    dead_letters_df = warehouse.log("bus_dead_letters").read()
    assert_same_rows(dead_letters_df.drop("problem").collect(), rejected_df.collect())
    rejection_reasons = {row.problem for row in dead_letters_df.collect()}
    assert rejection_reasons == {
        "not_a_json_object",
        "field_is_not_text",
        "no_event_id",
        "invalid_time",
    }


def test_routing_keeps_every_row_exactly_once(spark, hostile_dir, warehouse):
    queries.stream_late_event_routing(spark, hostile_dir, warehouse.root)
    diverted_df = warehouse.log("diverted_events").read().drop("route")
    combined_df = warehouse.log("timely_events").read().union(diverted_df)
    assert_same_rows(
        combined_df.collect(), STATUS_EVENTS.read(spark, hostile_dir).collect()
    )


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path, warehouse):
    first_event = make_event("a", "submitted", "05-01")
    events_df = STATUS_EVENTS.watch(
        spark, append_input_file(tmp_path, STATUS_EVENTS, [first_event])
    )
    job = intake.deduplicate(events_df, warehouse)
    query = job.start(every="200 milliseconds")
    try:
        query.processAllAvailable()
        append_input_file(
            tmp_path, STATUS_EVENTS, [first_event, make_event("a", "EXPIRED", "05-20")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    rows = job.output.read().select("status", "status_at").collect()
    assert_same_rows(rows, [("SUBMITTED", at("05-01")), ("EXPIRED", at("05-20"))])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
