"""Test what the reference SQL comparison misses: sort order, approximations and persisted output."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from stagetrail import plain_sql
from stagetrail.analyses import queries, sketches
from stagetrail.analyses.reporting import publish_reports, get_standard_reports
from stagetrail.catalog import QUERIES
from stagetrail.quality.quarantine import split_log
from stagetrail.sources.raw import APPLICATIONS, STATUS_EVENTS
from tests.compare import assert_matches_sql, create_database


@pytest.fixture(params=["given", "hostile"])
def data_dir(request, data_root, hostile_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "given" else hostile_dir


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    return create_database(data_dir).sql(plain_sql.expand_includes(sql)).fetchall()


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("cycle_time_by_channel", "avg_hours_submitted_to_funded", True),
        ("decline_reasons_breakdown", "declined_applications", True),
        ("in_flight_applications", "current_status_at", False),
        ("application_timeline_lookup", "event_sequence_number", False),
    ],
)
def test_reports_are_sorted_with_nulls_last(
    spark, hostile_dir, name, column, descending
):
    values = [row[column] for row in QUERIES[name](spark, hostile_dir).collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert (
        len(sorted_non_null) > 1 and values[: len(sorted_non_null)] == sorted_non_null
    )


def test_published_reports_match_reference_sql(spark, hostile_dir, warehouse):
    queries.mart_reporting_run(spark, hostile_dir, warehouse.root)
    for name in get_standard_reports():
        published_df = warehouse.table("reports", name).read()
        assert_matches_sql(published_df, plain_sql.statement(name), hostile_dir)
    summary_df = publish_reports(
        warehouse, ["application_timeline_lookup"], application_id="nobody"
    )
    assert summary_df.collect() == [("application_timeline_lookup", 0, 0)]
    with pytest.raises(ValueError, match="no report is called"):
        publish_reports(warehouse, ["profits"])


def test_quarantine_preserves_raw_values_and_cleans_valid_events(
    spark, hostile_dir, warehouse
):
    inputs = STATUS_EVENTS.read(spark, hostile_dir), APPLICATIONS.read(
        spark, hostile_dir
    )
    split = split_log(*inputs, warehouse)
    invalid_join = "join $quarantine_invalid_events using (event_id)"
    valid_sql = plain_sql.expand_includes(
        f"select distinct * from $clean_events anti {invalid_join}"
    )
    assert_matches_sql(split.valid, valid_sql, hostile_dir)
    raw_sql = plain_sql.expand_includes(
        f"select distinct * from raw_status_events semi {invalid_join}"
    )
    assert_matches_sql(split.quarantined.drop("failed_rules"), raw_sql, hostile_dir)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    hours_col = "hours_submitted_to_funded"
    sql = f"select channel, list({hours_col} order by {hours_col}) from $full_build where {hours_col} not null"
    exact_hours = dict(run_reference_sql(data_dir, f"{sql} group by channel"))
    estimates = queries.approx_cycle_time_percentiles(spark, data_dir).collect()
    assert {row.channel: row.applications for row in estimates} == {
        channel: len(values) for channel, values in exact_hours.items()
    }
    for channel, count, *percentiles in estimates:
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                exact_hours[channel][min_rank - 1]
                <= estimate
                <= exact_hours[channel][max_rank - 1]
            )


def test_approx_distinct_applicants_error_is_within_five_percent(spark, data_dir):
    applicants = defaultdict(list)
    sql = "select channel, created_at, applicant_id from $clean_applications"
    for channel, created_at, applicant_id in run_reference_sql(data_dir, sql):
        if created_at is not None and applicant_id is not None:
            applicants[channel, "all"].append(applicant_id)
            applicants[channel, f"{created_at:%Y-%m}"].append(applicant_id)
    estimates = queries.approx_distinct_applicants(spark, data_dir).collect()
    assert len(estimates) == len(applicants)
    for channel, period, count, estimate in estimates:
        assert count == len(applicants[channel, period])
        assert estimate == pytest.approx(
            len(set(applicants[channel, period])), rel=0.05, abs=2
        )


def assert_finds_heavy_hitters(events_df) -> None:
    exact_counts = dict(
        events_df.dropna(subset="application_id")
        .groupBy("application_id")
        .count()
        .collect()
    )
    total = sum(exact_counts.values())
    heavy_hitters = sketches.find_heavy_hitters(events_df).collect()
    expected_keys = {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    }
    assert expected_keys and expected_keys <= {
        row.application_id for row in heavy_hitters
    }
    for key, estimate, total_rows in heavy_hitters:
        assert total_rows == total and exact_counts[key] >= 0.003 * total
        assert estimate == pytest.approx(exact_counts[key], abs=0.002 * total)


def test_finds_heavy_hitters(spark, data_dir):
    assert_finds_heavy_hitters(STATUS_EVENTS.read(spark, data_dir))


@pytest.mark.parametrize(
    "key",
    [
        "if(id < 1500, -1, id)",
        "if(id >= 298500, -1, id)",
        "if(id % 200 = 0, -1, id)",
        "id % 200",
    ],
    ids=["first", "last", "spread", "all equal"],
)
def test_finds_heavy_hitters_regardless_of_row_order(spark, key):
    assert_finds_heavy_hitters(
        spark.range(300_000).selectExpr(f"string({key}) as application_id")
    )
