"""Test reports on six synthetic applications against manually calculated rows.

May 5, 2025 is a Monday.
"""

from __future__ import annotations

from datetime import date

import pytest

from stagetrail.catalog import QUERIES
from stagetrail.sources import raw
from tests.compare import assert_same_rows
from tests.samples import make_application, at, make_event, make_product, write_tables

SUB = "SUBMITTED"
UND = "UNDERWRITING"
DEC = "DECISIONED"
FUN = "FUNDED"
WIT = "WITHDRAWN"

APPLICATIONS = [
    make_application("paid", "05-05 09:00", attributes='{"term": 12, "note": null}'),
    make_application(
        "appeal", "05-06", requested_amount=2000, attributes='{"term": 1, "term": null}'
    ),
    make_application("refused", "05-12", applicant_id="kim"),
    make_application(
        "retry",
        "06-20",
        applicant_id="kim",
        requested_amount=None,
        attributes='{"resubmits": "refused"}',
    ),
    make_application(
        "left", "05-07", product_type=" Van_Loan", channel="Branch ", attributes="[]"
    ),
    make_application("silent", "05-08", product_type="van_loan", channel=None),
]
EVENTS = [
    make_event("paid", SUB, "05-05 09:00"),
    make_event("paid", UND, "05-05 10:00"),
    make_event("paid", "underwriting", "05-05 10:30", event_source="ledger"),
    make_event("paid", DEC, "05-06 10:00", "APPROVED"),
    make_event("paid", FUN, "05-06 16:00"),
    make_event("appeal", SUB, "05-06"),
    make_event("appeal", UND, "05-07"),
    make_event("appeal", DEC, "05-08", "DECLINED", "income"),
    make_event("appeal", DEC, "05-13", "APPROVED"),
    make_event("appeal", FUN, "05-15", loaded_at=at("06-21 12:00")),
    make_event("refused", SUB, "05-12"),
    *[make_event("refused", DEC, "05-20", "DECLINED", "INCOME", event_id="skips")] * 2,
    make_event("retry", SUB, "06-20"),
    make_event("retry", FUN, "06-21", event_id="undecided"),
    make_event("left", SUB, "05-07 08:59"),
    make_event("left", WIT, "05-30 09:01"),
    make_event("left", "EXPIRED", None),
]
VISITS = [
    {
        "event_id": event_id,
        "ts": at(event_time),
        "user_id": user_id,
        "event_type": event_type,
    }
    for event_id, (user_id, event_time, event_type) in enumerate(
        [
            (1, "05-05 09:00", "purchase"),
            (1, "05-05 10:00", " Click"),
            (1, "05-05 11:00", "click"),
            (1, "05-05 11:00", "error"),
            (1, "05-06", "error"),
            (None, "05-06", "view"),
        ]
    )
]


def day(text: str) -> date:
    return at(text).date()


def make_interval(
    application_id: str,
    interval_number: int,
    status: str,
    start: str,
    end=None,
    hours=None,
    events=1,
) -> tuple:
    return (
        application_id,
        interval_number,
        status,
        at(start),
        at(end),
        events,
        hours and hours * 3600,
    )


# Query name -> (keyword arguments, filter condition on the result, expected rows).
EXPECTED = {
    "conversion_by_product_channel": (
        {},
        "true",
        [
            ("product_channel", "bike_loan", "web", 4, 2, 3, 3, 3000, 0.75),
            ("product_channel", "van_loan", "branch", 1, 0, 0, 0, None, 0),
            ("product_channel", "van_loan", None, 1, 0, 0, 0, None, 0),
            ("product", "bike_loan", None, 4, 2, 3, 3, 3000, 0.75),
            ("product", "van_loan", None, 2, 0, 0, 0, None, 0),
            ("channel", None, "web", 4, 2, 3, 3, 3000, 0.75),
            ("channel", None, "branch", 1, 0, 0, 0, None, 0),
            ("channel", None, None, 1, 0, 0, 0, None, 0),
            ("total", None, None, 6, 2, 3, 3, 3000, 0.5),
        ],
    ),
    "weekly_cohort_conversion": (
        {},
        "true",
        [
            (day("05-05"), 3, 2, 1, 2, 2 / 3, True),
            (day("05-12"), 1, 0, 0, 0, 0, True),
            (day("06-16"), 1, 0, 1, 1, 1, False),
        ],
    ),
    "time_to_funding_curve": (
        {},
        "channel = 'web' and age_days in (1, 2, 8, 9, 11, 12) or age_days = 30",
        [
            *[("web", 1, 4, 1, 0.25), ("web", 2, 4, 2, 0.5), ("web", 8, 4, 2, 0.5)],
            *[
                ("web", 9, 4, 3, 0.75),
                ("web", 11, 4, 3, 0.75),
                ("web", 12, 3, 2, 2 / 3),
            ],
            *[("web", 30, 3, 2, 2 / 3), ("branch", 30, 1, 0, 0)],
        ],
    ),
    "monthly_funded_volume": (
        {},
        "true",
        [
            (day("05-01"), "unsecured", 2, 0, 3000, 3000),
            (day("06-01"), "unsecured", 1, 1, 0, 3000),
        ],
    ),
    "same_day_funding": (
        {},
        "true",
        [(day("05-05"), "web", 1, 1, 1, 1), (day("05-12"), "web", 1, 1, 0, 0)],
    ),
    "appeal_outcomes": ({}, "true", [("INCOME", 2, 1, 1, 1, 5 * 24)]),
    "exit_breakdown": ({}, "true", [("branch", WIT, SUB, 1, 1000, 23 * 24 + 1)]),
    "reapplication_after_decline": (
        {},
        "true",
        [("refused", "kim", at("05-20"), "retry", 31, True)],
    ),
    "status_intervals": (
        {},
        "application_id in ('paid', 'refused')",
        [
            make_interval("paid", 1, SUB, "05-05 09:00", "05-05 10:00", hours=1),
            make_interval(
                "paid", 2, UND, "05-05 10:00", "05-06 10:00", hours=24, events=2
            ),
            make_interval("paid", 3, DEC, "05-06 10:00", "05-06 16:00", hours=6),
            make_interval("paid", 4, FUN, "05-06 16:00"),
            make_interval("refused", 1, SUB, "05-12", "05-20", hours=8 * 24),
            make_interval("refused", 2, DEC, "05-20"),
        ],
    ),
    "status_transition_counts": (
        {},
        "true",
        [
            (SUB, UND, 2, 2, 2 / 5, (1 + 24) / 2 * 3600),
            (SUB, DEC, 1, 1, 1 / 5, 8 * 86400),
            (SUB, FUN, 1, 1, 1 / 5, 86400),
            (SUB, WIT, 1, 1, 1 / 5, 23 * 86400 + 120),
            (UND, UND, 1, 1, 1 / 3, 1800),
            (UND, DEC, 2, 2, 2 / 3, (23.5 + 24) / 2 * 3600),
            (DEC, DEC, 1, 1, 1 / 3, 5 * 86400),
            (DEC, FUN, 2, 2, 2 / 3, (6 + 48) / 2 * 3600),
        ],
    ),
    "eventual_funding_odds": (
        {},
        "true",
        [
            *[
                ("web", FUN, 3, 1),
                ("web", "APPROVED", 2, 1),
                ("web", "DECLINED", 2, 0.5),
            ],
            *[("web", UND, 2, 0.75), ("web", SUB, 4, (0.75 + 0.75 + 0.5 + 1) / 4)],
            *[("branch", SUB, 1, 0), ("branch", WIT, 1, 0)],
        ],
    ),
    "funnel_as_of": (
        {},
        "true",
        [
            *[
                (at("06-01"), FUN, 2, 1),
                (at("06-01"), DEC, 1, 2),
                (at("06-01"), WIT, 1, 1),
            ],
            *[
                (at("07-01"), FUN, 3, 3),
                (at("07-01"), DEC, 1, 1),
                (at("07-01"), WIT, 1, 1),
            ],
        ],
    ),
    "daily_backlog": (
        {},
        "month(day) = 5 and day(day) in (7, 8, 13, 20, 21, 30)",
        [
            *[
                (day("05-07"), SUB, 1, 0),
                (day("05-07"), UND, 1, 0),
                (day("05-08"), SUB, 1, 0),
            ],
            *[(day("05-13"), SUB, 2, 0), (day("05-13"), DEC, 1, 0)],
            *[(day("05-20"), SUB, 1, 0), (day("05-21"), SUB, 1, 1)],
        ],
    ),
    "attribute_key_profile": (
        {},
        "true",
        [
            ("bike_loan", "term", 2, 1, 0.5),
            ("bike_loan", "note", 1, 1, 0.25),
            ("bike_loan", "resubmits", 1, 0, 0.25),
        ],
    ),
    "retry_noise_by_source": (
        {},
        "status in ('UNDERWRITING', 'DECISIONED')",
        [
            ("portal", UND, 2, 0, 2, 0, 0),
            ("ledger", UND, 1, 0, 0, 1, 1),
            ("portal", DEC, 5, 1, 3, 1, 1),
        ],
    ),
    "high_water_mark_audit": (
        {"first_day": day("06-20"), "last_day": day("06-22")},
        "true",
        [
            (day("06-20"), at("05-30 09:01"), 1, 0, 0, False),
            (day("06-21"), at("06-20"), 2, 1, 1, False),
            (day("06-22"), at("06-21"), 0, 0, 0, False),
        ],
    ),
    "illegal_transitions": (
        {},
        "true",
        [
            ("skips", "refused", SUB, DEC, at("05-20")),
            ("undecided", "retry", SUB, FUN, at("06-21")),
        ],
    ),
    "user_event_funnel": (
        {},
        "true",
        [
            (
                1,
                day("05-05"),
                None,
                None,
                at("05-05 10:00"),
                at("05-05 09:00"),
                "purchase",
                "error",
                2,
            ),
            (1, day("05-06"), None, None, None, None, "UNKNOWN", "error", None),
        ],
    ),
    "application_current_status": (
        {},
        "application_id in ('left', 'refused', 'silent')",
        [("left", WIT, at("05-30 09:01"), 3), ("refused", DEC, at("05-20"), 3)],
    ),
    "replay_inflated_decisions": ({}, "true", [("refused", 2, 1, True)]),
    "request_conversion": ({}, "true", [(1, 4, 2, 0, 0.5), (2, 1, 1, 0, 1)]),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    tables = {
        raw.APPLICATIONS: APPLICATIONS,
        raw.STATUS_EVENTS: EVENTS,
        raw.PRODUCTS: [make_product()],
        raw.WEB_EVENTS: VISITS,
    }
    return write_tables(tmp_path_factory.mktemp("stories"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    kwargs, condition, expected = EXPECTED[name]
    assert_same_rows(
        QUERIES[name](spark, data_dir, **kwargs).where(condition).collect(), expected
    )


def test_build_from_valid_events_excludes_duplicates_and_null_timestamps(
    spark, data_dir, warehouse
):
    fact_df = QUERIES["build_from_valid_events"](spark, data_dir, warehouse.root)
    decisioned_df = fact_df.where("decision_count > 0").select(
        "application_id", "was_redecisioned"
    )
    assert dict(decisioned_df.collect()) == {
        "paid": False,
        "appeal": True,
        "refused": False,
    }
    assert warehouse.model("fct_events").read().count() == len(EVENTS) - 2
