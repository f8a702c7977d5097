from __future__ import annotations

from collections import Counter

from stagetrail import plain_sql
from stagetrail.quality.queries import check_offenders
from stagetrail.sources import raw
from tests.compare import assert_same_rows, create_database
from tests.samples import make_application, make_event, make_product, write_tables


def test_failing_row_counts_per_check_match_sql_reference(spark, data_root):
    data_dir = data_root / "sf0.01"
    sql = plain_sql.expand_includes(
        "select model, check_type, subject, failures from $check_suite_run"
    )
    failures = Counter(
        {row[:3]: row[3] for row in create_database(data_dir).sql(sql).fetchall()}
    )
    assert (
        Counter(row[:3] for row in check_offenders(spark, str(data_dir)).collect())
        == +failures
    )


def test_failing_rows_are_stored_in_full_until_fixed(as_if_large, tmp_path, warehouse):
    def collect_failures(name: str, application: dict, *extra_events: dict) -> list:
        events = [make_event("a", "SUBMITTED", "05-01"), *extra_events]
        tables = {
            raw.APPLICATIONS: [application],
            raw.STATUS_EVENTS: events,
            raw.PRODUCTS: [make_product()],
        }
        data_dir = write_tables(tmp_path / name, tables)
        return check_offenders(as_if_large, data_dir, warehouse.root).collect()

    invalid_application = make_application(
        "a", "05-01 00:07", channel=" ", requested_amount=-5
    )
    orphan_event = make_event("ghost", "SUBMITTED", "05-01", event_id="twice")
    assert_same_rows(
        collect_failures("faulty", invalid_application, orphan_event, orphan_event),
        [
            ("stg_applications", "accepted_values", "channel", "error", "a", "", None),
            (
                "stg_applications",
                "accepted_range",
                "requested_amount",
                "error",
                "a",
                None,
                -5,
            ),
            ("stg_events", "unique", "event_id", "error", "twice", None, 2),
            (
                "stg_events",
                "relationships",
                "application_id",
                "error",
                "twice",
                "ghost",
                None,
            ),
            (
                "stg_events",
                "relationships",
                "application_id",
                "error",
                "twice",
                "ghost",
                None,
            ),
            ("int_occurrences", "singular", "created_at_gap", "warn", "a", None, -7),
            ("fct_events", "unique", "event_id", "error", "twice", None, 2),
        ],
    )
    stored_df = warehouse.table(
        "offenders", "stg_events_relationships_application_id"
    ).read()
    assert stored_df.first().event_source == "portal"
    assert collect_failures("mended", make_application("a")) == []
