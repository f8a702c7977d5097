from __future__ import annotations

from datetime import date, timedelta

import pytest

from stagetrail.quality import checks, volume
from stagetrail.session import create_literal_df

FIRST_DAY = date(2025, 1, 1)


@pytest.mark.parametrize(
    ("check", "failures", "result"),
    [
        (checks.not_null("n"), 2, "ERROR"),
        (checks.not_null("n", where="n > 0"), 0, "PASS"),
        (checks.unique("n"), 1, "ERROR"),
        (checks.unique("n", where="n < 5"), 0, "PASS"),
        (checks.accepted_values("string(n)", ["0", "1"], severity="warn"), 3, "WARN"),
        (checks.accepted_range("n", 0, 5), 0, "PASS"),
        (checks.accepted_range("n", 0, 5, inclusive=False), 4, "ERROR"),
        (checks.accepted_range("n", maximum=0), 4, "ERROR"),
        (checks.expression("positive", "n > 0"), 1, "ERROR"),
        (checks.relationships("n", to="parents", field="id"), 3, "ERROR"),
        (
            checks.singular("any_parent", lambda _, tables: tables["parents"]),
            2,
            "ERROR",
        ),
    ],
)
def test_each_check_type_reports_expected_failures(spark, check, failures, result):
    rows = [{"n": n} for n in (0, 1, 5, 5, 5, None, None)]
    tables = {
        "numbers": create_literal_df(spark, rows, "n bigint"),
        "parents": spark.range(2),
    }
    (report_row,) = checks.run_checks({"numbers": [check]}, tables).collect()
    assert (report_row.model, report_row.failures, report_row.result) == (
        "numbers",
        failures,
        result,
    )
    assert check.offenders(tables["numbers"], tables).isEmpty() == (failures == 0)


def test_invalid_check_definitions_are_rejected():
    with pytest.raises(ValueError, match="severity"):
        checks.not_null("n", severity="fatal")
    with pytest.raises(ValueError, match="minimum or a maximum"):
        checks.accepted_range("n")


def make_daily_rows(spark, volumes: list[int]):
    daily_counts = [
        {"day": FIRST_DAY + timedelta(days=n), "rows": count}
        for n, count in enumerate(volumes)
    ]
    counts_df = create_literal_df(spark, daily_counts, "day date, rows int")
    return counts_df.selectExpr("day", "explode(array_repeat('web', rows)) as channel")


def get_day_offsets(df) -> list[int]:
    return sorted((row.day - FIRST_DAY).days for row in df.collect())


@pytest.mark.parametrize(
    ("volumes", "flagged"),
    [
        ([9, 10, 11, 13], []),
        ([9, 10, 11, 14], [3]),
        ([9, 10, 11, 6], [3]),
        ([9, 10, 0, 0, 11, 14], [5]),
        ([10, 10, 10, 500], []),
        ([10, 500], []),
    ],
    ids=[
        "on the threshold",
        "above",
        "below",
        "gaps",
        "flat baseline",
        "one day of baseline",
    ],
)
def test_detects_volume_anomalies(spark, volumes, flagged):
    assert (
        get_day_offsets(
            volume.detect_volume_anomalies(make_daily_rows(spark, volumes), "day")
        )
        == flagged
    )


def test_fractional_threshold_is_compared_exactly(spark):
    df = make_daily_rows(spark, [10, 30, 20, 31])
    assert (
        get_day_offsets(volume.detect_volume_anomalies(df, "day", threshold=1.1)) == []
    )
    assert get_day_offsets(
        volume.detect_volume_anomalies(df, "day", threshold=1.09)
    ) == [3]


def test_only_robust_check_detects_masked_spike_and_zero_volume_day(spark):
    volumes = [19, 21] * 7 + [400, 60, 0, 20]
    df = make_daily_rows(spark, volumes)
    last_day = FIRST_DAY + timedelta(days=len(volumes) - 1)
    assert get_day_offsets(volume.detect_volume_anomalies(df, "day")) == [14]
    scored_df = volume.detect_robust_anomalies(df, "day", FIRST_DAY, last_day)
    assert get_day_offsets(scored_df.where("is_anomaly")) == [14, 15, 16]
    alerts = (
        volume.detect_channel_outages(df, "day", FIRST_DAY, last_day)
        .orderBy("day")
        .collect()
    )
    assert [(row.channel, row.alert) for row in alerts] == [
        ("web", "SPIKE"),
        ("web", "SILENT"),
    ]
