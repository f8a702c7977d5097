"""Evaluate the models against post-cutoff ground truth computed in plain SQL."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import array_repeat, explode, lit

from stagetrail import plain_sql
from stagetrail.analyses.journeys import STATES
from stagetrail.lifecycle import CHANNELS
from stagetrail.plans.queries import stage_applications
from stagetrail.predictions import queries
from stagetrail.predictions.at_submission import score_decline_risk
from stagetrail.predictions.forecast import forecast_volume
from stagetrail.predictions.oddities import WAIT_BUCKETS
from stagetrail.predictions.registry import load_model
from stagetrail.session import create_literal_df
from stagetrail.sources.raw import APPLICATIONS, STATUS_EVENTS
from tests.compare import assert_same_rows, create_database, index_rows_by
from tests.samples import (
    AdversarialDataset,
    make_application,
    at,
    make_event,
    write_tables,
)

BEFORE_MAY_SQL = """
    with raw_status_events as (from raw_status_events where loaded_at < '2025-05-01'),
    raw_applications as (from raw_applications where loaded_at < '2025-05-01')
"""
NEW_APPLICATIONS_SQL = """
    from $full_build
    semi join (from raw_applications where loaded_at >= '2025-05-01') using (application_id)
"""


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def run_query(data_dir: str, sql: str) -> pd.DataFrame:
    return create_database(data_dir).sql(plain_sql.expand_includes(sql)).df()


def join_ground_truth(scores_df, ground_truth_pdf: pd.DataFrame) -> pd.DataFrame:
    joined_pdf = scores_df.toPandas().merge(
        ground_truth_pdf, "outer", "application_id", validate="1:1", indicator=True
    )
    assert (joined_pdf._merge == "both").all()
    return joined_pdf


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_decline_risk_meets_auc_and_calibration_targets_on_holdout(spark, data_dir):
    scored_pdf = join_ground_truth(
        queries.decline_risk_model(spark, data_dir),
        run_query(data_dir, NEW_APPLICATIONS_SQL),
    )
    assert scored_pdf.decline_probability.between(0, 1).all()
    decided_pdf = scored_pdf[
        scored_pdf.final_decision_outcome.isin(["APPROVED", "DECLINED"])
    ]
    is_declined = decided_pdf.final_decision_outcome == "DECLINED"
    assert area_under_curve(decided_pdf.decline_probability, is_declined) >= 0.72
    assert decided_pdf.decline_probability.mean() == pytest.approx(
        is_declined.mean(), abs=0.05
    )


def test_time_to_funding_model_beats_median_baseline(spark, data_dir):
    scored_pdf = join_ground_truth(
        queries.time_to_funding_model(spark, data_dir),
        run_query(data_dir, NEW_APPLICATIONS_SQL),
    )
    assert scored_pdf.predicted_hours.between(0, 720).all()
    train_hours = run_query(
        data_dir, BEFORE_MAY_SQL + "from $full_build"
    ).hours_submitted_to_funded.dropna()
    funded_pdf = scored_pdf[
        scored_pdf.hours_submitted_to_funded.between(0, 720).fillna(False)
    ]
    actual_hours = funded_pdf.hours_submitted_to_funded
    baseline_mae = (
        (actual_hours - train_hours[train_hours.between(0, 720)].median()).abs().mean()
    )
    assert (
        actual_hours - funded_pdf.predicted_hours
    ).abs().mean() <= 0.9 * baseline_mae


def test_propensity_model_predicts_funding_of_open_applications(spark, data_dir):
    open_at_cutoff_sql = (
        BEFORE_MAY_SQL + "from $stream_fact_upsert where not is_terminal"
    )
    ground_truth_pdf = run_query(
        data_dir,
        f"from $full_build semi join ({open_at_cutoff_sql}) using (application_id)",
    )
    scored_pdf = join_ground_truth(
        queries.funding_propensity_model(spark, data_dir), ground_truth_pdf
    )
    assert scored_pdf.funding_probability.between(0, 1).all()
    assert (
        area_under_curve(scored_pdf.funding_probability, scored_pdf.is_funded) >= 0.88
    )
    assert (
        (scored_pdf.funding_probability - scored_pdf.is_funded) ** 2
    ).mean() < scored_pdf.is_funded.var(ddof=0)


def test_forecast_is_within_tolerance_of_june_actuals(spark, data_dir):
    sql = "select channel, submitted_at::date, count(*) from $full_build group by all"
    volumes = create_database(data_dir).sql(plain_sql.expand_includes(sql)).fetchall()
    actual = {row[:2]: row[2] for row in volumes}
    forecast = {
        row[:2]: row[2]
        for row in queries.daily_volume_forecast(spark, data_dir).collect()
    }
    assert len(forecast) == 4 * 28
    error = sum(abs(volume - actual.get(key, 0)) for key, volume in forecast.items())
    assert error <= 0.14 * sum(actual.get(key, 0) for key in forecast)


def test_forecast_ignores_spikes_outages_and_days_before_channel_launch(spark):
    first_day = date(2025, 6, 2)
    history = [first_day - timedelta(days=offset) for offset in range(1, 43)]
    volumes = {day: 50 if day.weekday() >= 5 else 100 for day in history}
    volumes |= {history[3]: 900, history[10]: 0, history[11]: 0, date(1970, 1, 1): 1}
    counts = [{"day": day, "volume": volume} for day, volume in volumes.items()]
    df = create_literal_df(spark, counts, "day date, volume int").select(
        "day", explode(array_repeat(lit("web"), "volume")).alias("channel")
    )
    for row in forecast_volume(
        df, "day", first_day, channels=["web", "branch"]
    ).collect():
        baseline = 50 if row.day.weekday() >= 5 else 100
        assert row.forecast == pytest.approx(baseline if row.channel == "web" else 0)


@pytest.mark.parametrize(
    ("query", "cutoff"),
    [
        (queries.decline_risk_model, "05-01"),
        (queries.time_to_funding_model, "05-01"),
        (queries.funding_propensity_model, "05-01"),
        (queries.daily_volume_forecast, "06-01"),
    ],
)
def test_adversarial_rows_get_finite_scores_without_data_leakage(
    spark, tmp_path, query, cutoff
):
    tables = AdversarialDataset(seed=5).tables()
    pre_cutoff_events = [
        row for row in tables[STATUS_EVENTS] if row["loaded_at"] < at(cutoff)
    ]
    scores = query(spark, write_tables(tmp_path / "all", tables)).collect()
    pre_cutoff_scores_df = query(
        spark,
        write_tables(tmp_path / "earlier", tables | {STATUS_EVENTS: pre_cutoff_events}),
    )
    assert scores and all(math.isfinite(row[-1]) and row[-1] >= 0 for row in scores)
    assert_same_rows(scores, pre_cutoff_scores_df.collect())


@pytest.mark.parametrize(
    "query", [queries.funding_propensity_model, queries.daily_volume_forecast]
)
def test_first_week_of_long_history_affects_predictions(spark, tmp_path, query):
    def predict(first_week_count: int) -> list[float]:
        days = ["01-02"] * first_week_count + ["02-06", "03-06", "04-03", "04-24"]
        events = [make_event(f"a{n}", "SUBMITTED", day) for n, day in enumerate(days)]
        events += [
            make_event(f"a{n}", "FUNDED", "01-05") for n in range(first_week_count)
        ]
        applications = [make_application(f"a{n}", day) for n, day in enumerate(days)]
        input_dir = write_tables(
            tmp_path / str(first_week_count),
            {APPLICATIONS: applications, STATUS_EVENTS: events},
        )
        return sorted(row[-1] for row in query(spark, input_dir).collect())

    assert predict(1) != pytest.approx(predict(3))


def test_saved_model_predicts_even_odds_without_training_data(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path, {APPLICATIONS: [make_application("new", "05-02")]}
    )
    (prediction,) = queries.decline_risk_model(
        spark, data_dir, warehouse.root
    ).collect()
    assert prediction.decline_probability == pytest.approx(0.5)
    saved_model = load_model(warehouse, "decline_risk")
    assert score_decline_risk(
        saved_model, stage_applications(spark, data_dir)
    ).collect() == [prediction]


def test_anomalous_journeys_rank_first_and_repeated_events_do_not_skew_baseline(
    spark, tmp_path
):
    def make_journey(
        app_id: str, decided_at: str = "05-03", funded_at: str = "05-04 09:00"
    ) -> list[dict]:
        return [
            make_event(app_id, "SUBMITTED", "05-01"),
            make_event(app_id, "UNDERWRITING", "05-01 03:00"),
            make_event(app_id, "DECISIONED", decided_at, "APPROVED"),
            make_event(app_id, "FUNDED", funded_at),
        ]

    normal_ids = [f"usual-{number}" for number in range(60)]
    events = [row for app_id in (*normal_ids, "flood") for row in make_journey(app_id)]
    events += [make_event("flood", "UNDERWRITING", "05-01 03:00") for _ in range(500)]
    events += make_journey(
        "hasty", decided_at="05-01 03:00:10", funded_at="05-01 03:00:20"
    )
    events += make_journey("backwards", funded_at="05-02")
    events += [
        *make_journey("unknown"),
        make_event("unknown", "ARCHIVED", "05-02"),
        *make_journey("gap"),
    ]
    events += [
        *make_journey("illegal"),
        make_event("illegal", "SUBMITTED", "05-02"),
        *make_journey("replayed") * 2,
    ]
    invalid_ids = {"backwards", "unknown", "illegal", "replayed"}
    applications = [
        make_application(app_id)
        for app_id in (*normal_ids, "flood", "hasty", *invalid_ids)
    ]
    applications += [make_application("gap", "04-30")]
    data_dir = write_tables(
        tmp_path, {APPLICATIONS: applications, STATUS_EVENTS: events}
    )
    ranking = index_rows_by(
        queries.unusual_journey_scores(spark, data_dir), "application_id"
    )
    *anomalies, normal_row = list(ranking.values())[:3]
    assert {row.application_id for row in anomalies} == {
        "flood",
        "hasty",
    } and normal_row.score == 0
    assert ranking["flood"].oddest_step == "UNDERWRITING>UNDERWRITING at once"
    flagged_ids = {app_id for app_id, row in ranking.items() if row.fails_a_check}
    assert set(list(ranking)[-5:]) == flagged_ids == {*invalid_ids, "gap"}


def test_journey_scores_match_python_reference(spark, hostile_dir):
    sql = """
        select distinct application_id, status_at, event_id, channel, status, decision_outcome
        from $clean_events join $clean_applications using (application_id)
        where status_at is not null
        order by all
    """
    transition_counts, last_seen = Counter(), {}
    for app_id, event_time, _, channel, status, outcome in run_query(
        hostile_dir, sql
    ).itertuples(index=False):
        state = outcome if status == "DECISIONED" else status
        state = state if state in STATES else "OTHER"
        prev_state, prev_time = last_seen.get(app_id, ("START", event_time))
        wait_bucket = bisect_right(
            list(WAIT_BUCKETS.values()), (event_time - prev_time).total_seconds()
        )
        transition_counts[
            app_id,
            (channel if channel in CHANNELS else "other", prev_state),
            (state, wait_bucket),
        ] += 1
        last_seen[app_id] = state, event_time
    app_counts = defaultdict(Counter)
    for _, context, transition in transition_counts:
        app_counts[context][transition] += 1
    expected = Counter()
    for (app_id, context, transition), count in transition_counts.items():
        probabilities = {
            key: n / app_counts[context].total()
            for key, n in app_counts[context].items()
        }
        entropy = -sum(p * math.log2(p) for p in probabilities.values())
        expected[app_id] += max(-math.log2(probabilities[transition]) - entropy, 0) * (
            1 + math.log2(count)
        )
    scores_df = queries.unusual_journey_scores(spark, hostile_dir).select(
        "application_id", "score"
    )
    assert dict(scores_df.collect()) == pytest.approx(dict(expected), abs=1e-3)
