"""Built-in analysis queries. Each takes a session and a directory of input tables.

No prior build is required: models are computed on demand. Queries that write output use
`output_dir`, or a new scratch directory by default.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stagetrail.analyses import (
    attributes,
    conversion,
    durations,
    journeys,
    operations,
    outcomes,
    sketches,
    snapshots,
)
from stagetrail.analyses.reporting import publish_reports
from stagetrail.functions.json_fields import json_integer, json_string
from stagetrail.functions.text import lower_code
from stagetrail.lifecycle import VISIT_FUNNEL
from stagetrail.operators.facts import with_event_sequence
from stagetrail.operators.funnel import funnel_stages, furthest_stage
from stagetrail.operators.staging import clean_events
from stagetrail.plans.build import build
from stagetrail.plans.models import Models
from stagetrail.plans.queries import (
    decisions,
    build_application_progress,
    stage_applications,
    stage_status_events,
)
from stagetrail.session import materialize
from stagetrail.settings import (
    EXAMPLE_APPLICATION,
    FIRST_DAY,
    LAST_DAY,
    MONTH_CLOSES,
    PERIOD_CLOSE,
    STALE_DAYS,
    RunSettings,
)
from stagetrail.sources.raw import STATUS_EVENTS, WEB_EVENTS, RawTables
from stagetrail.sources.warehouse import Warehouse


def funnel_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute application counts per funnel stage and conversion rates between stages."""
    return conversion.conversion_rates(build_application_progress(spark, data_dir))


def cycle_time_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cycle times of funded applications by channel, slowest first."""
    return durations.cycle_times(build_application_progress(spark, data_dir))


def decline_reasons_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of final declines by reason."""
    return outcomes.decline_reasons(decisions(spark, data_dir))


def in_flight_applications(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = PERIOD_CLOSE,
    stale_days: float = STALE_DAYS,
) -> DataFrame:
    """Return open applications, longest inactive first, with stale ones flagged."""
    return operations.in_flight(
        build_application_progress(spark, data_dir, run_at, stale_days)
    )


def application_timeline_lookup(
    spark: SparkSession, data_dir: str, application_id: str = EXAMPLE_APPLICATION
) -> DataFrame:
    """Return all events for one application, using a single scan with predicate pushdown."""
    events = stage_status_events(spark, data_dir).where(
        col("application_id") == application_id
    )
    sequenced_events = with_event_sequence(materialize(events, "timeline")).rows()
    return operations.timeline(sequenced_events, application_id)


def mart_reporting_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Build the marts, publish the five standard reports from them, and summarise each."""
    warehouse = Warehouse.at(spark, output_dir)
    build(Models(RawTables.read(spark, data_dir), RunSettings(run_at)), warehouse)
    return publish_reports(warehouse)


def conversion_by_product_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel metrics by product and channel, with subtotals and a grand total."""
    return conversion.conversion_by_segment(build_application_progress(spark, data_dir))


def weekly_cohort_conversion(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_CLOSE
) -> DataFrame:
    """Count submissions per weekly cohort, and those decided and funded within fixed periods."""
    return conversion.weekly_cohorts(
        build_application_progress(spark, data_dir), run_at
    )


def time_to_funding_curve(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_CLOSE
) -> DataFrame:
    """Compute each channel's share funded by day N, among applications at least N days old."""
    return conversion.funding_curve(build_application_progress(spark, data_dir), run_at)


def monthly_funded_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funded loans by month and product category, with a running total of amounts."""
    models = Models(RawTables.read(spark, data_dir), RunSettings(PERIOD_CLOSE))
    return conversion.monthly_funded_volume(models.fct_applications)


def same_day_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same-day funding rate by approval week and channel."""
    return conversion.same_day_funding(build_application_progress(spark, data_dir))


def stage_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact step duration percentiles by channel to identify bottlenecks."""
    return durations.step_percentiles(build_application_progress(spark, data_dir))


def approx_cycle_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time-to-funding percentiles by channel."""
    return durations.approx_cycle_times(build_application_progress(spark, data_dir))


def appeal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count initial declines that were redecided, overturned and funded, by decline reason."""
    return outcomes.appeals(*_load_staged_tables(spark, data_dir))


def exit_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate withdrawn or expired applications and their amounts by channel and stage."""
    return outcomes.exits(build_application_progress(spark, data_dir))


def reapplication_after_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the applicant's next application after each decline and whether it was funded."""
    return outcomes.reapplications(build_application_progress(spark, data_dir))


def status_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the status history table, with one row per application and status interval."""
    intervals = journeys.status_intervals(stage_status_events(spark, data_dir))
    table = Warehouse.at(spark, output_dir).table("marts", "fct_status_intervals")
    return table.replace(intervals).read()


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and mean durations of status transitions for a flow chart."""
    return journeys.transition_counts(stage_status_events(spark, data_dir))


def journey_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications per funnel path."""
    return journeys.path_counts(*_load_staged_tables(spark, data_dir))


def eventual_funding_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of eventual funding from each state, including appeals."""
    return journeys.funding_probabilities(*_load_staged_tables(spark, data_dir))


def funnel_as_of(
    spark: SparkSession, data_dir: str, times: Sequence[datetime] = MONTH_CLOSES
) -> DataFrame:
    """Compute point-in-time status counts, both by event time and as known at the time."""
    events = clean_events(STATUS_EVENTS.read(spark, data_dir), keep=["loaded_at"])
    return snapshots.status_counts_at(events, times)


def daily_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count open and stale applications per status at the end of each day."""
    return snapshots.daily_backlog(
        stage_status_events(spark, data_dir), first_day, last_day
    )


def attribute_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract collateral, bureau score and referrer from each application's JSON attributes."""
    fields = {
        "is_json_object": col("attributes").isNotNull(),
        "collateral_type": json_string("attributes", "collateral_type"),
        "bureau_score": json_integer("attributes", "bureau_score"),
        "referrer_code": json_string("attributes", "referrer", "code"),
    }
    applications = stage_applications(spark, data_dir)
    return attributes.with_attributes(applications, fields).select(
        "application_id", *fields
    )


def attribute_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON attribute usage by product to identify keys worth promoting to columns."""
    return attributes.profile_attribute_keys(stage_applications(spark, data_dir))


def resubmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's root, its depth, and the size of its resubmission tree."""
    return attributes.resubmission_chains(stage_applications(spark, data_dir))


def request_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion per request rather than per attempt, grouped by number of attempts."""
    chains = resubmission_chains(spark, data_dir)
    return conversion.conversion_by_attempts(
        build_application_progress(spark, data_dir), chains
    )


def approx_distinct_applicants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct applicants by channel and period."""
    daily_sketches = sketches.daily_applicant_sketches(
        stage_applications(spark, data_dir)
    )
    table = Warehouse.at(spark, output_dir).table("marts", "daily_applicant_sketches")
    return sketches.estimate_distinct_applicants(table.replace(daily_sketches).read())


def approx_noisiest_applications(
    spark: SparkSession, data_dir: str, noisy_share: float = sketches.HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy-hitter applications in the event log and estimate their row counts."""
    return sketches.find_heavy_hitters(STATUS_EVENTS.read(spark, data_dir), noisy_share)


def user_event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the funnel model to web events to find each user's furthest stage per day."""
    web_events = WEB_EVENTS.read(spark, data_dir).withColumns(
        {"day": col("ts").cast("date"), "event_type": lower_code("event_type")}
    )
    return funnel_stages(web_events, VISIT_FUNNEL).select(
        *VISIT_FUNNEL.key,
        *(stage.first_at for stage in VISIT_FUNNEL.stages),
        furthest_stage(VISIT_FUNNEL).alias("furthest_stage_reached"),
        "current_type",
        "click_count",
    )


def _load_staged_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stage_applications(spark, data_dir), stage_status_events(spark, data_dir)
