"""Compute and publish the standard reports from the stored marts."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from stagetrail.analyses import conversion, durations, operations, outcomes
from stagetrail.functions.text import quoted
from stagetrail.session import run_concurrently
from stagetrail.settings import EXAMPLE_APPLICATION
from stagetrail.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Report:
    """An analysis, a SQL aggregate counting the applications in its result, and its source mart."""

    analysis: Callable[[DataFrame], DataFrame]
    coverage: str
    mart: str = "fct_applications"


def get_standard_reports(
    application_id: str = EXAMPLE_APPLICATION,
) -> dict[str, Report]:
    """Return the standard reports keyed by name. `application_id` filters the timeline report."""
    return {
        "funnel_conversion_rates": Report(
            conversion.conversion_rates, "sum(submitted)"
        ),
        "cycle_time_by_channel": Report(
            durations.cycle_times, "sum(funded_applications)"
        ),
        "decline_reasons_breakdown": Report(
            outcomes.decline_reasons, "sum(declined_applications)"
        ),
        "in_flight_applications": Report(operations.in_flight, "count(*)"),
        "application_timeline_lookup": Report(
            partial(operations.timeline, application_id=application_id),
            "max(1L)",
            "fct_events",
        ),
    }


def publish_reports(
    warehouse: Warehouse,
    names: Iterable[str] = (),
    application_id: str = EXAMPLE_APPLICATION,
) -> DataFrame:
    """Overwrite the named reports (all by default) in the `reports` layer and return a summary."""
    reports = get_standard_reports(application_id)
    selected = list(dict.fromkeys(names)) or list(reports)
    if unknown := sorted(set(selected) - set(reports)):
        raise ValueError(
            f"no report is called {unknown[0]}; there are {', '.join(reports)}"
        )

    def publish(name: str) -> DataFrame:
        report = reports[name]
        result = report.analysis(warehouse.model(report.mart).read())
        published = warehouse.table("reports", name).replace(result).read()
        return published.selectExpr(
            f"{quoted(name)} as analysis",
            "count(*) as result_rows",
            f"coalesce({report.coverage}, 0) as applications",
        )

    summaries = run_concurrently(
        warehouse.spark, *(partial(publish, name) for name in selected)
    )
    return reduce(DataFrame.union, summaries)
