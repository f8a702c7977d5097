"""Builds and refreshes with quality gates that validate each model before its dependents run.

A model is skipped if an upstream model failed an error-level check or was skipped. Its existing
table is then left unchanged, so dashboards keep showing the last good data. Warnings are
non-blocking.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from stagetrail.functions.times import timestamp_literal
from stagetrail.plans.models import Models
from stagetrail.plans.refresh import Refresh, TableUpdate, get_high_water_mark
from stagetrail.quality.checks import (
    ERROR,
    WARN,
    CheckedRun,
    AuditFailedError,
    run_table_checks,
)
from stagetrail.quality.suite import build_suite, store_report
from stagetrail.session import create_literal_df, run_concurrently, transient_scratch
from stagetrail.sources.warehouse import PUBLISHED_MODELS, Warehouse

PASSED, FAILED, SKIPPED = "PASSED", "FAILED", "SKIPPED"

# Models in build order, each mapped to the upstream models that must pass first. Models within
# a phase do not depend on each other.
BUILD_PHASES = (
    {"stg_applications": (), "stg_events": (), "stg_products": ()},
    {
        "int_occurrences": ("stg_events",),
        "fct_events": ("stg_events", "stg_applications"),
        "dim_products": ("stg_products",),
    },
    {"int_funnel_stages": ("int_occurrences",)},
    {"fct_applications": ("stg_applications", "stg_products", "int_funnel_stages")},
)

_MERGED_MODELS = ("int_funnel_stages", "fct_applications")
_OUTCOME_FIELDS = "model string, state string, error_checks bigint, warn_checks bigint"


def build_with_gates(models: Models, warehouse: Warehouse) -> CheckedRun:
    """Build, store and validate each model. Models that fail remain stored for inspection."""
    gates = _QualityGates(models, warehouse)

    def build_model(name: str) -> None:
        models.store(warehouse, name)
        gates.outcomes[name]["row_count"] = models[name].count()
        gates.judge(name, models[name])

    gates.pass_through(build_model)
    return gates.publish("build_report", gates.report("row_count bigint"))


@transient_scratch()
def refresh_with_gates(
    models: Models, warehouse: Warehouse, full_refresh: bool = False
) -> CheckedRun:
    """Run the scheduled refresh with all checks, and publish only the tables that pass.

    A merged table is validated in full, including rows that the run does not touch. If it fails,
    its high-water mark does not advance, so the first run after the data is fixed catches up. The
    check report is stored as well.
    """
    gates = _QualityGates(models, warehouse)
    refresh = Refresh(warehouse, models.settings, full_refresh, audit=gates.judge)
    states = funnel_update = None

    def publish_update(name: str, update: TableUpdate) -> TableUpdate:
        gates.outcomes[name]["rebuilt_rows"] = update.rows.count()
        return update.publish()

    def refresh_model(name: str) -> None:
        nonlocal states, funnel_update
        if name == "int_funnel_stages":
            states = refresh.states(models.raw.event_feed)
            funnel_update = publish_update(name, refresh.funnel_update(states))
        elif name == "fct_applications":
            publish_update(name, refresh.fact_update(models, states, funnel_update))
        elif name in PUBLISHED_MODELS:
            warehouse.model(name, partial(gates.judge, name)).replace(models[name])
        else:
            gates.judge(name, models[name])

    def record_table_stats(name: str) -> None:
        table = warehouse.model(name)
        outcome = gates.outcomes[name]
        outcome["published_rows"] = table.read().count() if table.exists() else 0
        outcome["mark"] = (
            get_high_water_mark(table)
            if name in _MERGED_MODELS and table.exists()
            else None
        )

    models.compute_once("int_occurrences")
    gates.pass_through(refresh_model)
    run_concurrently(
        warehouse.spark,
        *(partial(record_table_stats, name) for name in PUBLISHED_MODELS),
    )
    report = gates.report("rebuilt_rows bigint, mark string, published_rows bigint")
    report = report.withColumn("mark", col("mark").cast("timestamp_ntz"))
    run_at = timestamp_literal(models.settings.run_at).alias("run_at")
    return gates.publish("refresh_report", report.select(run_at, "*"))


class _QualityGates:
    """Tracks each model's outcome and the individual check results for one run."""

    def __init__(self, models: Models, warehouse: Warehouse) -> None:
        self._models, self._warehouse = models, warehouse
        self._suite = build_suite(models.settings.funnel)
        self._lines: list[Row] = []
        self.outcomes = {
            name: {"model": name, "state": SKIPPED}
            for phase in BUILD_PHASES
            for name in phase
        }

    def pass_through(self, build_model: Callable[[str], None]) -> None:
        """Call `build_model`, which must trigger `judge`, for each model whose parents passed."""

        def try_build(name: str) -> None:
            with suppress(AuditFailedError):
                build_model(name)

        for phase in BUILD_PHASES:
            ready = (
                name
                for name, parents in phase.items()
                if all(self.outcomes[parent]["state"] == PASSED for parent in parents)
            )
            run_concurrently(
                self._warehouse.spark, *(partial(try_build, name) for name in ready)
            )

    def judge(self, name: str, df: DataFrame) -> None:
        """Run the checks for model `name` on `df`, and raise `AuditFailedError` on any error."""
        check_results = run_table_checks(
            name, df, self._suite[name], self._models
        ).collect()
        self._lines.extend(check_results)
        result_counts = Counter(row.result for row in check_results)
        state = FAILED if result_counts[ERROR] else PASSED
        self.outcomes[name] |= {
            "state": state,
            "error_checks": result_counts[ERROR],
            "warn_checks": result_counts[WARN],
        }
        if result_counts[ERROR]:
            raise AuditFailedError(f"{name} fails {result_counts[ERROR]} error checks")

    def report(self, extra_fields: str) -> DataFrame:
        outcomes = list(self.outcomes.values())
        return create_literal_df(
            self._warehouse.spark, outcomes, f"{_OUTCOME_FIELDS}, {extra_fields}"
        )

    def publish(self, name: str, report: DataFrame) -> CheckedRun:
        check_run = store_report(self._lines, self._warehouse)
        table = self._warehouse.table("quality", name)
        stored = table.replace(report.coalesce(1), notes={"result": check_run.result})
        return CheckedRun(stored.read(), check_run.result, check_run.errors)
