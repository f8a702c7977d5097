"""Quarantine events that would fail a build, so valid events can still be processed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from stagetrail.functions.text import concat_true_names, is_in_sql
from stagetrail.lifecycle import LOAN_FUNNEL, OUTCOMES, Funnel
from stagetrail.operators.joins import Lookup
from stagetrail.operators.staging import clean_events
from stagetrail.session import materialize, run_concurrently, transient_scratch
from stagetrail.sources.warehouse import Warehouse


@dataclass(frozen=True)
class QuarantineResult:
    """Deduplicated events, split into `valid` (cleaned) and `quarantined` (raw, with `failed_rules`)."""

    valid: DataFrame
    quarantined: DataFrame


@transient_scratch()
def split_log(
    raw_events: DataFrame,
    applications: DataFrame,
    warehouse: Warehouse,
    funnel: Funnel = LOAN_FUNNEL,
) -> QuarantineResult:
    """Validate raw events against error-level rules and write the valid and quarantined tables."""
    rules = {
        "no_application": "application_id is null",
        "unknown_application": "is_orphan",
        "no_status": "status is null",
        "bad_status": f"not {is_in_sql('status', funnel.statuses)}",
        "no_time": "status_at is null",
        "bad_outcome": f"not {is_in_sql('decision_outcome', OUTCOMES)}",
    }
    # There are usually few orphan IDs, so join events to those instead of to all applications.
    orphan_ids = (
        raw_events.where("application_id is not null")
        .select("application_id")
        .distinct()
        .join(applications, "application_id", "left_anti")
        .withColumn("is_orphan", lit(True))
    )
    lookup = Lookup.measured(materialize(orphan_ids, "orphans"), "application_id")
    # Duplicates share a salt, so drop them before a salted join. Otherwise deduplicate per output.
    events = raw_events if lookup.is_small else raw_events.distinct()
    cleaned = clean_events(
        events.withColumn("raw", struct("*")), keep=["loaded_at", "raw"]
    )
    flagged = lookup.attach(cleaned, spread_by="event_id")
    is_invalid = expr(f"({' or '.join(rules.values())}) is true")
    valid = flagged.where(~is_invalid).select(*raw_events.columns).distinct()
    failed_rules = concat_true_names(rules).alias("failed_rules")
    quarantined = flagged.where(is_invalid).select("raw.*", failed_rules).distinct()
    tables = run_concurrently(
        warehouse.spark,
        partial(warehouse.table("staging", "valid_events").replace, valid),
        partial(warehouse.table("quality", "quarantined_events").replace, quarantined),
    )
    return QuarantineResult(*(table.read() for table in tables))
