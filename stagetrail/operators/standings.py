"""End-of-day application status, represented as date intervals instead of daily rows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lead, lit

from stagetrail.functions.text import is_in_sql
from stagetrail.lifecycle import FUNDED, LOAN_FUNNEL


def get_open_intervals(
    events: DataFrame, time_col: str, first_day: date | None, last_day: date
) -> DataFrame:
    """Return the date intervals (`since` inclusive, `until` exclusive) when an application is open.

    Each has the `current_status`, `current_status_at` and `final_decision_outcome` in effect at the
    end of every day it covers. A cleaned event takes effect on the date of its `time_col`. Events
    are first aggregated to one row per application and day, so the period length bounds the window
    size even for hot keys. Without a `first_day`, the period starts with the event log.
    """
    terminal_statuses = [stage.status for stage in (FUNDED, *LOAN_FUNNEL.exits)]
    effective_date = col(time_col).cast("date")
    daily_df = (
        events.where(col("application_id").isNotNull() & (effective_date <= last_day))
        .groupBy(
            "application_id", greatest(effective_date, lit(first_day)).alias("since")
        )
        .agg(
            expr("max(struct(status_at, event_id, status)) as latest"),
            expr(
                "max(struct(status_at, event_id, decision_outcome))"
                " filter (where status = 'DECISIONED') as decision"
            ),
            expr(
                f"any({is_in_sql('status', terminal_statuses)} and status_at is not null) as ended"
            ),
        )
    )
    window = Window.partitionBy("application_id").orderBy("since")
    cumulative_state = {
        name: F.max(name).over(window) for name in ("latest", "decision", "ended")
    }
    interval_end = coalesce(
        lead("since").over(window), lit(last_day + timedelta(days=1))
    )
    return (
        daily_df.withColumns({**cumulative_state, "until": interval_end})
        .where("(ended or decision.decision_outcome = 'DECLINED') is not true")
        .selectExpr(
            "application_id",
            "since",
            "until",
            "latest.status as current_status",
            "latest.status_at as current_status_at",
            "decision.decision_outcome as final_decision_outcome",
        )
    )
