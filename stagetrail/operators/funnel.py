"""Aggregations of an event log to one row per entity, or per entity and status.

Each operator is a single aggregation of minima, maxima and counts. Partial aggregation runs before
the shuffle, so a hot key shuffles only one row per task, and the same code runs on a stream.
The latest event is the max of a struct of timestamp, tie-breakers and payload: nulls sort lowest in
a struct, and the selected event's null fields are preserved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from stagetrail.functions.text import quoted
from stagetrail.lifecycle import LOAN_FUNNEL, Funnel, Stage


def status_occurrences(events: DataFrame) -> DataFrame:
    """Aggregate cleaned events to one row per application and status.

    The earliest timestamp is the stage entry time. Details come from the latest event, which
    supersedes earlier ones, for example after an appeal.
    """
    detail_cols = ("decision_outcome", "decline_reason_code", "event_source")
    aggregated = events.groupBy("application_id", "status").agg(
        expr("min(status_at) as first_status_at"),
        expr("count(*) as occurrence_count"),
        expr(f"max({_build_ordering_struct(LOAN_FUNNEL, *detail_cols)}) as latest"),
    )
    return aggregated.selectExpr(
        "application_id",
        "status",
        "first_status_at",
        "latest.status_at as last_status_at",
        "occurrence_count",
        *(f"latest.{name} as latest_{name}" for name in detail_cols),
    )


def current_status(events: DataFrame, funnel: Funnel = LOAN_FUNNEL) -> DataFrame:
    """Return each entity's latest event of any status and its `event_count`, including repeats."""
    latest = expr(f"max({_build_ordering_struct(funnel, funnel.status)}) as _latest")
    return (
        _drop_null_keys(events, funnel)
        .groupBy(*funnel.key)
        .agg(latest, expr("count(*) as event_count"))
        .selectExpr(
            *funnel.key,
            f"_latest.{funnel.status} as {funnel.current_status}",
            f"_latest.{funnel.time} as {funnel.current_status_at}",
            "event_count",
        )
    )


def funnel_stages(events: DataFrame, funnel: Funnel = LOAN_FUNNEL) -> DataFrame:
    """Pivot cleaned events to one row per entity with its stage timestamps and current status.

    Events with a null key are ignored. Inconsistent histories are reported as is.
    """
    return funnel_state(events, funnel).selectExpr(*funnel.key, *funnel.columns)


def funnel_state(events: DataFrame, funnel: Funnel = LOAN_FUNNEL) -> DataFrame:
    """Return `funnel_stages` plus `event_count` and the latest events `combine_states` needs."""
    aggregates = (
        f"{agg.function}({agg.value}) filter (where {agg.condition}) as {agg.column}"
        for agg in _build_stage_aggregates(funnel)
    )
    return _aggregate_by_entity(_drop_null_keys(events, funnel), aggregates, funnel)


def combine_states(states: DataFrame, funnel: Funnel = LOAN_FUNNEL) -> DataFrame:
    """Merge partial `funnel_state` results into the full state without rereading events."""
    aggregates = (
        f"{agg.function}({agg.column}) as {agg.column}"
        for agg in _build_stage_aggregates(funnel)
    )
    return _aggregate_by_entity(states, aggregates, funnel)


def get_stage_entry_times(
    events: DataFrame, stage: Stage, funnel: Funnel = LOAN_FUNNEL
) -> DataFrame:
    """Return when each entity entered `stage`, shuffling only that stage's timestamped events."""
    return (
        _drop_null_keys(events, funnel)
        .where((col(funnel.status) == stage.status) & isnotnull(funnel.time))
        .groupBy(*funnel.key)
        .agg(F.min(funnel.time).alias(stage.first_at))
    )


def furthest_stage(funnel: Funnel = LOAN_FUNNEL) -> Column:
    """Return the last happy-path stage with a timestamp, regardless of the entity's outcome."""
    when_clauses = (
        f"when {stage.first_at} is not null then {quoted(stage.status)}"
        for stage in reversed(funnel.stages)
    )
    return expr(f"case {' '.join(when_clauses)} else 'UNKNOWN' end")


class _ConditionalAggregate(NamedTuple):
    """An output column that aggregates `value` over the events matching `condition`."""

    column: str
    function: str
    value: str
    condition: str = "true"


def _build_stage_aggregates(funnel: Funnel) -> Iterator[_ConditionalAggregate]:
    yield _ConditionalAggregate(
        "_latest", "max", _build_ordering_struct(funnel, funnel.status)
    )
    yield _ConditionalAggregate("event_count", "sum", "1L")
    for stage in funnel.stages + funnel.exits:
        in_stage = f"{funnel.status} = {quoted(stage.status)}"
        yield _ConditionalAggregate(stage.first_at, "min", funnel.time, in_stage)
        if stage.last_at:
            yield _ConditionalAggregate(stage.last_at, "max", funnel.time, in_stage)
        if stage.count:
            yield _ConditionalAggregate(stage.count, "sum", "1L", in_stage)
        if stage.latest:
            ordering_struct = _build_ordering_struct(
                funnel, *(field for _, field in stage.latest)
            )
            yield _ConditionalAggregate(
                f"_latest_{stage.label}", "max", ordering_struct, in_stage
            )


def _aggregate_by_entity(
    df: DataFrame, aggregates: Iterable[str], funnel: Funnel
) -> DataFrame:
    """Aggregate per entity and extract the output fields from the latest-event structs."""
    fields = [
        f"_latest.{funnel.status} as {funnel.current_status}",
        f"_latest.{funnel.time} as {funnel.current_status_at}",
    ]
    for stage in funnel.stages + funnel.exits:
        fields += [
            f"_latest_{stage.label}.{field} as {name}" for name, field in stage.latest
        ]
    return df.groupBy(*funnel.key).agg(*map(expr, aggregates)).selectExpr("*", *fields)


def _drop_null_keys(events: DataFrame, funnel: Funnel) -> DataFrame:
    return events.where(" and ".join(f"{name} is not null" for name in funnel.key))


def _build_ordering_struct(funnel: Funnel, *payload: str) -> str:
    return f"struct({', '.join((funnel.time, *funnel.tie_breakers, *payload))})"
