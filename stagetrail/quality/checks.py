"""Declarative data quality checks for any table, and functions to run them.

A check passes if it finds no violations. Every check accepts `severity` ("error" or "warn") and
`where`, a SQL predicate that filters the rows to check. Null values only violate `not_null`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stagetrail.functions.text import is_in_sql, quoted
from stagetrail.operators.joins import Lookup
from stagetrail.quality.volume import BASELINE_DAYS, THRESHOLD, detect_volume_anomalies
from stagetrail.session import materialize

PASS, WARN, ERROR = RESULTS = ("PASS", "WARN", "ERROR")


class AuditFailedError(RuntimeError):
    """Raised when a failed audit blocks a run from publishing a table."""


class TableProvider(Protocol):
    """An object that looks up tables by name, such as a dict or `Models`."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True, kw_only=True)
class Check:
    """Base class for checks. `measure` is optional SQL for the numeric value behind a violation."""

    check_type: str
    subject: str
    severity: str = "error"
    where: str = "true"
    measure: str = "null"

    def __post_init__(self) -> None:
        if self.severity not in ("error", "warn"):
            raise ValueError(
                f"severity must be 'error' or 'warn', not {self.severity!r}"
            )

    def offenders(self, df: DataFrame, tables: TableProvider) -> DataFrame:
        raise NotImplementedError

    def tally(self, df: DataFrame, tables: TableProvider) -> tuple[DataFrame, str]:
        """Return a DataFrame and the SQL aggregate over it that counts violations."""
        return self.offenders(df, tables), "count(*)"


@dataclass(frozen=True, kw_only=True)
class RowCheck(Check):
    """Evaluates each row independently, so all row checks on a table can share one scan."""

    must_hold: str

    @property
    def fails(self) -> str:
        return f"({self.where}) and not ({self.must_hold})"

    def offenders(self, df: DataFrame, tables: TableProvider) -> DataFrame:
        return df.where(self.fails)


@dataclass(frozen=True, kw_only=True)
class UniqueKeyCheck(Check):
    """Reports one violation per duplicated value in the `subject` column."""

    def offenders(self, df: DataFrame, tables: TableProvider) -> DataFrame:
        return _count_by(df.where(self.where), self.subject).where("n_records > 1")


@dataclass(frozen=True, kw_only=True)
class QueryCheck(Check):
    """Finds violations with a custom query over the checked table and any other tables."""

    find: Callable[[DataFrame, TableProvider], DataFrame]

    def offenders(self, df: DataFrame, tables: TableProvider) -> DataFrame:
        return self.find(df.where(self.where), tables)


@dataclass(frozen=True, kw_only=True)
class RelationshipCheck(Check):
    """Referential integrity check: each row's `subject` must exist in `field` of table `to`.

    Rows are counted per key before the join, so a skewed key is joined only once. If another table
    already has these counts, `counted_in` names that table and its count column.
    """

    to: str
    field: str
    counted_in: tuple[str, str] | None = None

    def offenders(self, df: DataFrame, tables: TableProvider) -> DataFrame:
        missing_keys = self._missing(df, tables).selectExpr(
            self.subject, "true as _is_missing"
        )
        lookup = Lookup.measured(materialize(missing_keys, "missing"), self.subject)
        flagged = lookup.attach(df.where(self.where), spread_by="*")
        return flagged.where("_is_missing").select(*df.columns)

    def tally(self, df: DataFrame, tables: TableProvider) -> tuple[DataFrame, str]:
        return self._missing(df, tables), "coalesce(sum(n_records), 0)"

    def _missing(self, df: DataFrame, tables: TableProvider) -> DataFrame:
        counts = _count_by(df.where(self.where), self.subject)
        if self.counted_in and self.where == "true":
            table_name, count_column = self.counted_in
            counts = _count_by(tables[table_name], self.subject, count_column)
        parent_keys = tables[self.to].select(col(self.field).alias(self.subject))
        return counts.join(parent_keys, self.subject, "left_anti")


Suite = Mapping[str, Sequence[Check]]


@dataclass(frozen=True)
class CheckedRun:
    """A run's stored report, its most severe result, and the names of failed error-level checks."""

    report: DataFrame
    result: str
    errors: Sequence[str] = ()

    @property
    def failed(self) -> bool:
        """Whether any error-level check failed. Warnings alone never fail a run."""
        return self.result == ERROR


def not_null(column: str, **options: str) -> Check:
    condition = f"{column} is not null"
    return RowCheck(
        check_type="not_null", subject=column, must_hold=condition, **options
    )


def accepted_values(column: str, values: Iterable[str], **options: str) -> Check:
    condition = is_in_sql(column, values)
    return RowCheck(
        check_type="accepted_values", subject=column, must_hold=condition, **options
    )


def accepted_range(
    column: str,
    minimum: float | None = None,
    maximum: float | None = None,
    inclusive: bool = True,
    **options: str,
) -> Check:
    bounds = {
        op: bound for op, bound in ((">", minimum), ("<", maximum)) if bound is not None
    }
    if not bounds:
        raise ValueError("a range needs a minimum or a maximum")
    or_equal = "=" if inclusive else ""
    condition = " and ".join(
        f"{column} {op}{or_equal} {bound}" for op, bound in bounds.items()
    )
    return RowCheck(
        check_type="accepted_range",
        subject=column,
        must_hold=condition,
        measure=column,
        **options,
    )


def expression(subject: str, condition: str, **options: str) -> Check:
    """Build a check that fails rows where the SQL condition is false. Null results pass."""
    return RowCheck(
        check_type="expression", subject=subject, must_hold=condition, **options
    )


def unique(column: str, **options: str) -> Check:
    return UniqueKeyCheck(
        check_type="unique", subject=column, measure="n_records", **options
    )


def relationships(
    column: str, to: str, field: str | None = None, **options: object
) -> Check:
    """Build a foreign key check that fails rows whose value is missing from table `to`."""
    return RelationshipCheck(
        check_type="relationships",
        subject=column,
        to=to,
        field=field or column,
        **options,
    )


def volume_anomaly(
    column: str,
    baseline_days: int = BASELINE_DAYS,
    threshold: float = THRESHOLD,
    **options: str,
) -> Check:
    """Build a check that flags days whose row count is an outlier against the trailing baseline."""

    def find_anomalies(df: DataFrame, _: TableProvider) -> DataFrame:
        return detect_volume_anomalies(df, column, baseline_days, threshold)

    return QueryCheck(
        check_type="volume_anomaly",
        subject=column,
        find=find_anomalies,
        measure="row_count",
        **options,
    )


def singular(
    subject: str,
    query_fn: Callable[[DataFrame, TableProvider], DataFrame],
    **options: str,
) -> Check:
    """Build a custom check where every row returned by `query_fn(df, tables)` is a violation."""
    return QueryCheck(check_type="singular", subject=subject, find=query_fn, **options)


def run_checks(suite: Suite, tables: TableProvider) -> DataFrame:
    """Return one row per check with its `failures` count and `result`.

    Builds a single lazy plan in which every check runs, even if others fail.
    """
    reports = (
        run_table_checks(model, tables[model], checks, tables)
        for model, checks in suite.items()
    )
    return reduce(DataFrame.union, reports)


def run_table_checks(
    model: str, df: DataFrame, checks: Sequence[Check], tables: TableProvider
) -> DataFrame:
    """Like `run_checks`, but for a single table. `df` does not need to be in `tables` yet."""
    scan_df, shared_aggregates = _build_shared_scan(df, checks)
    reports = (
        [_aggregate_check_results(scan_df, model, shared_aggregates)]
        if shared_aggregates
        else []
    )
    for check in checks:
        if check not in shared_aggregates:
            check_df, aggregate = check.tally(df, tables)
            reports.append(
                _aggregate_check_results(check_df, model, {check: aggregate})
            )
    result = F.expr(f"if(failures = 0, '{PASS}', upper(severity))")
    return reduce(DataFrame.union, reports).withColumn("result", result)


def get_worst_result(results: Iterable[str]) -> str:
    return max(results, key=RESULTS.index, default=PASS)


def _build_shared_scan(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, dict[Check, str]]:
    """Build one table scan and its aggregates for all row checks and the first uniqueness check."""
    count_exprs = {
        check: f"count_if({check.fails})"
        for check in checks
        if isinstance(check, RowCheck)
    }
    key_check = next(
        (check for check in checks if isinstance(check, UniqueKeyCheck)), None
    )
    if key_check is None:
        return df, count_exprs
    counts_by_key = df.groupBy(key_check.subject).agg(
        F.expr(
            f"count({key_check.subject}) filter (where {key_check.where}) as _copies"
        ),
        *(
            F.expr(f"{expr} as _failures_{i}")
            for i, expr in enumerate(count_exprs.values())
        ),
    )
    sum_exprs = {
        check: f"coalesce(sum(_failures_{i}), 0)" for i, check in enumerate(count_exprs)
    }
    return counts_by_key, {key_check: "count_if(_copies > 1)", **sum_exprs}


def _aggregate_check_results(
    df: DataFrame, model: str, aggregates: Mapping[Check, str]
) -> DataFrame:
    result_structs = ", ".join(f"""struct(
            {quoted(model)} as model,
            {quoted(check.check_type)} as check_type,
            {quoted(check.subject)} as subject,
            {quoted(check.severity)} as severity,
            {aggregate} as failures
        )""" for check, aggregate in aggregates.items())
    return df.selectExpr(f"array({result_structs}) as lines").selectExpr(
        "inline(lines)"
    )


def _count_by(df: DataFrame, column: str, count_expr: str = "1L") -> DataFrame:
    non_null_df = df.where(col(column).isNotNull())
    return non_null_df.groupBy(column).agg(F.expr(f"sum({count_expr}) as n_records"))
