"""Ingestion of CSV exports into typed raw tables, tracking the outcome of every line."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from stagetrail.operators.staging import deduplicate_by_rank
from stagetrail.plans.build import build
from stagetrail.plans.models import Models
from stagetrail.session import materialize, run_concurrently, transient_scratch
from stagetrail.settings import RunSettings
from stagetrail.sources.exports import (
    EXPORT_SCHEMAS,
    FILE_REFUSED,
    IS_DATA_LINE,
    parse_lines,
    parse_headers,
)
from stagetrail.sources.raw import RawTables
from stagetrail.sources.warehouse import Warehouse

_LINEAGE_COLUMNS = ("line_id", "file_name")
_FILE_KEY = ("target_table", "file_name")


@dataclass(frozen=True)
class LoadedExports:
    """Loaded tables by target, with line and file lineage, plus the rejected lines and files."""

    tables: dict[str, DataFrame]
    rejected: DataFrame
    refused_files: DataFrame | None = None


@transient_scratch()
def load_exports(
    lines: DataFrame,
    warehouse: Warehouse,
    targets: Collection[str] = tuple(EXPORT_SCHEMAS),
    by_header: bool = False,
) -> LoadedExports:
    """Overwrite the raw tables in `targets` with the valid lines, and quarantine the rest.

    Lines for any other table are also rejected. With `by_header`, columns are mapped by each file's
    header row, and extra columns are ignored. If a declared column is missing or duplicated in a
    header, all lines of that file are rejected, and the other files still load.
    """
    layouts = parse_headers(lines) if by_header else None

    def write_raw_table(name: str, df: DataFrame) -> DataFrame:
        return warehouse.table("raw", name).replace(df).read()

    def load_target(target: str) -> tuple[DataFrame, DataFrame]:
        parsed_df = parse_lines(lines, target, layouts)
        parsed_df = parsed_df.withColumn(
            "line_text", expr("nvl2(problem, line_text, null)")
        )
        parsed_df = materialize(parsed_df, "parsed-lines")
        valid_df = write_raw_table(
            target,
            parsed_df.where("problem is null").select(*_LINEAGE_COLUMNS, "record.*"),
        )
        return valid_df, parsed_df.where("problem is not null").drop("record")

    results = run_concurrently(
        warehouse.spark, *(partial(load_target, target) for target in targets)
    )
    valid_dfs, rejected_dfs = zip(*results, strict=True)
    unmatched_df = lines.where(IS_DATA_LINE).where(~col("target_table").isin(*targets))
    unmatched_df = unmatched_df.withColumn("problem", lit("unknown_table"))
    loaded = LoadedExports(
        dict(zip(targets, valid_dfs, strict=True)),
        write_raw_table(
            "rejected_lines", reduce(DataFrame.unionByName, rejected_dfs, unmatched_df)
        ),
    )
    if not by_header:
        return loaded
    rejected_files = layouts.where("faulty_names is not null").select(
        *_FILE_KEY, "faulty_names"
    )
    return replace(
        loaded, refused_files=write_raw_table("refused_files", rejected_files)
    )


def get_line_outcomes(loaded: LoadedExports) -> DataFrame:
    """Return the load outcome of each data line, with the stored values for loaded lines."""
    outcome_expr = (
        f"if(problem = '{FILE_REFUSED}', 'FILE_REFUSED', 'REJECTED') as outcome"
    )
    outcomes_df = loaded.rejected.selectExpr(
        *_LINEAGE_COLUMNS, "target_table", outcome_expr
    )
    for target, df in loaded.tables.items():
        labelled_df = df.withColumns(
            {"target_table": lit(target), "outcome": lit("LOADED")}
        )
        outcomes_df = outcomes_df.unionByName(labelled_df, allowMissingColumns=True)
    return outcomes_df


def summarize_file_loads(lines: DataFrame, loaded: LoadedExports) -> DataFrame:
    """Count each file's loaded rows, rejected rows, and null fields in the loaded rows."""
    metric_dfs = [
        lines.select(*_FILE_KEY),
        loaded.rejected.selectExpr(*_FILE_KEY, "1 as rejected_rows"),
    ]
    for target, df in loaded.tables.items():
        null_count_expr = " + ".join(
            f"int({name} is null)" for name in df.drop(*_LINEAGE_COLUMNS).columns
        )
        metric_dfs.append(
            df.selectExpr(
                f"'{target}' as target_table",
                "file_name",
                "1 as loaded_rows",
                f"{null_count_expr} as null_fields",
            )
        )
    count_cols = ("loaded_rows", "rejected_rows", "null_fields")
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs)
        .groupBy(*_FILE_KEY)
        .agg(*(expr(f"coalesce(sum({name}), 0) as {name}") for name in count_cols))
    )


def build_from_exports(
    loaded: LoadedExports, warehouse: Warehouse, settings: RunSettings
) -> Models:
    """Run the initial build of the marts from newly loaded exports.

    Exports do not guarantee unique keys, so `line_id` breaks ties: the first line of a duplicate
    application or product is kept, and among events with the same timestamp and id, the last line
    is treated as the latest.
    """
    tables = loaded.tables
    applications_with_id = tables["applications"].where("application_id is not null")
    raw = RawTables(
        applications=deduplicate_by_rank(
            applications_with_id, "application_id", "line_id"
        ),
        events=tables["status_events"],
        products=tables["products"],
        product_rank="line_id",
    )
    funnel = replace(
        settings.funnel, tie_breakers=(*settings.funnel.tie_breakers, "line_id")
    )
    return build(Models(raw, replace(settings, funnel=funnel)), warehouse)
