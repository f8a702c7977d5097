"""Read and parse CSV exports of the three raw tables, with one row per line of text."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from stagetrail.functions.csv_fields import (
    is_fully_parsed,
    field_text,
    parse_field,
    split_fields,
    unquote_sql,
)
from stagetrail.operators.histories import SlicedWindow, position
from stagetrail.operators.joins import Lookup
from stagetrail.session import materialize
from stagetrail.sources.raw import APPLICATION_FIELDS, EVENT_FIELDS, PRODUCT_FIELDS

# The schema of each export type, with fields in CSV column order.
EXPORT_SCHEMAS = {
    "applications": APPLICATION_FIELDS,
    "status_events": EVENT_FIELDS,
    "products": PRODUCT_FIELDS,
}

IS_DATA_LINE = "line_no <> 1 and line_text <> ''"
FILE_REFUSED = "file_refused"


def expected_field_names() -> Column:
    """Return the field names of a line's `target_table` in schema order, or null if unknown."""
    names = (
        when(col("target_table") == target, lit(StructType.fromDDL(schema).names))
        for target, schema in EXPORT_SCHEMAS.items()
    )
    return coalesce(*names)


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header and validate it against the expected schema.

    `field_count` is the number of header fields, and `places` holds the zero-based index of each
    expected field. `faulty_names` lists missing or duplicated expected fields, and is null if there
    are none. A header that is missing or has malformed quoting is treated as empty.
    """
    names = col("names")
    expected_names = expected_field_names()
    invalid_names = F.filter(
        expected_names, lambda name: size(names) - size(array_remove(names, name)) != 1
    )
    indices = transform(expected_names, lambda name: array_position(names, name) - 1)
    headers = (
        lines.selectExpr(
            "target_table", "file_name", "if(line_no = 1, line_text, null) as header"
        )
        .distinct()
        .groupBy("target_table", "file_name")
        .agg(F.min("header").alias("header"))
        .withColumn("names", split_fields("header"))
        .withColumn(
            "names", when(is_fully_parsed("names", "header"), names).otherwise(array())
        )
        .withColumn("names", expr(f"transform(names, name -> {unquote_sql('name')})"))
        .select(
            "target_table",
            "file_name",
            size(names).alias("field_count"),
            indices.alias("places"),
            nullif(array_join(invalid_names, ","), lit("")).alias("faulty_names"),
        )
    )
    return materialize(headers, "layouts")


def parse_lines(
    lines: DataFrame, target_table: str, headers: DataFrame | None = None
) -> DataFrame:
    """Parse one table's data lines into a typed `record` and a `problem` code (null if valid).

    Header and empty lines are skipped. Empty fields become null, and values are not trimmed. Fields
    are read in schema order, or at each file's positions if `parse_headers` output is provided.
    """
    fields = StructType.fromDDL(EXPORT_SCHEMAS[target_table]).fields
    data_lines = lines.where(col("target_table") == target_table).where(IS_DATA_LINE)
    indices, field_count, is_rejected = range(len(fields)), lit(len(fields)), lit(False)
    if headers is not None:
        table_headers = headers.where(col("target_table") == target_table).selectExpr(
            "file_name",
            "field_count",
            "faulty_names",
            *(f"places[{i}] as _at_{i}" for i in indices),
        )
        data_lines = Lookup.measured(table_headers, "file_name").attach(
            data_lines, spread_by="line_id"
        )
        indices, field_count = [f"int(_at_{i})" for i in indices], col("field_count")
        is_rejected = isnotnull("faulty_names")
    raw_values = {
        f"_{f.name}": field_text("_fields", i)
        for f, i in zip(fields, indices, strict=True)
    }
    record = struct(
        *(
            parse_field(f"_{field.name}", field.dataType).alias(field.name)
            for field in fields
        )
    )
    problem = (
        when(is_rejected, FILE_REFUSED)
        .when(~is_fully_parsed("_fields", "line_text"), "broken_quoting")
        .when(size("_fields") != field_count, "wrong_field_count")
    )
    for field in fields:
        if field.dataType != StringType():
            parse_failed = f"_{field.name} is not null and record.{field.name} is null"
            problem = problem.when(expr(parse_failed), f"invalid_{field.name}")
    # Wrapping the split in explode stops the optimizer from inlining it into downstream filters.
    return (
        data_lines.withColumn("_fields", explode(array(split_fields("line_text"))))
        .withColumns(raw_values)
        .withColumn("record", record)
        .select(*lines.columns, "record", problem.alias("problem"))
    )


def read_export_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read CSV files as export lines. `paths` maps a target table to a file, folder or glob.

    Large files are read in parallel splits. `line_id` is ordered by file name and line number.
    """
    table_dfs = (
        spark.read.text(path).select(
            lit(target_table).alias("target_table"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("_block"),
            monotonically_increasing_id().alias("_read_order"),
            col("value").alias("line_text"),
        )
        for target_table, path in paths.items()
    )
    lines = materialize(reduce(DataFrame.unionByName, table_dfs), "export-lines")
    preceding_files = Window.orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        lines.groupBy("file_name")
        .count()
        .select("file_name", F.sum("count").over(preceding_files).alias("_offset"))
    )
    return (
        SlicedWindow.of(lines, key="file_name", order=("_block", "_read_order"))
        .with_measures(line_no=position())
        .with_lookup(offsets)
        .rows()
        .withColumn("line_id", expr("coalesce(_offset, 0) + line_no"))
        .select("line_id", "target_table", "file_name", "line_no", "line_text")
    )
