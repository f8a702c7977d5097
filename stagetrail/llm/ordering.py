"""Global prefix sums that avoid shuffling the whole table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from stagetrail.session import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **value_cols: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each named expression. Ties are ordered arbitrarily.

    The table is range-partitioned on `order_by` and materialized. Each partition is summed
    independently, then offset by the totals of the preceding partitions. The offset table has one
    row per shuffle partition.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned.withColumns(value_cols), "ranges")

    def sum_preceding(name: str, window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(name).over(preceding_rows), lit(0))

    partition_totals = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = partition_totals.select(
        "_range",
        *(
            sum_preceding(name, Window.orderBy("_range")).alias(f"_{name}")
            for name in value_cols
        ),
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(
            {
                name: col(f"_{name}") + sum_preceding(name, partition_window)
                for name in value_cols
            }
        )
        .drop("_range", *(f"_{name}" for name in value_cols))
    )
