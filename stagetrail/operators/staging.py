"""Staging transforms for the raw tables: one output row per input row, with no validation.

`keep` lists metadata columns to pass through, such as `loaded_at`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, min_by, struct

from stagetrail.functions.text import lower_code, optional_upper_code, upper_code
from stagetrail.operators.joins import Lookup, fits_broadcast


def clean_applications(applications: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalise product and channel. Attributes stay as unparsed JSON until a key is needed."""
    return applications.select(
        "application_id",
        "applicant_id",
        lower_code("product_type").alias("product_type"),
        lower_code("channel").alias("channel"),
        "requested_amount",
        expr("cast(created_at as timestamp_ntz) as created_at"),
        expr("attributes as attributes_json"),
        *keep,
    )


def clean_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalise status, outcome and reason. Repeated events are handled downstream."""
    return events.select(
        "event_id",
        "application_id",
        upper_code("status").alias("status"),
        expr("cast(status_at as timestamp_ntz) as status_at"),
        optional_upper_code("decision_outcome").alias("decision_outcome"),
        optional_upper_code("decline_reason_code").alias("decline_reason_code"),
        "event_source",
        *keep,
    )


def clean_products(products: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalise the product key. Resulting duplicates are kept for the quality checks to report."""
    return products.select(
        lower_code("product_type").alias("product_type"),
        "product_name",
        "product_category",
        "min_amount",
        "max_amount",
        "is_active",
        *keep,
    )


def build_product_lookup(products: DataFrame, rank_col: str = "product_type") -> Lookup:
    """Build a lookup with one product per cleaned type, so joins cannot fan out applications.

    If several products share a cleaned type, the one with the lowest raw `rank_col` is kept.
    """
    cleaned_df = clean_products(
        products.withColumn("_rank", col(rank_col)), keep=["_rank"]
    )
    deduplicated_df = deduplicate_by_rank(cleaned_df, "product_type", "_rank").drop(
        "_rank"
    )
    return Lookup(deduplicated_df, "product_type", fits_broadcast(cleaned_df))


def deduplicate_by_rank(df: DataFrame, key_col: str, rank_col: str) -> DataFrame:
    """Return the row with the lowest `rank_col` for each key.

    Partial aggregation reduces hot keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name != key_col]
    deduplicated_df = df.groupBy(key_col).agg(
        min_by(struct(*value_cols), rank_col).alias("_winner")
    )
    return deduplicated_df.select(key_col, "_winner.*")
