"""Parse and analyse the free-form JSON attributes of cleaned applications."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, to_json, when

from stagetrail.functions.json_fields import (
    json_members,
    json_string,
    may_have_key,
    with_json_object,
)
from stagetrail.functions.ratios import safe_ratio
from stagetrail.operators.chains import resolve_roots
from stagetrail.operators.joins import Lookup
from stagetrail.session import materialize


def with_attributes(applications: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Add the columns in `fields`, which can reference the parsed JSON as `attributes`.

    `attributes` is null unless the text is a valid JSON object. It is parsed once for all fields.
    """
    parsed = with_json_object(applications, "attributes_json", "attributes")
    return parsed.withColumns(dict(fields)).drop("attributes")


def profile_attribute_keys(applications: DataFrame) -> DataFrame:
    """Count the valid JSON objects containing each top-level key, per product."""
    counts = (
        with_attributes(applications, {"entries": json_members("attributes")})
        .where("entries is not null")
        .selectExpr(
            "product_type", "posexplode_outer(entries) as (nth, attribute_key, value)"
        )
        .groupBy("product_type", "attribute_key")
        .agg(
            expr("count(*) as applications"),
            expr("count_if(is_variant_null(value)) as null_values"),
            # Count each document once: on its first key, or on the null key if it is empty.
            expr("count_if(coalesce(nth, 0) = 0) as documents"),
        )
    )
    # Key cardinality per product is unbounded, so join the totals instead of using a window.
    counts = materialize(
        counts.withColumn("product", to_json(struct("product_type"))), "keys"
    )
    totals = counts.groupBy("product").agg(F.sum("documents").alias("documents"))
    key_counts = counts.where("attribute_key is not null").drop("documents")
    return (
        Lookup.measured(totals, "product")
        .attach(key_counts, spread_by="attribute_key")
        .withColumn("share", safe_ratio("applications", "documents"))
        .drop("product", "documents")
    )


def resubmission_chains(applications: DataFrame) -> DataFrame:
    """Resolve each application to its root (first attempt) through the `resubmits` attribute."""
    candidate_json = when(
        may_have_key("attributes_json", "resubmits"), col("attributes_json")
    )
    candidates = applications.withColumn("attributes_json", candidate_json)
    edges = with_attributes(
        candidates, {"parent": json_string("attributes", "resubmits")}
    )
    return resolve_roots(edges.withColumnRenamed("application_id", "id")).selectExpr(
        "id as application_id",
        "root as root_application_id",
        "depth",
        "family_size",
        "root is null as is_circular",
    )
