"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from stagetrail.session import materialize, materialize_with_cleanup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Roots themselves get no row. The number of iterations is logarithmic in practice, even for
    chains. The neighbours of a high-degree node are only aggregated with `min` or joined, never
    collected into one row.
    """
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    return materialize_with_cleanup(partial(_contract_edges, oriented), "components")


def _contract_edges(edges: DataFrame) -> DataFrame:
    while True:
        edges = materialize(edges.where("node != root").distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour.

    Rebalancing leaves the next join no partitioning to preserve, so Spark can split skewed keys.
    """
    return edges.groupBy("node").agg(F.min("root").alias("lowest")).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if lower."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(root_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr("if(root = lowest, node, root) as node", "lowest as root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees.where("is_upper = 1 and n > 1").count() == 0
