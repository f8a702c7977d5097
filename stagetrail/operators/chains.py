"""Root resolution for parent-child hierarchies of any depth."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stagetrail.operators.joins import Lookup, fits_broadcast
from stagetrail.session import materialize, materialize_with_cleanup

# Broadcast joins need no shuffle, so run several pointer jumps before materializing the result.
_BROADCAST_JUMPS = 7


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Return the `root`, `depth` and `family_size` of each row in `nodes` (`id`, `parent`).

    IDs must be unique. A node whose parent is null or unknown is a root. All three columns are null
    for nodes whose parent links lead into a cycle.

    Uses pointer jumping, so a chain of n links takes at most log2(n) iterations, and only nodes
    with a parent are processed. Each iteration resolves at least one node of any unresolved chain;
    once an iteration resolves none, the remaining nodes must lead into cycles.
    """
    nodes = materialize(nodes.select("id", "parent"), "chain-nodes")
    candidate_links = nodes.where("parent is not null").selectExpr(
        "id", "parent as ancestor", "1L as depth", "false as done"
    )
    parent_ids = candidate_links.select("ancestor").distinct()
    known_parents = nodes.selectExpr("id as ancestor", "true as known").join(
        parent_ids, "ancestor", "left_semi"
    )
    can_broadcast = fits_broadcast(candidate_links)

    def look_up(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
        """Left-join a lookup with at most one row per candidate link. Any ancestor may be hot."""
        return Lookup(lookup, on, can_broadcast).attach(df, spread_by="id")

    links = (
        look_up(candidate_links, known_parents, "ancestor").where("known").drop("known")
    )
    jumps = _BROADCAST_JUMPS if can_broadcast else 1
    paths = materialize_with_cleanup(
        partial(_run_pointer_jumping, links, look_up, jumps), "paths"
    )
    descendants = paths.selectExpr(
        "id", "if(done, ancestor, null) as root", "if(done, depth, null) as depth"
    )
    family_sizes = descendants.groupBy("root").agg(expr("count(*) + 1 as family_size"))
    roots = nodes.join(paths, "id", "left_anti").selectExpr(
        "id", "id as root", "0L as depth"
    )
    return look_up(roots.unionByName(descendants), family_sizes, "root").selectExpr(
        "id",
        "root",
        "depth",
        "if(root is null, null, coalesce(family_size, 1)) as family_size",
    )


def _run_pointer_jumping(
    links: DataFrame,
    look_up: Callable[[DataFrame, DataFrame, str], DataFrame],
    jumps: int,
) -> DataFrame:
    paths = materialize(links, "paths")
    unresolved_count = paths.count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        next_hops = paths.selectExpr(
            "id as ancestor", "struct(ancestor, depth, done) as onward"
        )
        active_paths = paths.where("not done")
        for _ in range(jumps):
            active_paths = look_up(active_paths, next_hops, "ancestor").selectExpr(
                "id",
                "coalesce(onward.ancestor, ancestor) as ancestor",
                # Depth can only overflow on a cyclic path, where it is never reported.
                "try_add(depth, coalesce(onward.depth, 0)) as depth",
                "coalesce(onward.done, true) as done",
            )
        paths = materialize(paths.where("done").unionByName(active_paths), "paths")
        unresolved_count, previous_count = (
            paths.where("not done").count(),
            unresolved_count,
        )
    return paths
