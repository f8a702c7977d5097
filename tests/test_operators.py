"""Compare the skew-handling operators with naive Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from stagetrail.operators import histories
from stagetrail.operators.chains import resolve_roots
from stagetrail.operators.histories import TASK_ROWS_SETTING, SlicedWindow
from stagetrail.operators.joins import BROADCAST_SETTING, Lookup, fits_broadcast
from stagetrail.operators.percentiles import (
    histogram_percentile,
    build_cumulative_histogram,
    compute_exact_percentiles,
)
from stagetrail.session import create_literal_df, overridden
from tests.compare import assert_same_rows

FRACTIONS = {"lowest": 0.0, "middle": 0.5, "high": 0.99, "highest": 1.0}


def group_rows_by(rows: list[dict], key: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


@pytest.mark.parametrize("task_rows", [1, 150, 399, 10_000])
def test_sliced_window_matches_single_window_per_key(spark, task_rows):
    choice = random.Random(task_rows).choice
    rows = [
        {
            "key": choice(["hot", "hot", None, f"k{n % 40}"]),
            "n": n,
            "value": choice([None, None, n]),
        }
        for n in range(400)
    ]
    expected = []
    for partition in group_rows_by(rows, "key").values():
        values = [row["value"] for row in partition]
        for index, row in enumerate(partition):
            prev_value = next(
                (v for v in reversed(values[:index]) if v is not None), None
            )
            next_value = next((v for v in values[index + 1 :] if v is not None), None)
            expected.append(
                (*row.values(), index + 1, len(partition), prev_value, next_value)
            )
    df = create_literal_df(spark, rows, "key string, n int, value int")
    with overridden(spark, {TASK_ROWS_SETTING: str(task_rows)}):
        window = SlicedWindow.of(df, "key", ["n"]).with_measures(
            place=histories.position(),
            size=histories.length(),
            before=histories.previous_non_null("value"),
            after=histories.next_non_null("value"),
        )
    assert (window.long is None) == (task_rows > len(rows))
    assert_same_rows(window.rows().collect(), expected)


@pytest.mark.parametrize(
    "order", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_hot_key_row_numbering_is_distributed_across_tasks(spark, order):
    df = spark.range(20_000).selectExpr("'hot' as key", f"{order} as n")
    conf = {
        TASK_ROWS_SETTING: "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, conf):
        numbered_df = SlicedWindow.of(df, "key", ["n"]).numbered("place").rows()
        rows = numbered_df.select("place", spark_partition_id().alias("task")).collect()
    assert sorted(row.place for row in rows) == list(range(1, 20_001))
    assert max(Counter(row.task for row in rows).values()) < 6_000


@pytest.mark.parametrize("spread", [5, 10**6, 10**17])
def test_percentiles_match_numpy(spark, spread):
    rng = random.Random(spread)
    groups = ["many"] * 300 + [None] * 4 + ["single"]
    rows = [{"group": group, "value": rng.randint(-spread, spread)} for group in groups]
    expected = [
        (
            group,
            *np.quantile(
                [row["value"] for row in group_rows], list(FRACTIONS.values())
            ),
        )
        for group, group_rows in group_rows_by(rows, "group").items()
    ]
    df = create_literal_df(spark, rows, "group string, value bigint")
    percentile_exprs = [
        histogram_percentile("value", fraction) for fraction in FRACTIONS.values()
    ]
    histogram_df = build_cumulative_histogram(df, ["group"], "value")
    assert_same_rows(
        histogram_df.groupBy("group").agg(*percentile_exprs).collect(), expected
    )
    assert_same_rows(
        compute_exact_percentiles(df, ["group"], "value", FRACTIONS).collect(), expected
    )


def test_salted_lookup_matches_left_join(spark):
    df = spark.range(3000).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 50), 7) as key", "id"
    )
    lookup_df = spark.range(40).selectExpr("id as key", "id * id as square")
    joined_df = Lookup(lookup_df, "key", is_small=False).attach(df, spread_by="id")
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", "left").collect())


def test_broadcast_threshold_counts_bytes_not_rows(spark):
    with overridden(spark, {BROADCAST_SETTING: "10000"}):
        assert fits_broadcast(spark.range(10).selectExpr("string(id) as key"))
        assert not fits_broadcast(spark.range(10).selectExpr("repeat(id, 2000) as key"))


@pytest.mark.parametrize("broadcast_bytes", [0, 10**7])
def test_resolve_roots_matches_naive_parent_traversal(spark, broadcast_bytes):
    parents = {f"chain{n}": f"chain{n - 1}" for n in range(70)}
    parents |= {f"fan{n}": "chain3" for n in range(100)}
    parents |= {f"ring{n}": f"ring{(n + 1) % 8}" for n in range(8)}
    parents |= {"alone": None, "self": "self", "tail": "ring2", "tip": "tail"}

    def find_root(node: str) -> tuple:
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots = {node: find_root(node) for node in parents}
    tree_sizes = Counter(root for root, _ in roots.values() if root)
    nodes = [{"id": node, "parent": parent} for node, parent in parents.items()]
    with overridden(spark, {BROADCAST_SETTING: str(broadcast_bytes)}):
        resolved_df = resolve_roots(
            create_literal_df(spark, nodes, "id string, parent string")
        )
    expected = [
        (node, root, depth, tree_sizes.get(root))
        for node, (root, depth) in roots.items()
    ]
    assert_same_rows(resolved_df.collect(), expected)
