from __future__ import annotations

import math

import numpy as np
import pytest

from stagetrail import plain_sql
from stagetrail.llm import queries, vector_search
from stagetrail.llm.vector_search import ApproximationFile, VectorIndex
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.samples import table


def brute_force(rows: list[tuple], k: int) -> list[tuple]:
    valid_rows = {
        (vec_id, tuple(vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for query_id, query in valid_rows:
        scores = (
            (sum(a * b for a, b in zip(query, v, strict=False)), vec_id)
            for vec_id, v in valid_rows
        )
        scores = [
            (-min(max(s, -(2**63)), 2**63 - 1), vec_id)
            for s, vec_id in scores
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def search(spark, element_type: str, rows: list[tuple], k: int) -> list:
    vectors_df = table(spark, f"vec_id long, embedding array<{element_type}>", rows)
    index = VectorIndex.build(vectors_df, bits=2, shard_values=1000)
    return index.top_k(vectors_df, k, block_values=2000).collect()


def test_nearest_vectors_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    result_df = queries.nearest_vectors(spark, str(data_dir))
    assert_matches_sql(result_df, plain_sql.statement("nearest_vectors"), data_dir)


def test_sharded_search_handles_ties_skew_and_edge_cases(spark):
    rows = list(
        enumerate(np.random.default_rng(1).integers(-3, 4, (140, 4)).tolist(), -20)
    )
    rows += [(vec_id, [3, 3, 3, 3]) for vec_id in range(200, 270)] + rows[:5]
    rows += [
        (None, [9] * 4),
        (300, None),
        (301, [1, None]),
        (302, []),
        (303, [5]),
        (304, [1] * 6),
    ]
    rows += [(305, [2**62] * 4), (306, [-(2**63), 0, 0, 1])]
    assert_same_rows(search(spark, "long", rows, 4), brute_force(rows, 4))


def test_handles_float_vectors_and_fewer_rows_than_k(spark):
    rows = [
        (1, [0.5, 1.0]),
        (2, [-1.0, 0.25]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 0.0]),
    ]
    assert_same_rows(
        search(spark, "double", rows, 5), [(1, 1, 2, -0.25), (2, 1, 1, -0.25)]
    )


@pytest.mark.parametrize("rows", [[], [(1, [])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert search(spark, "long", rows, 5) == []


def test_bounds_are_valid_and_prune_most_candidates(monkeypatch):
    vectors = np.random.default_rng(2).normal(0, 32, (4000, 64)).astype(np.int64)
    va_file = ApproximationFile.of(np.arange(4000), vectors, vector_search.CELL_BITS)
    for query, (lower, upper) in zip(
        vectors[:20], va_file.bounds(vectors[:20]), strict=True
    ):
        assert (lower <= vectors @ query).all() and (vectors @ query <= upper).all()

    read_counts = []
    monkeypatch.setattr(
        vector_search,
        "_inner_products",
        lambda v, q: read_counts.append(len(v)) or v @ q,
    )
    list(va_file.search(np.arange(20), vectors[:20], 5))
    assert sum(read_counts) < 0.03 * 20 * 4000
