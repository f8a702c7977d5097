from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagetrail import plain_sql
from stagetrail.llm import jaccard, queries
from stagetrail.llm.components import connected_components
from stagetrail.llm.jaccard import find_near_duplicates
from stagetrail.llm.shingles import JaccardSimilarity, find_similar_sets
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.samples import documents, table, words


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force(rows: list[tuple], similarity: JaccardSimilarity) -> list[tuple]:
    sets = [reference_shingles(text, similarity.words) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity.percent * len(
            sets[a] | sets[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    min_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        (rows[n][0], len(sets[n]), min_ids[n], degrees[n]) for n in range(len(rows))
    ]


def make_corpus() -> list[tuple]:
    """Build rows with clustered and chained near-duplicates, shared text, skew and edge cases."""
    rng = random.Random(1)

    def apply_edits(base: list[str], num_edits: int) -> list[str]:
        tokens = list(base)
        for _ in range(num_edits):
            tokens[(pos := rng.randrange(len(tokens))) : pos + 1] = words(
                rng.random(), rng.randrange(3)
            )
        return tokens

    texts = [apply_edits(words("crowd", 90), rng.randrange(4)) for _ in range(80)]
    texts += [words("chain", 400)[5 * n : 5 * n + 100] for n in range(40)]
    texts += [words("passage", 60) + words(n, rng.randrange(30)) for n in range(50)]
    texts += [rng.choices("ab", k=rng.randrange(9)) for _ in range(40)]
    texts += [words("long", 30_000), apply_edits(words("long", 30_000), 100)]
    texts = [" ".join(text) for text in texts] + ["hot text"] * 100
    texts += [None, None, "", " \n", "HOT\x0btext", "hot\u00a0text", "É", "é"]
    ids = rng.sample(range(-50, 900), len(texts))
    rows = list(zip(ids, texts, strict=True))
    return [
        *rows,
        *rows[:3],
        (None, texts[5]),
        (None, "on its own"),
        (None, "on its own"),
    ]


def test_near_duplicate_clusters_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    result_df = queries.near_copy_classes(spark, str(data_dir))
    assert_matches_sql(result_df, plain_sql.statement("near_copy_classes"), data_dir)


@pytest.mark.parametrize(
    ("session", "similarity", "layout"),
    [
        ("spark", JaccardSimilarity(), {}),
        (
            "as_if_large",
            JaccardSimilarity(2, 50),
            {"block_shingles": 3000, "counters": 300},
        ),
    ],
)
def test_clusters_and_deduplicated_rows_match_brute_force(
    request, session, similarity, layout
):
    input_df = documents(request.getfixturevalue(session), make_corpus())
    result = find_near_duplicates(input_df, similarity, **layout)
    expected = brute_force(make_corpus(), similarity)
    assert_same_rows(result.classes().collect(), expected)
    assert result.survivors().columns == input_df.columns
    assert_same_rows(
        result.survivors().select("doc_id").collect(), {(row[2],) for row in expected}
    )


def test_empty_input_returns_no_rows(spark):
    result = find_near_duplicates(documents(spark, []))
    assert result.classes().collect() == result.survivors().collect() == []


def test_prefix_extension_stops_before_frequent_shingle(spark):
    doc_freqs = {1: [2] * 28, 2: [2] * 23 + [5000] * 5}
    rows = [
        (node, i, i, n, 100, 20, 7)
        for node in doc_freqs
        for i, n in enumerate(doc_freqs[node])
    ]
    rows += [(3, i, i, 2, 100, 20, 7) for i in range(6)]
    schema = "node long, position int, shingle long, holders long, size int, slack int, most int"
    prefixes_df = jaccard._choose_prefixes(
        table(spark, schema, rows), jaccard.BLOCK_SHINGLES
    )
    assert {(row.node, row.demand) for row in prefixes_df.collect()} == {(1, 7), (2, 3)}


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 60), min_size=1),
    st.sets(st.integers(0, 60), max_size=5),
    st.integers(1, 100),
)
def test_search_is_exact_for_any_required_prefix_overlap(first, changes, percent):
    second = first ^ changes or first
    similarity = JaccardSimilarity(1, percent)
    sets = [np.array(sorted(shingles), np.uint64) for shingles in (first, second)]
    is_similar = 100 * len(first & second) >= percent * len(first | second)
    for min_overlap in range(1, similarity.most_matches(len(second)) + 1):
        assert (
            bool(list(find_similar_sets(sets, 1, {1: min_overlap}, similarity)))
            == is_similar
        )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((50, leaf) for leaf in range(40)),
        (7, 7),
    ]
    actual = connected_components(
        table(spark, "a long, b long", edges).select("a", "b")
    ).collect()
    assert dict(actual) == dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        [*range(1, 40), 50], 0
    )
