from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from stagetrail.llm.mixing import plan_mix
from tests.compare import assert_same_rows
from tests.llm.samples import table

SCHEMA = "doc_id long, text string, source string"
BLOCK, SHARD = 16, 10
CAPPED_SOURCES = ("B", "void", "é", "ü", None)


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = ["B"] * 4 + ["a"] * 30 + ["hot"] * 90 + ["é"] * 9 + [None] * 20
    rows = [
        (doc_id, "w\t" * rng.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (900, None, "a"),
        (901, " \n", "void"),
        (None, "no\u00a0id", "a"),
        (902, "w " * 900, "a"),
    ]
    return rows + edge_cases + rows[40:42] * 3 + [(903, "tiny", "ü")]


def size(text: str | None) -> int:
    return len((text or "").encode().split())


def expected_targets(rows: list[tuple]) -> dict:
    """Allocate words by source weight, repeatedly redistributing the excess from capped sources."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not over_cap:
            return {
                source: capped.get(source, weights[source] * scale)
                for source in sources
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(
        table(spark, SCHEMA, make_corpus()),
        (5, 2, 1),
        block_words=BLOCK,
        shard_blocks=SHARD,
    )


@pytest.fixture(scope="module")
def amounts(mix):
    return mix.amounts().collect()


def test_each_source_is_within_one_block_of_capped_target(amounts):
    targets = expected_targets(make_corpus())
    sampled = Counter()
    assert_same_rows(
        [(r.doc_id, r.size) for r in amounts],
        [(r[0], size(r[1])) for r in make_corpus()],
    )
    for row in amounts:
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 3 * row.size
        )
        sampled[row.source] += row.taken
    assert all(
        abs(sampled[source] - target) <= BLOCK for source, target in targets.items()
    )
    assert all(
        row.taken == 3 * row.size for row in amounts if row.source in CAPPED_SOURCES
    )


def test_quotas_match_sequential_sainte_lague_allocation(mix, amounts):
    max_blocks = {row.source: math.ceil(3 * row.source_size / BLOCK) for row in amounts}
    targets = expected_targets(make_corpus()) | {
        row.source: row.target / BLOCK for row in amounts
    }
    targets |= {source: max_blocks[source] for source in CAPPED_SOURCES}
    allocated, quotas = Counter(), Counter()
    for block_index in range(round(sum(targets.values()))):
        eligible = [
            source for source in targets if allocated[source] < max_blocks[source]
        ]
        selected = max(
            eligible, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        allocated[selected] += 1
        quotas[block_index // SHARD, selected] += 1
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas.collect()
    } == quotas


def test_placements_pack_all_sampled_words_into_blocks(mix, amounts):
    blocks = Counter()
    placed = Counter()
    sampled = Counter()
    for placement in mix.placements().collect():
        blocks[placement.shard, placement.source, placement.block] += placement.words
        placed[placement.doc_id] += placement.words
    for row in amounts:
        sampled[row.doc_id] += row.taken
    underfilled = Counter(
        source for (_, source, _), words in blocks.items() if words != BLOCK
    )
    assert (
        underfilled <= Counter(CAPPED_SOURCES)
        and max(blocks.values()) == BLOCK
        and placed == +sampled
    )


def test_whole_document_counts_match_rounded_sampling_ratio(mix, amounts):
    result_df = mix.whole_documents()
    expected = Counter()
    for row in amounts:
        expected[row.doc_id] += row.size and int(row.taken / row.size + 0.5)
    assert result_df.columns == mix.documents.columns
    assert Counter(row.doc_id for row in result_df.collect()) == +expected


def test_mix_is_independent_of_row_order_and_partitioning(as_if_large, amounts):
    input_df = table(as_if_large, SCHEMA, make_corpus()[::-1]).repartition(3)
    assert_same_rows(
        plan_mix(input_df, (5, 2, 1), block_words=BLOCK).amounts().collect(), amounts
    )


def test_named_weights_exclude_unlisted_sources(spark):
    input_df = table(
        spark, SCHEMA, [(1, "a b c d", "kept"), (2, "a b c d e f", "other")]
    )
    result_df = (
        plan_mix(input_df, {"kept": 0.5}, share=0.7).amounts().select("doc_id", "taken")
    )
    assert_same_rows(result_df.collect(), [(1, 7), (2, 0)])


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = plan_mix(table(spark, SCHEMA, rows), (1,))
    assert_same_rows(mix.amounts().collect(), [(1, 0, 0, 0.0, 0, None)] * len(rows))
    assert mix.whole_documents().isEmpty()
