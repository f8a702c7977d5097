from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, explode
from xxhash import xxh64_intdigest

from stagetrail.llm.simhash import (
    find_similar_fingerprints,
    estimate_cosine_similarity,
    simhash,
    with_similar_documents,
)
from tests.compare import assert_same_rows
from tests.llm.samples import documents, make_prose, table

SPARK_SEED = 42


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(first: int, second: int) -> int:
    return ((first ^ second) % 2**64).bit_count()


def plain_simhash(text: str | None) -> int:
    bit_weights = [0] * 64
    for word, count in Counter((text or "").lower().encode().split()).items():
        length = min(len(word.decode()), 15)
        word_key = xxh64_intdigest(word, SPARK_SEED) & ~15 | length
        bits = xxh64_intdigest(word_key.to_bytes(8, "little"), SPARK_SEED)
        for bit in range(64):
            bit_weights[bit] += (
                length * count.bit_length() * (1 if bits >> bit & 1 else -1)
            )
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def make_clustered_fingerprints() -> list[int]:
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(6)] + [0] * 3
    masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(300)
    )
    return [to_signed_int64(rng.choice(centres) ^ mask) for mask in masks]


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t",
        "one",
        "ab cd",
        "AB\ncd",
        "extraordinarily-long " * 70_000 + "x",
    ]
    texts += [make_prose(size, size) for size in (63, 64, 65, 300, 40_000)]
    actual = (
        documents(spark, enumerate(texts)).select("doc_id", simhash("text")).collect()
    )
    assert_same_rows(actual, enumerate(map(plain_simhash, texts)))


def test_similarity_decreases_as_more_text_is_replaced(spark):
    rows = [
        (
            overlap,
            make_prose(n, 400),
            f"{make_prose(n, overlap)} {make_prose(f'other {n}', 400 - overlap)}",
        )
        for overlap in (400, 380, 200, 0)
        for n in range(20)
    ]
    pairs_df = table(spark, "kept int, a string, b string", rows)
    means = dict(
        pairs_df.groupBy("kept")
        .agg(avg(estimate_cosine_similarity(simhash("a"), simhash("b"))))
        .collect()
    )
    assert (
        means[400] == 1
        and means[380] > 0.9
        and 0.4 < means[200] < 0.8
        and means[0] < 0.35
    )


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (4, 5)])
def test_finds_each_pair_within_hamming_radius_exactly_once(spark, radius, blocks):
    values = set(make_clustered_fingerprints())
    input_df = table(spark, "fingerprint long", [(value,) for value in values])
    result_df = find_similar_fingerprints(input_df, radius, blocks=blocks, page_rows=8)
    pairs = result_df.select("fingerprint", explode("close.fingerprint")).collect()
    assert_same_rows(
        pairs,
        [
            (a, b)
            for a in values
            for b in values
            if 0 < hamming_distance(a, b) <= radius
        ],
    )


def test_with_similar_documents_handles_duplicates_and_nulls(as_if_large):
    rows = [
        *enumerate(make_clustered_fingerprints()),
        (None, 0),
        (900, None),
        *[(901, 2**40 - 1)] * 2,
    ]
    input_df = table(as_if_large, "doc_id long, fingerprint long", rows)
    result = with_similar_documents(input_df, page_rows=8)

    def build_expected_row(doc_id: int | None, fingerprint: int | None) -> tuple:
        similar_ids = [
            other_id
            for other_id, other in rows
            if None not in (fingerprint, other)
            and hamming_distance(fingerprint, other) <= 3
        ]
        return (
            doc_id,
            max(len(similar_ids) - 1, 0),
            min(set(similar_ids) - {None}, default=doc_id),
        )

    assert result.columns == [*input_df.columns, "n_close", "first_close_id"]
    result = result.select("doc_id", "n_close", "first_close_id").collect()
    assert_same_rows(result, [build_expected_row(*row) for row in rows])


def test_empty_input_returns_no_rows(spark):
    input_df = documents(spark, []).withColumn("fingerprint", simhash("text"))
    assert with_similar_documents(input_df).collect() == []
