from __future__ import annotations

import base64
import hashlib
import os
import random
import struct
from functools import cache
from pathlib import Path

import pytest
import regex
import tiktoken

from stagetrail.llm import queries
from stagetrail.llm.bpe import PRETOKENIZE_PATTERN, RANKS_FILE, Tokenizer
from stagetrail.llm.tables import DOCUMENTS
from tests.compare import assert_same_rows
from tests.llm.samples import documents, table

FRAGMENTS = (
    *(" ", "  ", "\n", "\r\n", "\t", "\u00a0", "\x1c", "\x85", "\0", "'", "'s", "'LL"),
    *"a aa the ing é e\u0301 ß 日本 語 Ж 😀 0 00 ² - = . <|endoftext|>".split(),
)


def ranks_path(name: str = RANKS_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, ranks_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def expected_ids(text: str | None, name: str = RANKS_FILE) -> bytes:
    ids = library(name).encode_ordinary(text or "")
    return struct.pack(f"<{len(ids)}I", *ids)


def random_text(rng: random.Random, fragment_limit: int = 25) -> str:
    return "".join(
        rng.choices(rng.sample(FRAGMENTS, 4), k=rng.randrange(fragment_limit))
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encode_matches_tiktoken_and_round_trips(spark, name):
    rng = random.Random(1)
    tokens = library(name).token_byte_values()
    texts = [random_text(rng) for _ in range(4000)]
    joined_tokens = (
        b"".join(rng.choices(tokens, k=3)).replace(b" ", b"") for _ in range(4000)
    )
    texts += [data.decode(errors="ignore") for data in joined_tokens]
    texts += [
        b"\n".join(tokens).decode(errors="ignore"),
        None,
        "",
        "a" * 20_001,
        " " * 5000,
        "=-" * 3000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    tokenizer = Tokenizer(spark, str(ranks_path(name)))
    encoded = tokenizer.encode(documents(spark, rows).coalesce(2))
    expected = [
        (doc_id, len(ids := expected_ids(text, name)) // 4, ids)
        for doc_id, text in rows
    ]
    assert_same_rows(encoded.collect(), expected)
    decoded = tokenizer.decode(encoded).collect()
    assert_same_rows(
        decoded, [(doc_id, (text or "").encode()) for doc_id, text in rows]
    )


def test_pretokenization_matches_tiktoken_for_all_letters_and_numbers(spark, tokenizer):
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    # An apostrophe is grouped with a preceding symbol, but with the "s" after a letter or number.
    texts = [
        "'s\n".join(characters[i : i + 1000]) for i in range(0, len(characters), 999)
    ]
    actual = tokenizer.encode(
        documents(spark, enumerate(texts)).repartition(4)
    ).collect()
    assert len(actual) == len(texts)
    assert [
        doc_id for doc_id, _, ids in actual if ids != expected_ids(texts[doc_id])
    ] == []


def test_edit_matches_encoding_of_edited_text(spark, tokenizer):
    rng = random.Random(2)
    edits = [(-1, None, 5, 2, None)]
    expected = [(-1, b"")]
    for doc_id in range(4000):
        text = random_text(rng)
        replacement = random_text(rng, 3)
        start, end = sorted(rng.choices(range(len(text) + 1), k=2))
        edits += [(doc_id, expected_ids(text), start, end, replacement)]
        edits += [(doc_id, expected_ids(text), None, None, replacement)]
        expected += [(doc_id, expected_ids(text[:start] + replacement + text[end:]))]
        expected += [(doc_id, expected_ids(text + replacement))]
    df = table(
        spark, "doc_id long, ids binary, start int, end int, replacement string", edits
    )
    assert_same_rows(tokenizer.edit(df.coalesce(1)).collect(), expected)


def test_token_digests_match_reference_on_sample_data(spark, data_root):
    def expected_row(doc_id: int, text: str, *_) -> tuple:
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (expected_ids(text), text.encode())
        )
        return doc_id, len(expected_ids(text)) // 4, *digests

    data_dir = str(data_root / "sf0.01")
    actual = queries.token_digests(spark, data_dir).collect()
    assert_same_rows(
        actual,
        [expected_row(*row) for row in DOCUMENTS.read(spark, data_dir).collect()],
    )


def test_encode_handles_empty_input(spark, tokenizer):
    assert tokenizer.encode(documents(spark, [])).collect() == []


def test_rejects_vocabulary_with_token_unreachable_by_merges(spark, tmp_path):
    tokens = [bytes([byte]) for byte in range(256)] + [b"abc"]
    lines = (
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    (tmp_path / "ranks").write_bytes(b"\n".join(lines))
    with pytest.raises(ValueError, match="abc"):
        Tokenizer(spark, str(tmp_path / "ranks"))
