"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of that pair's bytes. Each prefix of a text therefore has exactly one valid last token: the one that
can follow the last token of the preceding prefix. A table of these tokens gives the encoding of
every prefix, and can be truncated or extended without recomputing existing entries.

Token IDs are stored as binary little-endian uint32 values, the layout training jobs memory-map.
"""

from __future__ import annotations

import base64
import os
import struct
import sys
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from stagetrail.llm.batches import BATCH_BYTES, map_rows, batch_by_size, row_bytes
from stagetrail.llm.expressions import or_empty

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Splits text into pieces (pre-tokens) that are encoded independently.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Whitespace after non-whitespace is always a pre-token boundary, regardless of context.
_SAFE_SPLIT_PATTERN = r"(?<=\S)(?=\s)"
_CACHE_ENTRIES = 250_000
_NO_TOKEN = -1


class Tokenizer:
    """Encode and decode DataFrames using a ranks file that is read on the driver and broadcast.

    The file has one line per token: its base64-encoded bytes and its rank. It defaults to
    `RANKS_FILE` in the directory set by the TOKENIZER_DIR environment variable. There are no
    special tokens.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | None = None) -> None:
        path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
        with open(path, "rb") as file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, file)
            }
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError(f"the ranks in {path} do not count up from 0")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} lacks a token for a single byte")
        tokens = sorted(ranks, key=ranks.get)
        merge_pairs = [_halves(token, ranks) for token in tokens]
        self._vocabulary = spark.sparkContext.broadcast(
            (tokens, merge_pairs, _build_pretokenize_pattern())
        )

    def encode(
        self, documents_df: DataFrame, *, with_decoded: bool = False
    ) -> DataFrame:
        """Tokenize `text` into `doc_id`, `n_tokens` and `ids`. Null or empty text has no tokens.

        If `with_decoded` is set, also decode the IDs in the same task into a `decoded` column.
        """
        vocabulary = self._vocabulary

        def encode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            codec = Codec(*vocabulary.value)
            for batch in batch_by_size(rows, row_bytes, BATCH_BYTES):
                doc_ids, texts = zip(*batch, strict=True)
                for doc_id, ids in zip(doc_ids, codec.encode(texts), strict=True):
                    yield doc_id, len(ids) // 4, ids, (
                        codec.decode(ids) if with_decoded else None
                    )

        texts_df = documents_df.select("doc_id", or_empty("text"))
        encoded_df = map_rows(
            texts_df,
            encode_partition,
            "doc_id long, n_tokens long, ids binary, decoded binary",
        )
        return encoded_df if with_decoded else encoded_df.drop("decoded")

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return `doc_id` and the `decoded` bytes of each row's `ids` (empty if `ids` is null)."""
        vocabulary = self._vocabulary

        def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            codec = Codec(*vocabulary.value)
            return ((doc_id, codec.decode(ids or b"")) for doc_id, ids in rows)

        return map_rows(
            encoded_df.select("doc_id", "ids"),
            decode_partition,
            "doc_id long, decoded binary",
        )

    def edit(self, edits_df: DataFrame) -> DataFrame:
        """Replace the text from `start` to `end` with `replacement`; return `doc_id` and new `ids`.

        Offsets are zero-based code points, and null means the end of the text, so a row with both
        offsets null appends. Only the words adjacent to the edit are re-encoded.
        """
        vocabulary = self._vocabulary

        def edit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            codec = Codec(*vocabulary.value)
            return (
                (doc_id, codec.edit(ids or b"", *change))
                for doc_id, ids, *change in rows
            )

        start, end = (coalesce(name, lit(2**31)) for name in ("start", "end"))
        changes_df = edits_df.select(
            "doc_id", "ids", start, end, or_empty("replacement")
        )
        return map_rows(changes_df, edit_partition, "doc_id long, ids binary")


class PrefixTable:
    """Dynamic programming table of the valid last token for each prefix of the current input."""

    def __init__(
        self, tokens: list[bytes], merge_pairs: list[tuple[int, int] | None]
    ) -> None:
        self._halves = merge_pairs
        self._lengths = [len(token) for token in tokens]
        self._merges = {pair: token for token, pair in enumerate(merge_pairs) if pair}
        self._endings = {
            token[i:]: _NO_TOKEN for token in tokens for i in range(1, len(token))
        }
        self._endings.update({token: rank for rank, token in enumerate(tokens)})
        self._known_pairs: dict[int, bool] = {}
        self._data = b""
        self._last = [_NO_TOKEN]

    def move_to(self, data: bytes) -> None:
        """Update the table for `data`, reusing entries for its common prefix with the old input."""
        prefix_len = 0
        for old_byte, new_byte in zip(self._data, data, strict=False):
            if old_byte != new_byte:
                break
            prefix_len += 1
        last_tokens = self._last
        suffixes = self._endings
        pair_cache = self._known_pairs
        vocab_size = len(self._halves)
        del last_tokens[prefix_len + 1 :]
        for end in range(prefix_len + 1, len(data) + 1):
            start = end - 1
            while start:
                token = suffixes[data[start:end]]
                if token != _NO_TOKEN:
                    is_valid = pair_cache.get(
                        pair_key := last_tokens[start] * vocab_size + token
                    )
                    if is_valid is None:
                        is_valid = pair_cache[pair_key] = self._can_follow(
                            last_tokens[start], token
                        )
                    if is_valid:
                        break
                start -= 1
            last_tokens.append(token if start else suffixes[data[:end]])
        self._data = data
        if len(pair_cache) > _CACHE_ENTRIES:
            pair_cache.clear()

    def tokens(self) -> list[int]:
        """Return the token IDs of the current input by backtracking from the end of the table."""
        token_ids, end = [], len(self._data)
        while end:
            token_ids.append(token := self._last[end])
            end -= self._lengths[token]
        return token_ids[::-1]

    def _can_follow(self, left: int, right: int) -> bool:
        """Return whether `right` can follow `left` in a valid BPE encoding.

        Undo both tokens' merges, latest first, checking that no cross-boundary merge had priority.
        """
        rank_limit = len(self._halves)
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            left_pair = self._halves[left]
            right_pair = self._halves[right]
            if left_pair and (left > right or not right_pair):
                rank_limit, left = left, left_pair[1]
            elif right_pair:
                # On a rank tie the leftmost merge applies first, which is the cross-boundary one.
                rank_limit, right = right + 1, right_pair[0]
            else:
                return True
        return False


class Codec:
    """Per-task encoder and decoder with a bounded cache of encoded pieces."""

    def __init__(
        self,
        tokens: list[bytes],
        merge_pairs: list[tuple[int, int] | None],
        pattern: str,
    ) -> None:
        self._table = PrefixTable(tokens, merge_pairs)
        self._tokens = pa.array(tokens, pa.large_binary())
        self._lengths = np.array([len(token) for token in tokens])
        self._split = regex.compile(pattern).findall
        self._pieces: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Encode texts, processing uncached pieces in sorted order to reuse the prefix table."""
        if len(self._pieces) > _CACHE_ENTRIES:
            # Keep the oldest entries, since frequent pieces tend to be cached first.
            self._pieces = dict(islice(self._pieces.items(), _CACHE_ENTRIES // 2))
        piece_cache = self._pieces
        pretokenized = [self._split(text, concurrent=False) for text in texts]
        for piece in sorted(
            set(chain.from_iterable(pretokenized)).difference(piece_cache)
        ):
            self._table.move_to(piece.encode())
            tokens = self._table.tokens()
            piece_cache[piece] = struct.pack(f"<{len(tokens)}I", *tokens)
        return [
            b"".join(map(piece_cache.__getitem__, pieces)) for pieces in pretokenized
        ]

    def decode(self, ids: bytes) -> bytes:
        tokens = self._tokens.take(np.frombuffer(ids, "<u4"))
        return (
            tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            if ids
            else b""
        )

    def edit(self, ids: bytes, start: int, end: int, replacement: str) -> bytes:
        text = self.decode(ids).decode()
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        prev_split = regex.search(_SAFE_SPLIT_PATTERN, text[:start], regex.REVERSE)
        next_split = regex.search(_SAFE_SPLIT_PATTERN, text[end:])
        span_start = prev_split.start() if prev_split else 0
        span_end = end + next_split.start() if next_split else len(text)
        token_ends = np.cumsum(self._lengths[np.frombuffer(ids, "<u4")])
        byte_offsets = [len(text[:span_start].encode()), len(text[:span_end].encode())]
        prefix_end, suffix_start = 4 * np.searchsorted(
            token_ends, byte_offsets, side="right"
        )
        (span_ids,) = self.encode(
            [text[span_start:start] + replacement + text[end:span_end]]
        )
        return ids[:prefix_end] + span_ids + ids[suffix_start:]


@cache
def _build_pretokenize_pattern() -> str:
    """Return `PRETOKENIZE_PATTERN` without the letters and numbers new in the latest Unicode.

    `regex` uses newer Unicode tables than tiktoken, which treats those characters as symbols.
    Arrow's tables are used to identify them.
    """
    pattern = PRETOKENIZE_PATTERN
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    for char_class, is_known in (
        (r"\p{L}", pc.utf8_is_alpha),
        (r"\p{N}", pc.utf8_is_numeric),
    ):
        matches = pa.array(regex.findall(char_class, characters))
        if new_code_points := list(
            map(ord, matches.filter(pc.invert(is_known(matches))).to_pylist())
        ):
            runs = np.split(
                new_code_points, np.flatnonzero(np.diff(new_code_points) > 1) + 1
            )
            ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
            # Check one enclosing range first so most characters skip the individual ranges.
            pattern = pattern.replace(
                char_class, f"[{char_class}--[[{ranges[0]}-{ranges[-1]}]&&[{ranges}]]]"
            )
    return f"(?V1){pattern}"


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int] | None:
    """Return the pair of token IDs that merge into `token`, by replaying lower-ranked merges."""
    if len(token) < 2:
        return None
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:], strict=False)
        ]
        i = pair_ranks.index(min(pair_ranks))
        if pair_ranks[i] > ranks[token]:
            raise ValueError(f"earlier merges do not lead to the token {token!r}")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]
