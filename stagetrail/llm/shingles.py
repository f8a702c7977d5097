"""Word shingling, frequency ordering, and an exact in-memory set similarity join.

These are the steps that `jaccard` runs inside its tasks. Shingles are represented as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if their `words`-word shingle sets have a Jaccard index of at least `percent`%.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    produces one shingle of all its words; a text without words produces none.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a similarity needs at least one word and a percentage from 1 to 100"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes in ascending order."""
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        n_shingles = max(len(words) - self.words + 1, 1)
        shingles = hashes[:n_shingles].copy()
        for offset in range(1, min(self.words, len(words))):
            shingles *= _HASH_MULTIPLIER
            shingles ^= shingles >> np.uint64(32)
            shingles += hashes[offset : offset + n_shingles]
        shingles.sort()
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def slack(self, size: int) -> int:
        """Return the maximum number of a set's shingles that can be missing from a similar set."""
        return size * (100 - self.percent) // 100

    def extension(self, size: int) -> int:
        """Return how far the indexed prefix extends beyond the slack. Non-decreasing in `size`."""
        return min(size - self.slack(size), 2 + self.slack(size) // 3)

    def indexed(self, size: int) -> int:
        return self.slack(size) + self.extension(size)

    def most_matches(self, size: int) -> int:
        """Return the largest prefix overlap a set can require: its smallest possible match's extension."""
        return self.extension(size - self.slack(size))


def counter_indices(shingles: np.ndarray, n_counters: int) -> np.ndarray:
    return (shingles % np.uint64(n_counters)).astype(np.intp)


def sort_by_frequency(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sort shingles into the global order: by count, then by value. The input must be ascending."""
    return shingles[
        np.argsort(counts[counter_indices(shingles, len(counts))], kind="stable")
    ]


def find_similar_sets(
    sets: Sequence[np.ndarray],
    n_indexed: int,
    min_overlaps: dict[int, int],
    similarity: JaccardSimilarity,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each matched probe's index with the earlier similar sets among the first `n_indexed`.

    Args:
        sets: Shingle sets, each sorted by ascending frequency.
        min_overlaps: A mapping from each probe's index to its required number of prefix matches.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    index_prefixes = [
        shingles[: similarity.indexed(len(shingles))] for shingles in sets[:n_indexed]
    ]
    probe_prefixes = [
        sets[index][: similarity.slack(sizes[index]) + min_overlap]
        for index, min_overlap in min_overlaps.items()
    ]
    prefix_bitmaps = _build_bitmaps(index_prefixes + probe_prefixes)
    set_bitmaps = _build_bitmaps(sets)
    for prefix, (index, min_overlap) in zip(
        prefix_bitmaps[n_indexed:], min_overlaps.items(), strict=True
    ):
        candidates = np.flatnonzero(
            _intersection_sizes(prefix_bitmaps[: min(index, n_indexed)], prefix)
            >= min_overlap
        )
        intersection = _intersection_sizes(set_bitmaps[candidates], set_bitmaps[index])
        union = sizes[candidates] + sizes[index] - intersection
        matches = candidates[100 * intersection >= similarity.percent * union]
        if len(matches):
            yield index, matches


def _build_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set, with a bit for each shingle that occurs in more than one set."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[shingle_ids]
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        shared_mask
    ]
    bits = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitmaps,
        (set_indices, bits // 64),
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps


def _intersection_sizes(bitmaps: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps & bitmap).sum(axis=1, dtype=np.int64)
