"""Exact top-k inner product search with vector-approximation files (Weber et al., 1998).

Each shard's file quantizes every dimension into equal-frequency cells and stores the cell indices
alongside the vectors. Scanning the indices gives a lower and an upper bound on every score. Vectors
are then scored in descending order of upper bound, until no remaining one can beat the k-th best.

Shards and query blocks are both bounded in size, and a task processes one pair of them at a time.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from stagetrail.session import materialize, get_shuffle_partitions

SHARD_VALUES = 2**20
BLOCK_VALUES = 2**19
CELL_BITS = 6

_BOUNDS_PER_BATCH = 2**21
# Per-row overhead, counted in values, so that shards of low-dimensional vectors also stay small.
_ROW_VALUES = 16
# Cells are widened by this fraction of their magnitude to absorb rounding error in the bounds.
_ROUNDING_TOLERANCE = 1e-9
_INT64_LIMITS = np.iinfo(np.int64)


@dataclass(frozen=True)
class ApproximationFile:
    """The vector-approximation file for one shard. Component `d` of row `r` lies between
    `marks[c, d]` and `marks[c + 1, d]`, where `c` is `cells[r, d]`."""

    ids: np.ndarray
    marks: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> ApproximationFile:
        quantile_indices = np.linspace(0, len(ids) - 1, 2**bits + 1).round().astype(int)
        boundaries = np.sort(vectors, axis=0)[quantile_indices]
        cells = np.empty(vectors.shape, np.uint8)
        for dimension, inner_boundaries in enumerate(boundaries[1:-1].T):
            cells[:, dimension] = np.searchsorted(
                inner_boundaries, vectors[:, dimension]
            )
        return cls(ids, boundaries.astype(float), cells, vectors)

    @classmethod
    def from_bytes(cls, data: bytes) -> ApproximationFile:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield every row's lower and upper score bound, using only its cells."""
        low, high = (
            np.take_along_axis(m, self.cells, 0) for m in (self.marks, self.marks[1:])
        )
        centres = (low + high) / 2
        radii = (high - low) / 2 + _ROUNDING_TOLERANCE * (np.abs(low) + np.abs(high))
        batch_size = max(1, _BOUNDS_PER_BATCH // len(self.ids))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(float)
            estimate = batch @ centres.T
            margin = np.abs(batch) @ radii.T
            bounds = estimate - margin, estimate + margin
            if self.vectors.dtype.kind == "i":
                bounds = [
                    b.clip(_INT64_LIMITS.min, _INT64_LIMITS.max, out=b) for b in bounds
                ]
            yield from zip(*bounds, strict=True)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and scores of each query's top `k` rows, excluding the query's own id."""
        bounds = self.bounds(queries)
        for query_id, query, (lower, upper) in zip(
            query_ids, queries, bounds, strict=True
        ):
            candidates = np.flatnonzero(self.ids != query_id)
            if len(candidates) > k:
                candidates = candidates[
                    upper[candidates] >= np.partition(lower[candidates], -k)[-k]
                ]
            candidates = candidates[np.argsort(-upper[candidates])]
            ids, scores, step = self.ids[:0], query[:0], k
            while len(candidates) and (
                len(ids) < k or upper[candidates[0]] >= scores[-1]
            ):
                batch = candidates[:step]
                candidates = candidates[step:]
                step = 2 * step
                ids = np.append(ids, self.ids[batch])
                scores = np.append(scores, _inner_products(self.vectors[batch], query))
                top_indices = np.lexsort((~ids, scores))[::-1][:k]
                ids = ids[top_indices]
                scores = scores[top_indices]
            yield ids, scores


@dataclass(frozen=True)
class VectorIndex:
    """An index over a table of `vec_id` and `embedding`, stored as one approximation file per row.

    Integer vectors produce exact long scores, clamped to the range of that type; other vectors
    produce doubles. Rows with a null id, a null vector, or a null or non-finite component are
    excluded from both candidates and queries. Rows are deduplicated, and shorter vectors are
    zero-padded.
    """

    files: DataFrame
    shards: int
    number_type: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        bits: int = CELL_BITS,
        shard_values: int = SHARD_VALUES,
    ) -> VectorIndex:
        if not 1 <= bits <= 8:
            raise ValueError("a cell number takes from 1 to 8 bits")

        def build_shard(rows: pa.Table) -> pa.Table:
            file = ApproximationFile.of(
                rows["vec_id"].to_numpy(), _to_padded_matrix(rows), bits
            )
            return pa.table({"shard": rows["part"][:1], "file": [file.to_bytes()]})

        number_type = _number_type(vectors)
        partitioned, num_shards = _partition_vectors(vectors, number_type, shard_values)
        files = partitioned.groupBy("part").applyInArrow(
            build_shard, "shard long, file binary"
        )
        return cls(materialize(files, "approximations"), num_shards, number_type)

    def top_k(
        self, queries: DataFrame, k: int, *, block_values: int = BLOCK_VALUES
    ) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for up to `k` best matches per query.

        A query never matches its own id, and ties are broken by ascending `vec_id`. Different
        queries with the same id are ranked together.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        if self.number_type == "long" and _number_type(queries) != "long":
            raise TypeError("an index of integer vectors takes integer queries")

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard) or not len(block):
                return pa.table({})
            file = ApproximationFile.from_bytes(shard["file"][0].as_py())
            query_ids = block["vec_id"].to_numpy()
            matches = file.search(
                query_ids, _to_padded_matrix(block, file.vectors.shape[1]), k
            )
            ids, scores = zip(*matches, strict=True)
            repeated_query_ids = np.repeat(
                query_ids, [len(match_ids) for match_ids in ids]
            )
            columns = [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)]
            return pa.table(columns, ["query_id", "vec_id", "score"])

        def group_by_tile(rows: DataFrame):
            keys = ("shard", "part")
            return rows.repartition(
                get_shuffle_partitions(rows.sparkSession), *keys
            ).groupBy(*keys)

        partitioned, num_blocks = _partition_vectors(
            queries, self.number_type, block_values
        )
        matches = (
            group_by_tile(self.files.withColumn("part", _explode_range(num_blocks)))
            .cogroup(
                group_by_tile(
                    partitioned.withColumn("shard", _explode_range(self.shards))
                )
            )
            .applyInArrow(
                search_shard, f"query_id long, vec_id long, score {self.number_type}"
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            f"rank <= {k}"
        )


def is_finite(vector: Column | str) -> Column:
    """Return true if a vector and all its components are non-null and finite, else false or null."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def _number_type(vectors: DataFrame) -> str:
    element_type = vectors.schema["embedding"].dataType.elementType
    return "long" if isinstance(element_type, IntegralType) else "double"


def _partition_vectors(
    vectors: DataFrame, number_type: str, values_per_part: int
) -> tuple[DataFrame, int]:
    """Hash-partition the distinct valid rows into parts of about `values_per_part` values.

    Returns the rows with a `part` column, and the number of parts.
    """
    valid_vectors = vectors.where(
        col("vec_id").isNotNull() & is_finite("embedding")
    ).select(col("vec_id").cast("long"), col("embedding").cast(f"array<{number_type}>"))
    num_rows, width = valid_vectors.select(
        F.count("*"), F.max(size("embedding"))
    ).first()
    num_parts = max(
        1, math.ceil(num_rows * ((width or 0) + _ROW_VALUES) / values_per_part)
    )
    part = pmod(xxhash64("vec_id", "embedding"), lit(num_parts))
    return valid_vectors.distinct().withColumn("part", part), num_parts


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _to_padded_matrix(rows: pa.Table, width: int | None = None) -> np.ndarray:
    """Stack the embeddings into a zero-padded matrix.

    Components beyond `width` are truncated, since they would only be multiplied by zero.
    """
    vectors = rows["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (
        query.dtype.kind == "i"
        and (abs(vectors * 1.0) @ abs(query * 1.0)).max() > _INT64_LIMITS.max / 2
    ):
        exact = vectors.astype(object) @ query.astype(object)
        return exact.clip(_INT64_LIMITS.min, _INT64_LIMITS.max).astype(np.int64)
    return (vectors * query).sum(axis=1)
