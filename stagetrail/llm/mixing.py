"""Mix sources to target weights with Sainte-Laguë apportionment, using only DataFrame operations.

The mix is divided into blocks with a fixed word count, which are the seats to apportion. A source
with `s` blocks has the quotient `target / (2s + 1)` for its next one, and blocks are allocated to
the highest quotients. Shards are filled in that order, so each has integer quotas close to the
weights. A source fills its blocks from its documents in a seeded order, wrapping around at the end.

Sources, blocks and documents are all ranked with range partitioning, so high cardinality and skew
are both supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    create_map,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    try_mod,
    when,
    xxhash64,
)

from stagetrail.llm.expressions import WORD_PATTERN, or_empty, integer_divide
from stagetrail.llm.ordering import with_prefix_sums
from stagetrail.operators.joins import Lookup
from stagetrail.session import materialize, get_shuffle_partitions

BLOCK_WORDS = 2048
MIN_BLOCKS = 16_384
MIN_BLOCKS_PER_SOURCE = 64
SHARD_BLOCKS = 1024

_QUOTIENTS_PER_ROW = 4096


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    Attributes:
        sources: One row per source, with `weight`, `source_size`, `target` and `quota`, the number
            of words it contributes.
        quotas: One row per `shard` and source, with the number of `blocks` it contributes,
            starting at `first_block`.
        lineup: One row per input row, with its `size` and `start`, its word offset in its source.
    """

    documents: DataFrame
    seed: int
    block_words: int
    sources: Lookup
    quotas: DataFrame
    lineup: DataFrame

    def amounts(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, words `taken` and `source`."""
        partial_pass_words = least(
            "size", greatest(_quota_remainder() - col("start"), lit(0))
        )
        sampled_words = when(
            col("size") > 0, _full_passes() * col("size") + partial_pass_words
        ).otherwise(0)
        return self.lineup.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )

    def whole_documents(self) -> DataFrame:
        """Return the input rows, each repeated as many times as it is sampled.

        The document that crosses a source's quota boundary is included if at least half of it fits.
        Rows with the same id and text are included or excluded together.
        """
        cutoffs = self.lineup.where(
            col("start") + col("size") / 2 <= _quota_remainder()
        )
        cutoffs = cutoffs.groupBy("key").agg(F.max("draw").alias("last_draw"))
        allocations = self.sources.table.select("key", _full_passes().alias("passes"))
        allocations = allocations.join(cutoffs, "key", "left")
        df = self.documents.where(col("text").rlike(WORD_PATTERN))
        df = df.select(
            struct("*").alias("row"), _source_key(), _sampling_hash(self.seed)
        )
        df = Lookup.measured(materialize(allocations, "shares"), "key").attach(
            df, "draw"
        )
        copies = expr("array_repeat(0, int(passes) + if(draw <= last_draw, 1, 0))")
        return df.select("row", explode(copies)).select("row.*")

    def placements(self) -> DataFrame:
        """Return the document segments (`first_word`, `words`) assigned to each block and shard."""
        block_size = self.block_words
        segments = (
            self.lineup.where("size > 0 and start < quota")
            .withColumn(
                "begin", expr("explode(sequence(start, quota - 1, source_size))")
            )
            .withColumn("stop", expr("least(begin + size, quota)"))
            .withColumn(
                "block",
                expr(
                    f"explode(sequence(begin div {block_size}, (stop - 1) div {block_size}))"
                ),
            )
        )
        blocks = expr("explode(sequence(first_block, first_block + blocks - 1))").alias(
            "block"
        )
        return segments.join(
            self.quotas.select("key", "shard", blocks), ["key", "block"]
        ).selectExpr(
            *("shard", "source", "block", "doc_id"),
            f"greatest(begin, block * {block_size}) - begin as first_word",
            f"least(stop, (block + 1) * {block_size}) - greatest(begin, block * {block_size}) as words",
        )


def plan_mix(
    documents: DataFrame,
    weights: Mapping[str, float] | Sequence[float],
    *,
    share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
    block_words: int | None = None,
    shard_blocks: int = SHARD_BLOCKS,
) -> MixPlan:
    """Plan how many words to sample from each row of `documents` (`doc_id`, `text`, `source`).

    A null source is treated as its own source. Texts without words, including nulls, have size 0
    and are never sampled. Duplicate rows count separately. Quotient ties are broken by source sort
    order. The result depends on the rows and the seed, not on row order or partitioning.

    Args:
        weights: A mapping from source to weight, where missing sources get 0, or a list assigned
            cyclically to the sources in code point order, nulls last.
        share: The size of the mix, as a fraction of the total word count.
        max_passes: The maximum number of times a source or document is used. A capped source's
            shortfall is redistributed among the others by weight.
        block_words: Words per block. Defaults to `BLOCK_WORDS`, or less if that would leave
            too few blocks to approximate the targets.
    """
    word_count = (
        regexp_count(or_empty("text"), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = materialize(
        documents.select("doc_id", _source_key(), _sampling_hash(seed), word_count),
        "sizes",
    )
    sources = materialize(_weighted_sources(doc_sizes, weights), "sources")
    sources = materialize(_with_targets(sources, share, max_passes), "targets")
    target_words, n_sources = sources.selectExpr(
        "bigint(nvl(round(sum(target)), 0))", "count(*)"
    ).first()
    min_blocks = MIN_BLOCKS + MIN_BLOCKS_PER_SOURCE * n_sources
    block_words = block_words or min(BLOCK_WORDS, max(1, target_words // min_blocks))

    allocated_blocks = _apportion_blocks(sources, block_words)
    quotas = allocated_blocks.groupBy(
        integer_divide(col("seat"), shard_blocks).alias("shard"), "key"
    ).agg(F.min("block").alias("first_block"), count("*").alias("blocks"))
    quotas = materialize(quotas.withColumn("source", _source_name()), "quotas")
    source_quotas = quotas.groupBy("key").agg(
        (F.sum("blocks") * block_words).alias("quota")
    )
    quota = expr("least(nvl(quota, 0), cap)")
    sources = sources.join(source_quotas, "key", "left").withColumn("quota", quota)
    sources = Lookup.measured(materialize(sources, "sources"), "key")

    doc_offsets = with_prefix_sums(
        doc_sizes, ["key", "draw", "doc_id", "size"], start=col("size")
    )
    doc_offsets = sources.attach(doc_offsets, "start").withColumn(
        "start", expr("start - source_start")
    )
    return MixPlan(documents, seed, block_words, sources, quotas, doc_offsets)


def _source_key() -> Column:
    """Return a non-null join key for the source that sorts a null source last."""
    return coalesce(concat(lit("+"), "source"), lit("-")).alias("key")


def _source_name() -> Column:
    return expr("if(key = '-', null, substring(key, 2))")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("draw")


def _full_passes() -> Column:
    """Return the number of complete passes over a source that fit in its quota."""
    return integer_divide(col("quota"), col("source_size"))


def _quota_remainder() -> Column:
    return try_mod("quota", "source_size")


def _weighted_sources(
    doc_sizes: DataFrame, weights: Mapping[str, float] | Sequence[float]
) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("a mix needs weights, and none may be negative")
    if isinstance(weights, Mapping):
        weight_map = create_map(*map(lit, chain.from_iterable(weights.items())))
        weight = coalesce(try_element_at(weight_map, _source_name()), lit(0))
    else:
        weight = get(lit(values), (col("place") % len(values)).cast("int"))
    sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    ranked = with_prefix_sums(
        sources, ["key"], place=lit(1), source_start=col("source_size")
    )
    return ranked.select(
        *("key", _source_name().alias("source"), "source_start", "source_size"),
        weight.cast("decimal(24, 12)").alias("weight"),
    )


def _with_targets(sources: DataFrame, share: float, max_passes: int) -> DataFrame:
    """Add each source's `cap` and its `target` word count, computed by weighted water-filling.

    All uncapped sources get the same number of words per unit of weight. Sources reach their caps
    in order of cap / weight. Treating any prefix of that order as capped gives a lower bound on the
    rate, so the true rate is the maximum over all prefixes.
    """
    weight = col("weight")
    cap = col("source_size") * max_passes
    total_words, total_weight = sources.select(
        F.sum("source_size"), F.sum(weight)
    ).first()
    prefix_sums = with_prefix_sums(
        sources.where(weight > 0),
        [cap / weight.cast("double"), "key"],
        caps=cap,
        weights=weight,
    )
    remaining_words = float(round(share * (total_words or 0))) - col("caps")
    rate = (
        prefix_sums.select(
            F.max(remaining_words / (lit(total_weight) - col("weights")))
        ).first()[0]
        or 0.0
    )
    return sources.withColumns(
        {"cap": cap, "target": least(cap.cast("double"), weight * rate)}
    )


def _apportion_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Return the highest quotients, each with its rank (`seat`), source `key` and `block` index.

    A source's votes are its target in blocks. A capped source's votes are rounded up, leaving its
    last block partially filled; otherwise a source smaller than a block would contribute nothing.

    Rounding changes a source's allocation by at most one block, so none exceeds its proportional
    share of the total block count plus the number of sources. Only that many candidates are ranked.
    """
    max_blocks = ceil(col("cap") / block_words)
    votes = when(col("target") == col("cap"), max_blocks).otherwise(
        col("target") / block_words
    )
    sources = sources.withColumn("votes", votes)
    total_votes, n_sources = sources.selectExpr(
        "nvl(round(sum(votes), 6), 0)", "count(*)"
    ).first()
    upper_bound = ceil(
        try_divide(votes * (total_votes + n_sources + 1), lit(total_votes))
    )
    chunk_starts = expr(
        f"explode(sequence(0L, claims - 1, {_QUOTIENTS_PER_ROW}))"
    ).alias("first")
    blocks = expr(
        f"explode(sequence(first, least(first + {_QUOTIENTS_PER_ROW}, claims) - 1))"
    )
    candidates = (
        sources.withColumn("claims", least(coalesce(upper_bound, lit(0)), max_blocks))
        .where("claims > 0")
        .select("key", "votes", "claims", chunk_starts)
        .repartition(get_shuffle_partitions(sources.sparkSession), "key", "first")
        .select("key", "votes", blocks.alias("block"))
        .selectExpr("key", "block", "votes / (2 * block + 1) as quotient")
    )
    ranked = with_prefix_sums(candidates, [desc("quotient"), "key"], seat=lit(1))
    return ranked.where(col("seat") < round(total_votes))
