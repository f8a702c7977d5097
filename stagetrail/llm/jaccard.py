"""Jaccard similarity join on word shingles with adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are ordered globally, rarest first. If two sets are similar, their prefixes of `slack + n`
shingles have at least `n` in common, for any `n`. A longer prefix costs more index entries but
produces fewer candidates, so each text uses the `n` with the lowest estimated cost.

Document pairs are never materialized as rows. Exact duplicates collapse into one node. Nodes are
indexed in blocks of bounded size, keyed by their most frequent prefix shingle. Each node probes the
blocks where it has at least `n` prefix matches and is compared with the nodes indexed there.
Verification emits only link counts and a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    isnull,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stagetrail.llm.batches import map_rows, batch_by_size
from stagetrail.llm.components import connected_components
from stagetrail.llm.expressions import digest, or_empty
from stagetrail.llm.shingles import (
    JaccardSimilarity,
    counter_indices,
    find_similar_sets,
    sort_by_frequency,
)
from stagetrail.operators.joins import Lookup, fits_broadcast
from stagetrail.session import materialize, get_shuffle_partitions

BLOCK_SHINGLES = 250_000
NUM_COUNTERS = 2**20

_COUNTER_SLICES = 256
# Per-node overhead added to the shingle count, so that blocks of short texts stay small too.
_NODE_WEIGHT = 250
# The cost of verifying one shingle of a candidate, relative to reading one index entry.
_VERIFY_COST = 0.05


@dataclass(frozen=True)
class NearDuplicates:
    """The result of a similarity join.

    Attributes:
        rows: `doc_id`, `digest` and `n_shingles` of every input row.
        linked: For each text that has a link: `component_id`, `n_links`, and `is_kept`, which is
            true for the text of the component's first document.
    """

    documents: DataFrame
    rows: DataFrame
    linked: Lookup

    def classes(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

        `component_id` is the smallest non-null id in the row's connected component, including its
        own. `n_links` counts the other rows similar to this one, including exact duplicates.
        """
        return self.linked.attach(self.rows, "doc_id").select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest id in each component."""
        rows = self.documents.select(
            struct("*").alias("row"), digest("text").alias("digest")
        )
        rows = self.linked.attach(rows, "row.doc_id")
        representatives = rows.where("is_kept and row.doc_id <=> component_id")
        representatives = representatives.groupBy("digest").agg(
            first("row").alias("row")
        )
        return (
            rows.where("is_kept is null")
            .select("row.*")
            .union(representatives.select("row.*"))
        )


def find_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    block_shingles: int = BLOCK_SHINGLES,
    counters: int = NUM_COUNTERS,
) -> NearDuplicates:
    """Link all similar pairs of `documents` (`doc_id`, `text`) and find the connected components.

    Null texts and texts without words match nothing, not even each other. Repeated rows are treated
    like any other exact duplicates. The similarity threshold is inclusive.

    Args:
        block_shingles: Approximate number of shingles that a task holds at once on each of the
            index and probe sides.
        counters: Number of 8-byte entries in the shingle count table broadcast to every executor.
            Like `block_shingles`, it affects only performance, never the result.
    """
    counts = _count_shingles(documents, similarity, counters)
    profiles = materialize(
        _build_shingle_profiles(documents, similarity, counts), "prefixes"
    )
    nodes = materialize(_build_nodes(profiles), "nodes")
    postings = _shared_postings(profiles, nodes)
    postings = materialize(_choose_prefixes(postings, block_shingles), "postings")
    assignments = _assign_partitions(
        materialize(_find_candidate_blocks(postings), "visits"), block_shingles
    )
    assignments = materialize(assignments.join(nodes, "node"), "seats")
    links = materialize(
        _verify_candidates(_with_texts(assignments, documents), similarity, counts),
        "links",
    )
    components = materialize(_assign_components(nodes, links), "components")
    rows = profiles.select(
        "doc_id", "digest", col("size").cast("long").alias("n_shingles")
    )
    return NearDuplicates(documents, rows, Lookup.measured(components, "digest"))


def _count_shingles(
    documents: DataFrame, similarity: JaccardSimilarity, counters: int
) -> Broadcast:
    """Count the shingles of all documents in a fixed number of hashed counters."""

    def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(counters, np.int64)
        for batch in batch_by_size(
            (similarity.shingles(text) for (text,) in rows), len, counters
        ):
            counts += np.bincount(
                counter_indices(np.concatenate(batch), counters), minlength=counters
            )
        for slice_id, slice_counts in enumerate(
            np.array_split(counts, _COUNTER_SLICES)
        ):
            downcast = slice_counts.astype(
                np.min_scalar_type(slice_counts.max(initial=0))
            )
            yield slice_id, downcast.dtype.str, downcast.tobytes()

    def merge_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        sums = {}
        for slice_id, dtype, buffer in rows:
            sums[slice_id] = sums.get(slice_id, 0) + np.frombuffer(
                buffer, dtype
            ).astype(np.int64)
        return (
            (slice_id, slice_counts.tobytes())
            for slice_id, slice_counts in sums.items()
        )

    texts = documents.select(or_empty("text").cast("binary"))
    partial_counts = map_rows(
        texts, count_partition, "slice int, kind string, counts binary"
    )
    slices = map_rows(
        partial_counts.repartition("slice"), merge_counts, "slice int, counts binary"
    ).collect()
    counts = b"".join(buffer for _, buffer in sorted(slices))
    return documents.sparkSession.sparkContext.broadcast(
        np.frombuffer(counts, np.int64)
    )


def _build_shingle_profiles(
    documents: DataFrame, similarity: JaccardSimilarity, counts: Broadcast
) -> DataFrame:
    """Compute each row's set size and longest prefix. `node` is a stable id once materialized."""

    def profile_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_digest, text in rows:
            shingles = sort_by_frequency(similarity.shingles(text), counts.value)
            size = len(shingles)
            prefix = shingles[: similarity.indexed(size)].astype(np.int64)
            yield doc_id, text_digest, size, similarity.slack(
                size
            ), similarity.most_matches(size), prefix

    texts = documents.select("doc_id", digest("text"), or_empty("text").cast("binary"))
    schema = (
        "doc_id long, digest string, size int, slack int, most int, prefix array<long>"
    )
    return map_rows(texts, profile_partition, schema).withColumn(
        "node", monotonically_increasing_id()
    )


def _build_nodes(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles to one node per distinct text, dropping texts without words."""
    return (
        profiles.where("size > 0")
        .groupBy("digest")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("node", "doc_id", "size", "slack", "most")
            ),
            count("*").alias("copies"),
        )
    )


def _shared_postings(profiles: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return postings for shingles in more than one node's prefix, with their node counts."""
    duplicated = nodes.where("copies > 1").select(
        "digest", col("node").alias("original")
    )
    with_original = Lookup.measured(duplicated, "digest").attach(profiles, "node")
    postings = with_original.where("node = nvl(original, node)").select(
        "node", posexplode("prefix").alias("position", "shingle")
    )
    shared = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .where("holders > 1")
    )
    # Materialize so that the join has no partitioning to preserve and Spark can split skewed keys.
    postings = postings.join(materialize(shared, "shingles"), "shingle")
    return postings.join(nodes.select("node", "size", "slack", "most"), "node")


def _choose_prefixes(postings: DataFrame, block_shingles: int) -> DataFrame:
    """Choose each node's required match count (`demand`) and the block that indexes it (`home`).

    A prefix can extend up to the next shared shingle for free. Its cost is the index entries read
    plus candidate verification, with at most one candidate per `demand` entries. A node whose
    longest prefix has too few shared shingles has no candidates, and therefore no links.
    """
    node_window = Window.partitionBy("node")
    ordered_window = node_window.orderBy("position")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_prefix = col("position") < col("slack") + col("most")
    options = (
        postings.withColumn("shared", count_if(in_prefix).over(node_window))
        .where("shared >= most")
        .withColumn("entries", F.sum(col("holders") - 1).over(cumulative_window))
        .withColumn(
            "matches",
            least(lead("position").over(ordered_window) - col("slack"), "most"),
        )
    )
    cost = col("entries") * (1 + _VERIFY_COST * try_divide("size", "matches"))
    option = when(in_prefix & (col("matches") >= 1), struct(cost, "matches"))
    most_frequent = F.max(struct("holders", "shingle")).over(node_window)
    num_blocks = ceil(
        most_frequent["holders"] * (col("size") + _NODE_WEIGHT) / block_shingles
    )
    return options.select(
        *("node", "size", "slack", "position", "shingle"),
        F.min(option).over(node_window)["matches"].alias("demand"),
        xxhash64(most_frequent["shingle"], pmod(xxhash64("node"), num_blocks)).alias(
            "home"
        ),
    )


def _find_candidate_blocks(postings: DataFrame) -> DataFrame:
    """Return each node's `home` block and the higher-id blocks with at least `demand` matches."""
    index = postings.groupBy("shingle", col("home").alias("block")).agg(
        count("*").alias("residents"),
        F.max("size").alias("largest"),
        F.min(col("size") - col("slack")).alias("least_overlap"),
    )
    probes = postings.where("position < slack + demand").join(index, "shingle")
    return (
        probes.where(
            "block >= home and largest >= size - slack and size >= least_overlap"
        )
        .groupBy(
            "node", "size", "demand", "block", expr("block = home").alias("is_resident")
        )
        .agg(count_if(expr("block != home or residents > 1")).alias("matches"))
        .where("is_resident or matches >= demand")
    )


def _assign_partitions(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Salt each block's probe nodes into partitions of bounded size, identified by `lane`.

    The block's indexed nodes (`is_resident`) are replicated to all of its partitions.
    """
    probe_size = F.sum(when(~col("is_resident"), col("size") + _NODE_WEIGHT))
    active_blocks = candidates.where("matches >= demand").groupBy("block")
    active_blocks = active_blocks.agg(
        coalesce(ceil(probe_size / block_shingles), lit(1)).alias("lanes")
    )
    salts = expr(
        "if(is_resident, sequence(0, lanes - 1), array(pmod(hash(node), lanes)))"
    )
    return candidates.join(active_blocks.hint("rebalance"), "block").select(
        "node", "demand", "is_resident", "block", explode(salts).alias("lane")
    )


def _with_texts(assignments: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each assignment to its text. The key includes the id to fetch only one duplicate."""
    keys = assignments.select(xxhash64("digest", "doc_id").alias("key")).distinct()
    keys = broadcast(keys) if fits_broadcast(keys) else keys
    texts = documents.select("doc_id", "text", digest("text").alias("digest"))
    texts = texts.join(keys, xxhash64("digest", "doc_id") == col("key"), "left_semi")
    return assignments.join(
        texts.groupBy("digest").agg(first("text").alias("text")), "digest"
    )


def _verify_candidates(
    assignments: DataFrame, similarity: JaccardSimilarity, counts: Broadcast
) -> DataFrame:
    """Return each linked node's similar row count and smallest reachable node, per salted block."""

    def verify_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, salt), group in groupby(rows, itemgetter(0, 1)):
            _, _, is_indexed, nodes, row_counts, min_matches, texts = zip(
                *group, strict=True
            )
            sets = [
                sort_by_frequency(similarity.shingles(text), counts.value)
                for text in texts
            ]
            num_indexed = sum(is_indexed)
            probes = {
                i: min_matches[i] for i in range(num_indexed if salt else 0, len(sets))
            }
            roots = np.array(nodes)
            row_counts = np.array(row_counts)
            link_counts = np.zeros(len(sets), int)
            for i, similar in find_similar_sets(sets, num_indexed, probes, similarity):
                link_counts[i] += row_counts[similar].sum()
                link_counts[similar] += row_counts[i]
                merged_roots = np.unique(np.append(roots[similar], roots[i]))
                roots[np.isin(roots, merged_roots, kind="sort")] = merged_roots[0]
            for i in np.flatnonzero(link_counts):
                yield nodes[i], int(roots[i]), int(link_counts[i])

    partitioned = (
        assignments.repartition(
            get_shuffle_partitions(assignments.sparkSession), "block", "lane"
        )
        .sortWithinPartitions("block", "lane", desc("is_resident"))
        .selectExpr(
            "block", "lane", "is_resident", "node", "copies", "demand", "binary(text)"
        )
    )
    return map_rows(
        partitioned, verify_partition, "node long, root long, partners long"
    )


def _assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    members = (
        nodes.join(link_counts, "node", "left")
        .withColumn("n_links", expr("copies - 1 + nvl(partners, 0)"))
        .where("n_links > 0")
        .join(connected_components(links.select("node", "root")), "node", "left")
        .select("digest", "doc_id", "n_links", coalesce("root", "node").alias("root"))
    )
    members = materialize(members, "members")
    first_doc = F.min(struct(isnull("doc_id").alias("has_no_id"), "doc_id", "digest"))
    representatives = materialize(
        members.groupBy("root").agg(first_doc.alias("first")), "firsts"
    )
    return members.join(representatives, "root").selectExpr(
        "digest",
        "first.doc_id as component_id",
        "n_links",
        "digest = first.digest as is_kept",
    )
