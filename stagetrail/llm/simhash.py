"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku et al., 2007).

Implemented entirely with DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    explode,
    expr,
    forall,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stagetrail.llm.expressions import (
    WORD_PATTERN,
    chunk_array,
    let,
    find_matches,
    or_empty,
    total,
)
from stagetrail.operators.joins import Lookup
from stagetrail.session import materialize

FINGERPRINT_BITS = 64
HAMMING_RADIUS = 3
NUM_BLOCKS = 6
PAGE_ROWS = 2048

# A word's length, capped at this value, is stored in the low bits of its hash.
_LENGTH_MASK = 15
# Bit weights are summed in four 16-bit lanes per long. The batch size is small enough that a lane
# cannot overflow, even if every term has the maximum weight.
_LANE_BITS = 16
_LANE_ONES = 0x0001000100010001
_TERMS_PER_BATCH = 64


def simhash(text: Column | str) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, independently of the rest of the corpus.

    Each distinct lowercased word is weighted by its length (longer words tend to be rarer) times
    `1 + floor(log2(occurrences))`. A fingerprint bit is 1 if the words whose hashes have that bit
    set make up more than half of the total weight. Ties give 0, so null or empty text hashes to 0.
    """

    def build_fingerprint(terms: Column, total_weight: Column) -> Column:
        bits = transform(
            _sum_bit_weights(terms),
            lambda weight, bit: _shift(
                "left", (2 * weight > total_weight).cast("long"), bit
            ),
        )
        return aggregate(bits, _long_literal(0), lambda acc, bit: acc.bitwiseOR(bit))

    return let(
        _weighted_terms(text),
        lambda terms: let(
            total(terms["weight"]), lambda weight: build_fingerprint(terms, weight)
        ),
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits that differ between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two term vectors from their fingerprints, floored at 0."""
    return greatest(
        F.round(cos(hamming_distance(left, right) * (math.pi / FINGERPRINT_BITS)), 12),
        lit(0.0),
    )


def find_similar_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    *,
    blocks: int = NUM_BLOCKS,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Find the neighbours of each fingerprint within Hamming distance `radius`.

    Input rows must be unique on `fingerprint`. The result has `fingerprint` and `close`, an array
    of input rows. A fingerprint's neighbours may be split across several result rows, but each
    neighbour appears exactly once.

    Fingerprints are split into `blocks` bit blocks, and neighbours match on at least
    `blocks - radius` of them. Each combination of that many blocks gets a hash table keyed by their
    bits, equivalent to permuting those bits to the front. Buckets are split into pages of about
    `page_rows` rows, which are compared pairwise.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            "there must be more blocks than the radius, and at most one per bit"
        )
    bounds = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [
        2**end - 2**start for start, end in zip(bounds, bounds[1:], strict=False)
    ]
    masks = array(
        *(
            _long_literal(sum(subset))
            for subset in combinations(block_masks, blocks - radius)
        )
    )

    fingerprint = col("fingerprint")
    bucket_keys = ["table", "bits"]
    entries = fingerprints.select(
        fingerprint, struct("*").alias("row"), posexplode(masks).alias("table", "mask")
    ).select(
        fingerprint, "row", "table", fingerprint.bitwiseAND(col("mask")).alias("bits")
    )
    buckets = entries.groupBy(bucket_keys).count().where("count > 1")
    buckets = buckets.select(
        *bucket_keys, ceil(col("count") / page_rows).alias("pages")
    )
    entries = materialize(
        entries.join(materialize(buckets, "buckets"), bucket_keys), "tables"
    )

    own_page = pmod(xxhash64(fingerprint), "pages")
    each_page = expr("explode(sequence(0L, pages - 1))")
    pages = entries.groupBy(*bucket_keys, "pages", own_page.alias("page"))
    pages = pages.agg(collect_list("row").alias("rows")).withColumn(
        "read_by", each_page
    )
    probes = entries.select(
        fingerprint, *bucket_keys, own_page.alias("read_by"), each_page.alias("page")
    )

    def is_first_match(candidate: Column) -> Column:
        """Match a neighbour only in the first table where the pair collides, to deduplicate."""
        diff_bits = fingerprint.bitwiseXOR(candidate["fingerprint"])
        previous_masks = F.slice(masks, 1, col("table"))
        is_first = forall(previous_masks, lambda mask: mask.bitwiseAND(diff_bits) != 0)
        return (bit_count(diff_bits) <= radius) & (diff_bits != 0) & is_first

    candidates = probes.join(pages, [*bucket_keys, "page", "read_by"])
    matches = F.filter(
        array(F.filter("rows", is_first_match)), lambda rows: size(rows) > 0
    )
    return candidates.select(fingerprint, explode(matches).alias("close"))


def with_similar_documents(
    documents: DataFrame, radius: int = HAMMING_RADIUS, **search_options: int
) -> DataFrame:
    """Add near-duplicate statistics to `documents` (`doc_id`, `fingerprint`).

    `n_close` counts the other rows within Hamming distance `radius`, including identical
    fingerprints and duplicate rows. `first_close_id` is the minimum id among those rows and the row
    itself. Null fingerprints never match. Existing columns with these two names are overwritten.

    The input is read more than once, so it should be materialized.
    """
    groups = documents.where("fingerprint is not null").groupBy("fingerprint")
    groups = groups.agg(count("*").alias("members"), F.min("doc_id").alias("first_id"))
    groups = materialize(groups, "fingerprints")
    neighbours = find_similar_fingerprints(groups, radius, **search_options).select(
        "fingerprint", total(col("close.members")), array_min("close.first_id")
    )
    stats = groups.union(neighbours).groupBy("fingerprint")
    stats = stats.agg(
        (F.sum("members") - 1).alias("others"), F.min("first_id").alias("first_id")
    )
    stats = Lookup.measured(
        materialize(stats.where("others > 0"), "close"), "fingerprint"
    )

    packed = documents.select(struct("*").alias("row"), "fingerprint")
    row = col("row").withField("n_close", coalesce("others", lit(0)))
    row = row.withField("first_close_id", coalesce("first_id", "row.doc_id"))
    return stats.attach(packed, "row.doc_id").select(row.alias("row")).select("row.*")


def _long_literal(value: int) -> Column:
    """Return a signed long literal with the same 64-bit pattern as `value`."""
    return lit((value + 2**63) % 2**64 - 2**63).cast("long")


def _shift(direction: str, value: Column, num_bits: Column) -> Column:
    return call_function(f"shift{direction}", value, num_bits)


def _weighted_terms(text: Column | str) -> Column:
    """Compute each distinct word's `hash` and `weight` by run-length encoding the sorted hashes."""

    def encode_word(word: Column) -> Column:
        length = least(F.length(word), lit(_LENGTH_MASK))
        return xxhash64(word).bitwiseAND(~_LENGTH_MASK).bitwiseOR(length)

    def build_terms(hashes: Column) -> Column:
        def build_term(end: Column, previous_end: Column) -> Column:
            log_tf = F.length(F.bin(end - previous_end))
            weight = hashes[end].bitwiseAND(_LENGTH_MASK) * log_tf
            return struct(xxhash64(hashes[end]).alias("hash"), weight.alias("weight"))

        run_ends = transform(
            hashes, lambda h, i: when(~h.eqNullSafe(get(hashes, i + 1)), i)
        )
        return let(
            F.filter(run_ends, lambda i: i.isNotNull()),
            lambda ends: transform(
                ends,
                lambda end, run: build_term(end, coalesce(get(ends, run - 1), lit(-1))),
            ),
        )

    return let(
        sort_array(
            transform(find_matches(lower(or_empty(text)), WORD_PATTERN), encode_word)
        ),
        build_terms,
    )


def _sum_bit_weights(terms: Column) -> Column:
    """For each bit position, sum the weights of the terms whose hash has that bit set."""

    def sum_lanes(batch: Column, offset: int) -> Column:
        def add_term(acc: Column, term: Column) -> Column:
            bits = shiftright(term["hash"], offset).bitwiseAND(_LANE_ONES)
            return acc + bits * term["weight"]

        return aggregate(batch, _long_literal(0), add_term)

    def add_batch(bit_weights: Column, batch: Column) -> Column:
        def unpack(packed: Column, bit: Column) -> Column:
            shifted = _shift(
                "right", packed[bit % _LANE_BITS], bit.bitwiseAND(-_LANE_BITS)
            )
            return shifted.bitwiseAND(2**_LANE_BITS - 1)

        return let(
            array(*(sum_lanes(batch, offset) for offset in range(_LANE_BITS))),
            lambda packed: transform(
                bit_weights, lambda acc, bit: acc + unpack(packed, bit)
            ),
        )

    zeros = array_repeat(_long_literal(0), FINGERPRINT_BITS).cast("array<long>")
    return aggregate(chunk_array(terms, _TERMS_PER_BATCH), zeros, add_batch)
