"""Detect and redact PII: identifiers and the terms that disclose them (Sánchez and Batet, 2016).

Masking an address is of little use if a name or an account number beside it identifies the same
person. Over all `N` documents, an identifier `c` has information content `IC(c) = log(N / n(c))`,
and its pointwise mutual information with a term `t` is `PMI(c, t) = log(N n(c, t) / (n(c) n(t)))`,
where `n(c, t)` counts the documents containing both. The term's disclosure score is `PMI / IC`: 0
if the two are independent, and near 1 if the term occurs nowhere else. A term that co-occurs with
an identifier in only one text must be within its context window; one that co-occurs in two or more
distinct texts may appear anywhere in them.

`n(t)` is smoothed as if one more text contained the term without the identifier. A word seen only
once therefore scores low in a small corpus, where that is common, and high in a large one.

This module uses only DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    first,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    try_divide,
    upper,
    when,
    xxhash64,
)

from stagetrail.llm.expressions import digest, let, find_matches, or_empty, total
from stagetrail.llm.spans import (
    SPANS_TYPE,
    sort_spans,
    find_spans,
    empty_spans,
    running_max_ends,
    replace_spans,
    with_text_slicer,
)
from stagetrail.operators.joins import Lookup, fits_broadcast
from stagetrail.session import materialize

# The lookbehinds and possessive quantifiers do not change what matches. They prevent a long run of
# letters or digits from being rescanned at every character, and from overflowing the stack.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
REDACTION_PLACEHOLDER = "[REMOVED]"
CONTEXT_WINDOW = 100


@dataclass(frozen=True)
class RedactionPolicy:
    """Thresholds for redacting terms that disclose an identifier.

    Attributes:
        generalise_at: The minimum disclosure score to replace a term with [NAME], [NUMBER] or [WORD].
        remove_at: The minimum disclosure score to use [REMOVED], which also hides the term's type.
        reach: If set, only terms within this many code points count, and only with no other
            identifier in between. By default, terms within `CONTEXT_WINDOW` count, as do
            repeatedly co-occurring terms at any distance.
    """

    generalise_at: float = 0.9
    remove_at: float = 0.95
    reach: int | None = None


def find_identifiers(text: Column | str) -> Column:
    """Return all identifier spans, ordered by kind and then start. Different kinds may overlap."""
    text = or_empty(text)

    def find_valid_spans(kind: str, pattern: str, is_valid) -> Column:
        return F.filter(
            find_spans(text, pattern, kind), lambda span: is_valid(span["value"])
        )

    emails = when(text.contains("@"), find_spans(text, EMAIL_PATTERN, "email"))
    numbers = concat(
        find_valid_spans("ip", IP_PATTERN, _is_ip),
        find_valid_spans("card", CARD_PATTERN, _is_card),
        find_valid_spans("phone", PHONE_PATTERN, _is_phone),
    )
    numbers = when(text.rlike("[0-9]"), numbers)
    return concat(emails.otherwise(empty_spans()), numbers.otherwise(empty_spans()))


@dataclass(frozen=True)
class PiiFindings:
    """PII detection results: each input `row` with its `identifiers` and disclosing `terms` spans."""

    rows: DataFrame

    def spans(self) -> DataFrame:
        """Return `doc_id`, `identifiers` and `terms`. A term's `value` is its replacement text."""
        return self.rows.select("row.doc_id", "identifiers", "terms")

    def sanitised(self) -> DataFrame:
        """Return the input with all findings masked in `text`. Texts without any are unchanged."""

        def mask(span: Column) -> Column:
            label = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(span["kind"] == "term", span["value"]).otherwise(label)

        spans = concat("identifiers", "terms")
        text = let(
            spans, lambda pii_spans: replace_spans(col("row.text"), pii_spans, mask)
        )
        return self.rows.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def find_personal_data(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> PiiFindings:
    """Find the identifiers in `documents` (`doc_id`, `text`) and the terms that disclose them.

    A disclosing term is flagged throughout every text where it co-occurs with the identifier, so
    texts without identifiers, including null or empty ones, have no findings. Duplicate rows and
    texts count towards frequencies, but not as independent evidence. Thresholds are inclusive.
    An identifier that appears in every document has no information content to disclose.
    """
    pii_docs = materialize(_documents_with_identifiers(documents), "bearers")
    window_size = CONTEXT_WINDOW if policy.reach is None else policy.reach
    context_terms = materialize(
        _find_context_terms(pii_docs, window_size), "neighbours"
    )
    disclosing_terms = materialize(
        _find_disclosing_terms(documents, pii_docs, context_terms, policy), "revealing"
    )
    span_lookup = Lookup.measured(
        materialize(_find_term_spans(pii_docs, disclosing_terms, policy), "terms"),
        "digest",
    )
    df = documents.select(struct("*").alias("row"), digest("text").alias("digest"))
    return PiiFindings(
        span_lookup.attach(df, "row.doc_id").select(
            "row",
            find_identifiers("row.text").alias("identifiers"),
            coalesce(from_json("terms", SPANS_TYPE), empty_spans()).alias("terms"),
        )
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_card(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, digit).otherwise(doubled)

    values = transform(find_matches(reverse(value), "[0-9]"), luhn_value).cast(
        "array<int>"
    )
    return when(length(_extract_digits(value)).between(13, 19), total(values) % 10 == 0)


def _extract_terms(text: Column) -> Column:
    return array_distinct(find_matches(lower(text), TERM_PATTERN))


def _documents_with_identifiers(documents: DataFrame) -> DataFrame:
    """Return the rows that contain identifiers. Filtering via `explode` scans each text only once."""
    non_empty_spans = F.filter(
        array(sort_spans(find_identifiers("text"))), lambda spans: size(spans) > 0
    )
    df = documents.select("text", explode(non_empty_spans).alias("spans"))
    return df.withColumn("digest", digest("text"))


def _find_context_terms(pii_docs: DataFrame, window_size: int) -> DataFrame:
    """Return the context `terms` and the text's row count (`copies`) per distinct text and `entity`."""
    spans = col("spans")

    def build_mention(
        span: Column, index: Column, max_ends: Column, slice_text
    ) -> Column:
        # Read one extra code point on each side; a term that overlaps it is outside the window.
        window_start = span["start"] - window_size - 1
        window_end = span["end"] + window_size + 1
        before = slice_text(greatest(window_start, max_ends[index]), span["start"])
        after = slice_text(
            max_ends[index + 1], least(window_end, get(spans, index + 1)["start"])
        )
        before = regexp_replace(
            before, rf"(?s)\A(?=.{{{window_size + 1}}}){TERM_PATTERN}", ""
        )
        after = regexp_replace(
            after, rf"(?s){TERM_PATTERN}\z(?<=.{{{window_size + 1}}})", ""
        )
        value = when(span["kind"].isin("card", "phone"), _extract_digits(span["value"]))
        entity = xxhash64(span["kind"], value.otherwise(lower(span["value"])))
        return struct(
            entity.alias("entity"),
            _extract_terms(concat_ws(" ", before, after)).alias("terms"),
        )

    mentions = let(
        running_max_ends(spans),
        lambda max_ends: with_text_slicer(
            col("text"),
            lambda slice_text: transform(
                spans,
                lambda span, index: build_mention(span, index, max_ends, slice_text),
            ),
        ),
    )
    return (
        pii_docs.select("digest", posexplode(mentions).alias("place", "mention"))
        .groupBy(
            "digest",
            "place",
            "mention.entity",
            array_join("mention.terms", " ").alias("near"),
        )
        .agg(count("*").alias("copies"))
        .groupBy("digest", "entity")
        .agg(
            F.max("copies").alias("copies"),
            array_distinct(flatten(collect_set(find_matches("near", "[^ ]+")))).alias(
                "terms"
            ),
        )
    )


def _find_cooccurring_terms(pii_docs: DataFrame, context_terms: DataFrame) -> DataFrame:
    """Pair each `entity` that occurs in multiple distinct texts with every `term` in those texts.

    Entities that occur in exactly the same texts are disclosed by the same terms, so they are
    deduplicated to one representative. Two versions of an address list therefore cost O(words)
    rather than O(words * addresses).
    """
    text_set_hashes = (bit_xor(xxhash64(lit(seed), "digest")) for seed in range(2))
    recurring = context_terms.groupBy("entity")
    recurring = recurring.agg(
        count("*").alias("texts"), array(*text_set_hashes).alias("which")
    )
    recurring = (
        recurring.where("texts > 1")
        .groupBy("which")
        .agg(F.min("entity").alias("entity"))
    )
    mentions = context_terms.join(
        materialize(recurring, "recurring"), "entity", "left_semi"
    )
    mentions = materialize(mentions.select("digest", "entity", "copies"), "mentions")
    if fits_broadcast(mentions):
        mentions = broadcast(mentions)
        pii_docs = pii_docs.join(mentions, "digest", "left_semi")
    texts = pii_docs.groupBy("digest").agg(first("text").alias("text"))
    words = texts.select("digest", explode(_extract_terms(col("text"))).alias("term"))
    return words.join(mentions, "digest")


def _find_disclosing_terms(
    documents: DataFrame,
    pii_docs: DataFrame,
    context_terms: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return each distinct text's terms that meet the disclosure threshold for any of its entities."""
    cooccurrences = context_terms.select(
        "digest", "entity", "copies", explode("terms").alias("term")
    )
    cooccurrences = cooccurrences.withColumn("is_near", lit(True))
    if policy.reach is None:
        cooccurrences = cooccurrences.unionByName(
            _find_cooccurring_terms(pii_docs, context_terms).withColumn(
                "is_near", lit(False)
            )
        )
    pair_keys = ["entity", "term", "is_near"]
    pair_counts = cooccurrences.groupBy(pair_keys).agg(
        F.sum("copies").alias("together"),
        avg("copies").alias("one_text"),
        count("*").alias("texts"),
    )
    pair_counts = materialize(pair_counts.where("is_near or texts > 1"), "pairs")
    entity_counts = context_terms.groupBy("entity").agg(
        F.sum("copies").alias("with_entity")
    )

    occurrences = documents.select(explode(_extract_terms(col("text"))).alias("term"))
    if fits_broadcast(candidates := pair_counts.select("term").distinct()):
        occurrences = occurrences.join(broadcast(candidates), "term", "left_semi")
    term_counts = occurrences.groupBy("term").agg(count("*").alias("with_term"))

    information_content = log(lit(documents.count()) / col("with_entity"))
    pmi = information_content + log(expr("together / (with_term + one_text)"))
    disclosure = try_divide(pmi, information_content)
    disclosing_pairs = (
        pair_counts.join(materialize(entity_counts, "entities"), "entity")
        .join(materialize(term_counts, "frequencies"), "term")
        .select(*pair_keys, disclosure.alias("disclosure"))
        .where(col("disclosure") >= policy.generalise_at)
    )
    max_disclosure = F.max("disclosure").alias("disclosure")
    return (
        cooccurrences.join(disclosing_pairs, pair_keys)
        .groupBy("digest", "term")
        .agg(max_disclosure)
    )


def _find_term_spans(
    pii_docs: DataFrame, disclosing_terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the spans and replacements of each distinct text's disclosing terms, as JSON."""
    if fits_broadcast(flagged_digests := disclosing_terms.select("digest").distinct()):
        pii_docs = pii_docs.join(broadcast(flagged_digests), "digest", "left_semi")
    if fits_broadcast(disclosing_terms):
        disclosing_terms = broadcast(disclosing_terms)
    texts = pii_docs.groupBy("digest").agg(first("text").alias("text"))
    words = texts.join(flagged_digests, "digest", "left_semi").select(
        "digest", inline(find_spans(col("text"), TERM_PATTERN, "term"))
    )
    replacement = (
        when(col("disclosure") >= policy.remove_at, REDACTION_PLACEHOLDER)
        .when(col("value").rlike(r"\p{N}"), "[NUMBER]")
        .when(col("value").rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    spans = collect_list(struct("kind", "start", "end", replacement.alias("value")))
    return (
        words.withColumn("term", lower("value"))
        .join(disclosing_terms, ["digest", "term"])
        .groupBy("digest")
        .agg(to_json(sort_array(spans)).alias("terms"))
    )
