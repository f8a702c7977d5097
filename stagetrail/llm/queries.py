"""Entry points that run each corpus operator on a full table, given a session and input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    crc32,
    floor,
    length,
    sha2,
    size,
    transform,
)

from stagetrail.llm import warc
from stagetrail.llm.bpe import Tokenizer
from stagetrail.llm.capture_index import index_captures
from stagetrail.llm.extraction import extract_main_text
from stagetrail.llm.jaccard import find_near_duplicates
from stagetrail.llm.mixing import plan_mix
from stagetrail.llm.pii import IDENTIFIER_KINDS, find_personal_data
from stagetrail.llm.quality import QualityModel, fit_quality_model
from stagetrail.llm.shingles import JaccardSimilarity
from stagetrail.llm.spans import format_spans
from stagetrail.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from stagetrail.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from stagetrail.llm.vector_search import VectorIndex, is_finite
from stagetrail.session import materialize, new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.5
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    query_stride: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Return the top `k` neighbours of every `query_stride`-th vector by fixed-point inner product."""
    fixed_point = transform("embedding", lambda x: floor(scale * x)).alias("embedding")
    vectors = EMBEDDINGS.read(spark, data_dir).where(is_finite("embedding"))
    vectors = vectors.select("vec_id", fixed_point)
    return VectorIndex.build(vectors).top_k(
        vectors.where(col("vec_id") % query_stride == 0), k
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a reweighted mix the same size as the corpus."""
    return plan_mix(DOCUMENTS.read(spark, data_dir), SOURCE_WEIGHTS).amounts()


def archived_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, index them, and return each page's record metadata."""
    output_dir = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(PAGES.read(spark, data_dir), output_dir)
    index = index_captures(warc.read_records(spark, output_dir, with_payloads=False))
    return warc.resolve_revisits(materialize(index, "captures")).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "timestamp"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, and its identifier and disclosing term spans."""

    def count_identifiers(kind: str) -> Column:
        return size(F.filter("identifiers", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return (
        find_personal_data(DOCUMENTS.read(spark, data_dir))
        .spans()
        .select(
            "doc_id",
            *(count_identifiers(kind).alias(f"n_{kind}") for kind in IDENTIFIER_KINDS),
            sha2(format_spans("identifiers"), 256).alias("base_sha256"),
            format_spans(concat("identifiers", "terms")).alias("spans"),
        )
    )


def near_copy_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    similarity: JaccardSimilarity = JaccardSimilarity(words=3, percent=90),
) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return find_near_duplicates(DOCUMENTS.read(spark, data_dir), similarity).classes()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule if any."""
    return classify_urls(PAGES.read(spark, data_dir), URL_RULES)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    texts = extract_main_text(PAGES.read(spark, data_dir))
    return texts.withColumn("n_chars", length("text").cast("long"))


def token_digests(
    spark: SparkSession, data_dir: str, *, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = Tokenizer(spark, ranks_path).encode(
        DOCUMENTS.read(spark, data_dir), with_decoded=True
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    documents = DOCUMENTS.read(spark, data_dir)
    score = quality_model(documents, data_dir).score("text")
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Fit the classifier on the labels in `data_dir`, excluding the held-out set."""
    labels = LABELS.read(documents.sparkSession, data_dir)
    return fit_quality_model(documents, labels.where(~is_held_out()))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the deterministic third of ids held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
