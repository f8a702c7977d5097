"""Convert raw documents into a tokenized training data mix.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py INPUT OUTPUT

Each stage takes a session, the previous stage's output and the input directory. All stages except
the last preserve their input columns. Stages that run Python UDFs lower the Arrow batch size,
unless it is already set on the session.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stagetrail.llm.bpe import Tokenizer
from stagetrail.llm.jaccard import find_near_duplicates
from stagetrail.llm.mixing import plan_mix
from stagetrail.llm.pii import find_personal_data
from stagetrail.llm.queries import QUALITY_THRESHOLD, SOURCE_WEIGHTS, quality_model
from stagetrail.llm.shingles import JaccardSimilarity
from stagetrail.llm.tables import DOCUMENTS
from stagetrail.session import get_session, new_scratch_path, transient_scratch

# Each core holds several copies of a batch (64 MiB by default) outside the executor heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Keep all documents if there are no labels."""
    _configure_arrow_batch_size(spark)
    return docs.where(quality_model(docs, sf_dir).score("text") >= QUALITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, and all documents with no words."""
    _configure_arrow_batch_size(spark)
    return find_near_duplicates(
        docs, JaccardSimilarity(words=5, percent=80)
    ).survivors()


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, then recompute `n_chars`. No rows are dropped."""
    return (
        find_personal_data(docs)
        .sanitised()
        .withColumn("n_chars", length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, preserving its ID. Drop documents with no words."""
    return plan_mix(docs, SOURCE_WEIGHTS).whole_documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `ids` for each row. Null text produces no tokens."""
    _configure_arrow_batch_size(spark)
    return Tokenizer(spark).encode(docs)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_copies),
    ("pii", mask_personal_data),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final result.

    Each stage writes to a subdirectory of `output_dir` (by default under the shared scratch
    directory), which the next stage reads. A stage's temporary data is removed when it finishes.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        with transient_scratch():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for each stage's result")
    arguments = parser.parse_args()
    run(get_session(), arguments.input, arguments.output)
