from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from stagetrail.llm import queries
from stagetrail.llm.quality import Gaussian, fit_quality_model
from stagetrail.llm.tables import DOCUMENTS, LABELS
from tests.compare import index_rows_by
from tests.llm.samples import documents, make_prose, table, words


def make_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text."""
    tokens = words(seed, 100 + seed)
    return (" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(tokens[:2] * 80))[
        seed % 3
    ]


def compute_scores(spark, rows: list[tuple], labels: list[tuple]) -> list[float]:
    input_df = documents(spark, rows)
    model = fit_quality_model(
        input_df, table(spark, "doc_id long, quality int", labels)
    )
    return [score for (score,) in input_df.select(model.score("text")).collect()]


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = LABELS.read(spark, data_dir)
    scored = queries.quality_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in scored
            if row.held_out and row.quality == label
        ]
        assert np.mean(correct) >= 0.98


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    modified_dir = str(tmp_path)
    flipped = when(queries.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    LABELS.read(spark, data_dir).withColumn("quality", flipped).write.parquet(
        LABELS.path(modified_dir)
    )
    DOCUMENTS.read(spark, data_dir).drop("lang", "source").repartition(3).write.parquet(
        DOCUMENTS.path(modified_dir)
    )
    original_scores, modified_scores = (
        index_rows_by(queries.quality_scores(spark, path), "doc_id")
        for path in (data_dir, modified_dir)
    )
    assert original_scores == modified_scores


def test_handles_edge_case_rows_and_invalid_labels(as_if_large):
    rows = [
        (n, make_junk_text(n) if n % 4 == 0 else make_prose(n, 1 + 3 * n))
        for n in range(120)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(90)] * 2 + [
        (None, 0),
        (91, None),
        (92, 7),
        (1, 0),
    ]
    scores = compute_scores(
        as_if_large,
        [*rows, rows[5], (None, None), (200, ""), (201, make_junk_text(300_000))],
        labels,
    )
    assert [score >= 0.5 for score in scores[:120]] == [n % 4 > 0 for n in range(120)]
    assert (
        scores[120] == scores[5]
        and 0 <= scores[121] == scores[122] <= 1
        and scores[123] < 0.5
    )


def test_falls_back_to_prior_when_a_class_is_missing(spark):
    rows = [(1, "some text"), (2, None)]
    assert compute_scores(spark, rows, []) == [0.5, 0.5]
    assert compute_scores(spark, rows, [(1, 1), (2, 1)]) == pytest.approx([0.75, 0.75])
    assert compute_scores(spark, [], [(1, 1)]) == []


def test_log_density_from_cached_factor_matches_closed_form():
    points = np.random.default_rng(1).normal(size=(50, 4)) @ np.triu(np.ones((4, 4)))
    mean = points.mean(axis=0)
    covariance = np.cov(points.T)
    distances = (((points - mean) @ np.linalg.inv(covariance)) * (points - mean)).sum(
        axis=1
    )
    expected = -(distances + np.log(np.linalg.det(covariance))) / 2
    assert Gaussian.of(mean, covariance).log_density(points) == pytest.approx(expected)
