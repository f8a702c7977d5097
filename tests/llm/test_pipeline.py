"""Tests for the corpus pipeline. All documents, including junk text and PII, are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from stagetrail.llm.bpe import Tokenizer
from stagetrail.llm.tables import DOCUMENTS, LABELS
from stagetrail.session import materialize
from tests.compare import assert_same_rows
from tests.llm.samples import make_prose, table, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
GOOD_DOCS = {n: make_prose(n, 2 * n) for n in range(100)}
JUNK_DOCS = {n: "### ".join(words(n, n)) for n in range(100, 130)}
PII_DOCS = {300: f"{make_prose(300, 80)} Write to someone@mail.example today."}


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(n, int(n in GOOD_DOCS)) for n in range(125)]
    table(spark, "doc_id long, quality int", labels).write.parquet(
        LABELS.path(str(tmp_path))
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    duplicates = {200: GOOD_DOCS[90], 201: GOOD_DOCS[90] + " Again."}
    texts = (
        GOOD_DOCS
        | JUNK_DOCS
        | duplicates
        | PII_DOCS
        | {None: make_prose("no id", 50), 400: None}
    )
    rows = [
        (n, text, None, (None, "a", "b")[(n or 0) % 3], None)
        for n, text in texts.items()
    ]
    docs_df = table(spark, SCHEMA, rows + rows[50:52])
    results = {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, folder), name)
        results[name] = docs_df.collect()
    ids = {
        name: Counter(row.doc_id for row in result) for name, result in results.items()
    }

    assert ids["quality"] == Counter([*texts.keys() - JUNK_DOCS, 50, 51])
    assert (
        ids["near_duplicates"]
        == ids["pii"]
        == Counter(texts.keys() - JUNK_DOCS - duplicates.keys())
    )
    masked = texts | {300: PII_DOCS[300].replace("someone@mail.example", "[EMAIL]")}
    assert all(row.text == masked[row.doc_id] for row in results["pii"])
    assert all(row.n_chars == len(row.text) for row in results["mix"])
    assert max(ids["mix"].values()) == 2 and set(ids["mix"]) < set(ids["pii"]) - {
        0,
        400,
    }
    decoded = Tokenizer(spark).decode(docs_df).collect()
    assert_same_rows(
        decoded, [(row.doc_id, row.text.encode()) for row in results["mix"]]
    )


def test_runs_all_stages_on_empty_corpus(spark, folder, tmp_path):
    table(spark, SCHEMA, []).write.parquet(DOCUMENTS.path(folder))
    result_df = corpus_pipeline.run(spark, folder, str(tmp_path / "out"))
    assert result_df.columns == ["doc_id", "n_tokens", "ids"] and result_df.isEmpty()
    assert {path.name for path in (tmp_path / "out").iterdir()} == set(
        dict(corpus_pipeline.STAGES)
    )
