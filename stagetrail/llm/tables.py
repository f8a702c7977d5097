"""Corpus input tables and their schemas."""

from stagetrail.sources.raw import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality bigint")
EMBEDDINGS = InputTable("embeddings", "vec_id bigint, embedding array<double>")
PAGES = InputTable("pages", "page_id bigint, url string, html string")
