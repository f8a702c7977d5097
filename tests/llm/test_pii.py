"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from stagetrail.llm import queries
from stagetrail.llm.pii import RedactionPolicy, find_personal_data
from stagetrail.llm.tables import DOCUMENTS
from tests.compare import assert_same_rows, index_rows_by
from tests.llm.samples import documents, make_prose


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_digits = (
        sum(divmod(digit << pos % 2, 10))
        for pos, digit in enumerate(extract_digits(text)[::-1])
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = (
    *"_@.- \n+()xé𝒳\ufeff0",
    *("a@b.c", "25", "256", "1.2.3.4"),
    *(
        "000000000007.0.0.1",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "+4222222222222",
    ),
)


def reference_spans(text: str | None) -> list[str]:
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_identifier_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(1500)]
    rows = [
        *enumerate([*texts, None, "", " ".join(texts)]),
        (None, "a@b.c"),
        (0, texts[0]),
    ]
    documents(spark, rows).write.parquet(DOCUMENTS.path(str(tmp_path)))
    result = queries.personal_data_spans(spark, str(tmp_path)).collect()

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        spans = ",".join(reference_spans(text))
        counts = (spans.count(f"{pii_type}:") for pii_type in REFERENCE_RULES)
        return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans

    without_terms = [(*row[:-1], row.spans.partition(",term:")[0]) for row in result]
    assert_same_rows(without_terms, [build_expected_row(*row) for row in rows])


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_masks_terms_by_disclosure_risk(request, session):
    padding = "the " * 30
    mention = "Quillon of Zarbury 90417: the q@z.example"
    texts = [f"{padding}𝒳{n} {mention} {padding}QUILLON" for n in range(6)]
    texts += [f"the {make_prose(n, 12)} of" for n in range(200)]
    texts += [
        "the Zarbury of 90417",
        *["Xanthe x@y.example"] * 5,
        None,
        "",
        "\ufeff+4222222222222.",
    ]
    input_df = documents(request.getfixturevalue(session), enumerate(texts))
    masked_df = find_personal_data(input_df).sanitised()
    assert masked_df.columns == input_df.columns
    masked = {
        doc_id: row.text for doc_id, row in index_rows_by(masked_df, "doc_id").items()
    }

    # Disclosure risk: Quillon 96% (occurs nowhere else); town and postcode 92% (once elsewhere).
    assert (
        masked[3]
        == f"{padding}𝒳3 [REMOVED] of [NAME] [NUMBER]: the [EMAIL] {padding}[REMOVED]"
    )
    assert all(masked[n] == texts[n] for n in (*range(6, 207), 212, 213))
    assert masked[207] == "Xanthe [EMAIL]"
    assert masked[214] == "\ufeff[PHONE]."


def test_context_window_includes_only_whole_terms(spark):
    texts = [f"{n} Farword Nearby q@z.example Closer Distant" for n in range(2)] + [
        "other"
    ] * 9
    policy = RedactionPolicy(generalise_at=0.5, remove_at=0.5, reach=7)
    masked_df = find_personal_data(
        documents(spark, enumerate(texts)), policy
    ).sanitised()
    assert (
        index_rows_by(masked_df, "doc_id")[0].text
        == "0 Farword [REMOVED] [EMAIL] [REMOVED] Distant"
    )


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_masks_terms_repeatedly_cooccurring_with_identifier_at_any_distance(
    request, session
):
    body = "the " * 60
    texts = [f"q@z.example r@z.example {body}once{n} Quillon" for n in range(6)]
    texts += [f"x@y.example {body}single{n} Xanthe" for n in range(5)] + [
        "x@y.example Xanthe"
    ]
    texts += [f"c@d.example {body}Copied"] * 6 + [
        f"the {make_prose(n, 12)}" for n in range(200)
    ]
    result = find_personal_data(
        documents(request.getfixturevalue(session), enumerate(texts))
    )
    expected = [f"[EMAIL] [EMAIL] {body}once{n} [REMOVED]" for n in range(6)]
    expected += [f"[EMAIL] {body}single{n} [REMOVED]" for n in range(5)] + [
        "[EMAIL] [REMOVED]"
    ]
    expected += [f"[EMAIL] {body}Copied"] * 6 + texts[18:]
    assert [
        row.text for row in result.sanitised().orderBy("doc_id").collect()
    ] == expected


def test_handles_very_long_texts(spark):
    many_emails = " é ".join(f"user{n}@mail.example" for n in range(20_000))
    texts = [
        many_emails,
        "1 " * 300_000,
        "7" * 500_000 + "@",
        "a@" + "b." * 200_000 + "c",
    ]
    masked_df = find_personal_data(documents(spark, enumerate(texts))).sanitised()
    expected = [" é ".join(["[EMAIL]"] * 20_000), *texts[1:3], "[EMAIL]"]
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == expected


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).spans().collect() == []
