from __future__ import annotations

import gzip
import hashlib
import io
import random
import tracemalloc
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stagetrail import plain_sql
from stagetrail.llm import archive_files, queries, warc
from stagetrail.llm.capture_index import (
    SORT_KEY,
    capture_history,
    index_captures,
    loser_tree_merge,
)
from stagetrail.llm.tables import PAGES
from stagetrail.session import materialize
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.samples import make_pages_df, table

LARGE_PAYLOAD = "é" * 500
# Synthetic payload that mimics a WARC record boundary.
FAKE_HEADER_PAYLOAD = "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"


def make_resource_record(block: bytes, declared_length: int | None = None) -> bytes:
    """Build a WARC resource record as a third-party crawler might write it."""
    headers = "WARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2025-01-01T00:00:00Z"
    record_header = f"WARC/1.0\r\n{headers}\r\ncontent-length: {declared_length or len(block)}\r\n\r\n"
    return record_header.encode() + block + b"\r\n\r\n"


def test_responses_and_revisits_match_reference_sql(spark, tmp_path):
    payloads = [
        LARGE_PAYLOAD,
        LARGE_PAYLOAD,
        LARGE_PAYLOAD[1:] + "a",
        LARGE_PAYLOAD[1:] + "a",
        None,
        "",
        FAKE_HEADER_PAYLOAD,
        LARGE_PAYLOAD,
        LARGE_PAYLOAD + "!",
    ]
    pages_df = make_pages_df(
        spark,
        [
            (page_id, f"http://a.example/{page_id}", html)
            for page_id, html in enumerate(payloads)
        ],
    )
    pages_df.write.parquet(PAGES.path(str(tmp_path)))
    result_df = queries.archived_pages(spark, str(tmp_path)).drop(
        "url_key", "timestamp"
    )
    assert_matches_sql(result_df, plain_sql.statement("page_records"), tmp_path)


def test_edge_case_rows_round_trip_as_seekable_gzip_members(as_if_large, tmp_path):
    oversized_html = random.Random(1).randbytes(1_500_000).hex()
    rows = [
        (None, None, LARGE_PAYLOAD),
        (7, "u", LARGE_PAYLOAD),
        (7, "u", LARGE_PAYLOAD),
        (8, "a b\r\nX: 1", FAKE_HEADER_PAYLOAD),
        (9, "", oversized_html),
    ]
    warc.write_archives(
        make_pages_df(as_if_large, rows),
        archive_dir := str(tmp_path / "crawl"),
        archive_mib=1,
    )
    records = materialize(warc.read_records(as_if_large, archive_dir), "records")
    records = warc.resolve_revisits(records).collect()
    assert_same_rows(
        [
            (r.page_id, r.url, r.record_type, r.refers_to, r.payload_bytes)
            for r in records
        ],
        [
            (None, None, "revisit", 7, 1000),
            *[(7, "u", "response", None, 1000)] * 2,
            (8, "a%20b%0D%0AX:%201", "response", None, len(FAKE_HEADER_PAYLOAD)),
            (9, "", "response", None, len(oversized_html)),
        ],
    )
    for record in records:
        payload = next(
            html for page_id, _, html in rows if page_id == record.page_id
        ).encode()
        archive_bytes = Path(record.archive.removeprefix("file:")).read_bytes()
        member = gzip.decompress(
            archive_bytes[record.offset : record.offset + record.length]
        )
        assert member.startswith(b"WARC/1.1\r\n") and member in gzip.decompress(
            archive_bytes
        )
        assert record.payload_digest == hashlib.sha1(payload).hexdigest()
        assert record.payload == (None if record.refers_to else payload)


@pytest.mark.parametrize("options", [{}, {"stream_from_mib": 0}])
def test_corrupt_records_do_not_affect_valid_records(spark, tmp_path, options):
    pages_df = make_pages_df(
        spark, [(page_id, "u", f"page {page_id}") for page_id in range(4)]
    ).coalesce(1)
    warc.write_archives(pages_df, str(tmp_path / "whole"))
    archive_bytes = bytearray(next((tmp_path / "whole").glob("part-*")).read_bytes())
    # Deliberately corrupt one byte of the first record and truncate the last record.
    archive_bytes[40] ^= 0xFF
    (tmp_path / "hurt").mkdir()
    (tmp_path / "hurt" / "a.warc.gz").write_bytes(archive_bytes[:-50])
    records_df = warc.read_records(spark, str(tmp_path / "hurt"), **options)
    assert records_df.select("record_type", "page_id").collect() == [
        ("damaged", None),
        ("response", 1),
        ("response", 2),
        ("damaged", None),
    ]


@pytest.mark.parametrize("options", [{}, {"stream_from_mib": 0}])
def test_uncompressed_archive_is_split_by_content_length(spark, tmp_path, options):
    # Two Content-Length values are deliberately invalid: one is too small, one is far past EOF.
    raw_records = [
        make_resource_record(FAKE_HEADER_PAYLOAD.encode()),
        make_resource_record(b"abc", 1),
        make_resource_record(b"", 10**15),
        make_resource_record(b""),
    ]
    (tmp_path / "a b%20é.warc").write_bytes(b"".join(raw_records))
    records = warc.read_records(spark, str(tmp_path), **options).collect()
    assert [row.length for row in records] == [
        len(raw_record) for raw_record in raw_records
    ]
    assert [(row.record_type, row.payload) for row in records] == [
        ("resource", FAKE_HEADER_PAYLOAD.encode()),
        ("damaged", None),
        ("damaged", None),
        ("resource", b""),
    ]


def test_large_archive_is_streamed_with_bounded_memory(spark, tmp_path):
    member = gzip.compress(make_resource_record(random.Random(3).randbytes(2**16)))
    (tmp_path / "small.warc.gz").write_bytes(member)
    (large_path := tmp_path / "large.warc.gz").write_bytes(member * 500)
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", 2**20)
    records_df = warc.read_records(
        session, str(tmp_path), with_payloads=False, stream_from_mib=1
    )
    assert_same_rows(
        records_df.select("offset", "payload_bytes").collect(),
        [(n * len(member), 2**16) for n in (0, *range(500))],
    )

    tracemalloc.start()
    with archive_files.open_stream(f"file:{large_path}") as archive:
        count = sum(
            1 for _ in archive_files.iter_members(archive, large_path.stat().st_size)
        )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 500 and peak < large_path.stat().st_size / 5


def test_finds_gzip_member_after_invalid_prefix_of_any_length():
    member = gzip.compress(b"content")
    for length in (1, *range(8185, 8200), 20_000):
        data = b"?" * length + member
        actual = list(archive_files.iter_members(io.BytesIO(data), len(data)))
        assert actual == [(0, length, None), (length, len(member), b"content")]


def test_index_is_globally_sorted_and_splits_hot_url_across_partitions(spark, tmp_path):
    rng = random.Random(2)
    hot_urls = ("http://WWW.hot.example:80?b=2&a=1#top", "https://hot.example/?a=1&b=2")
    urls = [
        *hot_urls * 40,
        *(f"http://{rng.choice('aéz')}.example/{n}" for n in range(110)),
        None,
        "junk",
    ]
    rows = [
        (page_id, url, "", datetime(2025, 3, 9, 2, rng.randrange(60)))
        for page_id, url in enumerate(urls)
    ]
    captures_df = table(
        spark, "page_id long, url string, html string, at timestamp_ntz", rows
    )
    warc.write_archives(
        captures_df.repartition(5),
        archive_dir := str(tmp_path / "c"),
        fetched_at=col("at"),
    )
    index_df = materialize(
        index_captures(warc.read_records(spark, archive_dir), range_rows=30), "index"
    )

    keys = index_df.orderBy("part", "position").select(*SORT_KEY).collect()
    assert keys == sorted(keys) and len(keys) == len(rows)
    history = capture_history(index_df, hot_urls[0]).collect()
    assert {row.url_key for row in history} == {"example,hot)/?a=1&b=2"}
    assert [row.timestamp for row in history] == sorted(
        f"{r[3]:%Y%m%d%H%M%S}" for r in rows[:80]
    )
    assert len({row.part for row in history}) > 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(PAGES.path(str(tmp_path)))
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        warc.write_archives(make_pages_df(spark, []), str(tmp_path))


@given(st.lists(st.lists(st.integers(0, 9))))
def test_loser_tree_merge_matches_stable_sort(keys):
    runs = [
        [((key,), run) for key in sorted(run_keys)] for run, run_keys in enumerate(keys)
    ]
    assert list(loser_tree_merge(runs)) == sorted(
        entry for run in runs for entry in run
    )
