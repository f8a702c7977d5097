"""Write pages to WARC 1.1 archives and read archives back.

Each record is a separate gzip member, so readers can seek to it. I/O uses Spark's built-in writer
and reader, so any file system that Spark supports works, and a lost executor leaves no partially
written archive. Files keep their Spark-generated names, which end in `.txt`.
Gigabyte-scale files from other crawlers, gzipped or uncompressed, are streamed instead.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    sha1,
    struct,
    substring,
    translate,
)

from stagetrail.llm import archive_files
from stagetrail.llm.archive_files import BLANK_LINE, GZIP_WBITS
from stagetrail.llm.batches import map_rows, batch_by_size
from stagetrail.llm.expressions import or_empty
from stagetrail.operators.joins import Lookup
from stagetrail.session import materialize
from stagetrail.sources.folders import Folder

REVISIT_THRESHOLD_BYTES = 1000
ARCHIVE_MIB = 16
STREAM_THRESHOLD_MIB = 64
UNKNOWN_TIME = datetime(1970, 1, 1)
UNKNOWN_URL = "about:invalid"

RECORD_FIELDS = (
    "archive string, offset long, length long, record_type string, record_id string, url string, "
    "date string, page_id long, refers_to_record string, payload_digest string, "
    "payload_bytes long, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    fetched_at: Column | None = None,
    revisit_threshold_bytes: int = REVISIT_THRESHOLD_BYTES,
    archive_mib: int = ARCHIVE_MIB,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) into a new folder.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    `revisit_threshold_bytes` are deduplicated: the row with the largest id becomes a response
    record and the others become revisit records. Null ids sort lowest, and tied rows are all
    responses. A null URL is written as `UNKNOWN_URL`; whitespace and control characters in URLs are
    percent-encoded.

    Args:
        fetched_at: Each page's fetch time as a naive UTC timestamp. Falls back to `UNKNOWN_TIME`.
        archive_mib: Approximate maximum file size in MiB.
    """
    timestamp = lit(None) if fetched_at is None else fetched_at
    timestamp = coalesce(
        timestamp.cast("timestamp_ntz").cast("string"), lit(str(UNKNOWN_TIME))
    )
    captures = pages.select(
        "page_id",
        coalesce("url", lit(UNKNOWN_URL)).alias("url"),
        concat(translate(substring(timestamp, 1, 19), " ", "T"), lit("Z")).alias(
            "date"
        ),
        or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    originals = (
        captures.where(F.length("payload") >= revisit_threshold_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url", "date")).alias("last"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .selectExpr(
            "digest",
            "last.page_id as last_id",
            "last.url as last_url",
            "last.date as last_date",
        )
    )
    originals = Lookup.measured(materialize(originals, "originals"), "digest")
    records = originals.attach(captures, "page_id").selectExpr(
        *("page_id", "url", "date", "digest", "length(payload)"),
        "if(last_id is null or page_id = last_id, payload, null)",
        *("last_id", "last_url", "last_date"),
    )

    # The text writer appends a separator to every row. Each row is therefore a batch of gzip
    # members followed by an empty member, whose last byte (always 0) is supplied by the separator.
    trailer = zlib.compress(b"", wbits=GZIP_WBITS)[:-1]

    def compress_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        members = (
            zlib.compress(_serialize_record(*row), 3, GZIP_WBITS) for row in rows
        )
        return (
            (b"".join([*batch, trailer]),)
            for batch in batch_by_size(members, len, 2**20)
        )

    batches = map_rows(records, compress_records, "run binary").select(
        col("run").cast("string")
    )
    batches.write.option("maxRecordsPerFile", archive_mib).text(
        folder, "none", lineSep="\0"
    )


def read_records(
    spark: SparkSession,
    folder: str,
    *,
    with_payloads: bool = True,
    stream_from_mib: int = STREAM_THRESHOLD_MIB,
) -> DataFrame:
    """Read the archives in a folder into one row per record, with the schema `RECORD_FIELDS`.

    `offset` and `length` locate the record's gzip member, or the record itself in an uncompressed
    file. Size and SHA-1 are computed from the payload as read; revisit records have a null size and
    their declared digest. Corrupt data yields a row of type `damaged`, and parsing resumes after it.

    Args:
        stream_from_mib: Size threshold for streaming. Spark loads each file whole, so files of at
            least this size are opened through Arrow instead, using the executor's own credentials
            and holding one member in memory at a time. On file systems that Arrow does not support,
            all files are read through Spark.
    """

    def parse_archives(files: Iterator[tuple]) -> Iterator[tuple]:
        for path, size, content in files:
            archive = (
                archive_files.open_stream(path)
                if content is None
                else io.BytesIO(content)
            )
            with archive:
                for offset, length, member in archive_files.iter_members(archive, size):
                    for *fields, payload in _parse_member(member):
                        yield path, offset, length, *fields, (
                            payload if with_payloads else None
                        )

    files = (
        spark.read.format("binaryFile").load(folder).select("path", "length", "content")
    )
    if Folder(spark, folder).absolute().startswith(archive_files.STREAMED_SCHEMES):
        # The length filter is pushed down to the scan and applied before a file is opened.
        is_large = col("length") >= stream_from_mib * 2**20
        large_files = files.where(is_large).withColumn("content", lit(None))
        files = files.where(~is_large).union(large_files)
    return map_rows(files, parse_archives, RECORD_FIELDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's size and digest from its response, and add that page id as `refers_to`.

    Revisits whose response is missing from `records` keep their nulls. The input is read more than
    once, so it should be materialized.
    """
    referenced_ids = records.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    aliases = {
        "refers_to": "page_id",
        "full_bytes": "payload_bytes",
        "full_digest": "payload_digest",
    }
    originals = (
        records.where("record_type = 'response'")
        .groupBy("record_id")
        .agg(*(F.max(column).alias(name) for name, column in aliases.items()))
        .join(referenced_ids, "record_id", "left_semi")
        .withColumnRenamed("record_id", "refers_to_record")
    )
    originals = Lookup.measured(materialize(originals, "originals"), "refers_to_record")
    return (
        originals.attach(records, "offset")
        .withColumn("payload_bytes", coalesce("payload_bytes", "full_bytes"))
        .withColumn("payload_digest", coalesce("full_digest", "payload_digest"))
        .select(*records.columns, "refers_to")
    )


def _record_id(page_id: int | None, url: str, date: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {date} {digest} {url}').urn}>"


def _escape_header_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _serialize_record(
    page_id: int | None,
    url: str,
    date: str,
    digest: str,
    size: int,
    payload: bytes | None,
    *original: int | str | None,
) -> bytes:
    """Serialize a response, or a revisit of `original` (page id, URL, date) if `payload` is None."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    block = http.encode() + BLANK_LINE + (payload or b"")
    headers = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": _record_id(page_id, url, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-Id": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if payload is None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(*original, digest)
        headers["WARC-Refers-To-Target-URI"] = _escape_header_url(original[1])
        headers["WARC-Refers-To-Date"] = original[2]
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def _parse_member(member: bytes | None) -> Iterator[tuple]:
    """Yield the fields of each record in a member, starting at `record_type`."""
    start = 0
    try:
        while member is None or start < len(member):
            headers, block, start = _split_record(member or b"", start)
            yield _extract_record_fields(headers, block)
    except (KeyError, ValueError):
        yield "damaged", *[None] * 8


def _split_record(data: bytes, start: int) -> tuple[dict[str, str], bytes, int]:
    """Parse the record at `start`; return its headers, its block and the next record's offset."""
    header_end = data.index(BLANK_LINE, start)
    version, *lines = data[start:header_end].decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    block_start = header_end + len(BLANK_LINE)
    end = block_start + int(headers["content-length"])
    if (
        not version.startswith("WARC/")
        or end < block_start
        or not data.startswith(BLANK_LINE, end)
    ):
        raise ValueError("not a WARC record")
    return headers, data[block_start:end], end + len(BLANK_LINE)


def _extract_record_fields(headers: dict[str, str], block: bytes) -> tuple:
    record_type = headers["warc-type"]
    url = headers.get("warc-target-uri")
    url = None if url == UNKNOWN_URL else url
    page_id = int(headers["page-id"]) if "page-id" in headers else None
    metadata = (
        record_type,
        headers["warc-record-id"],
        url,
        headers["warc-date"],
        page_id,
    )
    if record_type == "revisit":
        digest_match = re.fullmatch(
            "sha1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "")
        )
        digest = digest_match and base64.b32decode(digest_match[1]).hex()
        return *metadata, headers.get("warc-refers-to"), digest, None, None
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    return *metadata, None, hashlib.sha1(payload).hexdigest(), len(payload), payload
