"""Stream a gzipped or uncompressed WARC file, keeping only one record in memory at a time."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from itertools import takewhile
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

VERSION_PREFIX = b"WARC/"
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
# URI schemes of the file systems that a task can read from directly.
STREAMED_SCHEMES = (
    "abfs:",
    "abfss:",
    "file:",
    "gs:",
    "hdfs:",
    "s3:",
    "s3a:",
    "viewfs:",
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_CONTENT_LENGTH = re.compile(rb"(?i)\ncontent-length:[ \t]*([0-9]{1,18})\s")
_READ_BYTES = 8192
_BUFFER_BYTES = 4 * 2**20


def open_stream(path: str) -> BinaryIO:
    """Open a file by its Spark path, which must use one of the `STREAMED_SCHEMES`."""
    fs, file_path = FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
    return io.BufferedReader(fs.open_input_file(file_path), _BUFFER_BYTES)


def iter_members(
    archive: BinaryIO, size: int
) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield (offset, length, content) for each gzip member, or each record if uncompressed.

    A corrupt byte range has None as its content and extends to the next candidate member.
    """
    is_plain = archive.read(len(VERSION_PREFIX)) == VERSION_PREFIX
    start = 0
    while start < size:
        archive.seek(start)
        member = (
            _read_plain_record(archive, size)
            if is_plain
            else _decompress_member(archive)
        )
        if member is None:
            end = _find_marker(
                archive, VERSION_PREFIX if is_plain else _GZIP_MAGIC, start + 1, size
            )
        else:
            end = archive.tell()
        yield start, end - start, member
        start = end


def _decompress_member(archive: BinaryIO) -> bytes | None:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    parts = []
    try:
        while not decompressor.eof and (chunk := archive.read(_READ_BYTES)):
            parts.append(decompressor.decompress(chunk))
    except zlib.error:
        return None
    archive.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(parts) if decompressor.eof else None


def _read_plain_record(archive: BinaryIO, size: int) -> bytes | None:
    """Read one record, or return None unless its Content-Length ends at a record terminator."""
    start = archive.tell()
    length_match = _CONTENT_LENGTH.search(b"".join(takewhile(bytes.strip, archive)))
    if (
        not length_match
        or (end := archive.tell() + int(length_match[1]) + len(BLANK_LINE)) > size
    ):
        return None
    archive.seek(end - len(BLANK_LINE))
    if archive.read(len(BLANK_LINE)) != BLANK_LINE:
        return None
    archive.seek(start)
    return archive.read(end - start)


def _find_marker(archive: BinaryIO, marker: bytes, start: int, size: int) -> int:
    """Return the offset of the next `marker`, or the file size if there is none."""
    for offset in range(start, size, _READ_BYTES):
        archive.seek(offset)
        if (index := archive.read(_READ_BYTES + len(marker) - 1).find(marker)) >= 0:
            return offset + index
    return size
