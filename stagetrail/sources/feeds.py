"""Incremental reads of append-only sources: detect the rows added since a previous run."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from stagetrail.functions.times import timestamp_literal

FeedOffset = Mapping[str, object]


def arrived_before(
    df: DataFrame, cutoff: datetime | None, column: str = "loaded_at"
) -> DataFrame:
    """Return the rows that arrived before `cutoff`, or all rows if it is None."""
    return df if cutoff is None else df.where(col(column) < timestamp_literal(cutoff))


@dataclass(frozen=True)
class FeedBatch:
    """New rows from a source, and the offset (`position`) to commit atomically with the output.

    If `are_everything` is true, this is a full reload and results from earlier offsets are invalid.
    """

    rows: DataFrame
    position: FeedOffset
    are_everything: bool


@dataclass(frozen=True)
class Feed:
    """An append-only source.

    Attributes:
        cutoff: For backfills, an exclusive upper bound on arrival time.
        rising: High-water mark columns, whose values usually increase. The first is arrival time.
    """

    rows: DataFrame
    cutoff: datetime | None = None
    rising: Sequence[str] = ("loaded_at",)

    @property
    def arrived(self) -> DataFrame:
        return arrived_before(self.rows, self.cutoff, self.rising[0])

    def since(self, offset: FeedOffset) -> FeedBatch:
        """Return the rows added since `offset`, or all rows if it is empty."""
        files = _files(self.rows)
        return self._by_files(files, offset) if files else self._by_values(offset)

    def _by_files(self, files: dict[str, str], offset: FeedOffset) -> FeedBatch:
        """Detect new rows by file, however old their timestamps, and skip fully processed files.

        If the cutoff leaves a file partly unread, the offset records the remaining time range. A
        changed or deleted file, or a cutoff earlier than the previous one, triggers a full reload.
        """
        arrived_at = col(self.rising[0])
        until = (self.cutoff or datetime.max).isoformat()
        is_incremental = (
            "files" in offset
            and files.keys() >= set(offset["files"])
            and until >= offset["until"]
        )
        new_files = files.keys() - set(offset["files"] if is_incremental else ())
        unread = dict(offset["unread"]) if is_incremental else {}

        def in_files(file_ids: Iterable[str]) -> Column:
            return col("_metadata.file_path").isin(
                [files[file_id] for file_id in file_ids]
            )

        df, new_files_df = self.arrived, self.rows
        if is_incremental:
            resumed_files = {
                file_id for file_id, (start, _) in unread.items() if start < until
            }
            is_new = in_files(new_files) | (
                arrived_at >= timestamp_literal(datetime.fromisoformat(offset["until"]))
            )
            df = df.where(in_files(new_files | resumed_files) & is_new)
            new_files_df = new_files_df.where(in_files(new_files))
        if self.cutoff and new_files:
            ids_by_path = {path: file_id for file_id, path in files.items()}
            unread_by_file = new_files_df.where(
                arrived_at >= timestamp_literal(self.cutoff)
            ).groupBy("_metadata.file_path")
            for path, *bounds in unread_by_file.agg(
                F.min(arrived_at), F.max(arrived_at)
            ).collect():
                unread[ids_by_path[path]] = [bound.isoformat() for bound in bounds]
        unread = {
            file_id: bounds for file_id, bounds in unread.items() if bounds[1] >= until
        }
        next_offset = {"files": sorted(files), "until": until, "unread": unread}
        return FeedBatch(df, next_offset, are_everything=not is_incremental)

    def _by_values(self, offset: FeedOffset) -> FeedBatch:
        """Detect rows above any high-water mark, for sources that are not plain file scans.

        A checksum verifies that the remaining rows are unchanged, at the cost of a scan.
        """
        df, types = self.arrived, dict(self.rows.dtypes)
        max_values = df.selectExpr(
            *(f"string(max({name})) as {name}" for name in self.rising)
        )
        next_offset = {
            "highest": max_values.first().asDict(),
            "checksum": _checksum(df),
        }
        if "highest" in offset:
            conditions = (
                lit(True) if mark is None else col(name) > lit(mark).cast(types[name])
                for name, mark in offset["highest"].items()
            )
            is_new = reduce(or_, conditions).eqNullSafe(True)
            if _checksum(df.where(~is_new)) == offset["checksum"]:
                return FeedBatch(df.where(is_new), next_offset, are_everything=False)
        return FeedBatch(df, next_offset, are_everything=True)


def _files(df: DataFrame) -> dict[str, str]:
    """Return the input file paths of `df`, keyed by a hash of path, size and modification time.

    The result is empty unless `df` is a plain file scan, since a filter may hide part of a file.
    """
    if df._jdf.queryExecution().optimizedPlan().nodeName() != "LogicalRelation":
        return {}
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in df.inputFiles()
    ]
    listing = df.sparkSession.read.format("binaryFile").load(paths)
    file_id = F.hex(xxhash64("path", "length", "modificationTime"))
    return dict(listing.select(file_id, "_metadata.file_path").collect())


def _checksum(df: DataFrame) -> str | None:
    return df.selectExpr("string(sum(xxhash64(*)::decimal(28, 0)))").first()[0]
