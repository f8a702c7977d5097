"""Versioned Parquet tables with atomic overwrites, upserts and snapshot isolation for readers.

Plain Parquet has no `MERGE`, and overwriting a folder deletes the old rows before the new ones
exist. Each write therefore goes to a new folder and becomes visible only when a numbered commit
file references it:

    <table>/data/<random name>/part-*.parquet
    <table>/commits/<version>.json

A run that fails before committing leaves an orphaned folder that readers ignore. A merge writes
only the changed rows, which are applied to the base rows at read time (merge-on-read). Tables
read by key are sorted by it, so lookups can skip most files using Parquet statistics. Concurrent
writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, rank

from stagetrail.sources.folders import Folder

# Boolean tombstone column: `Table.merge` deletes the keys of rows where it is true.
DELETE_MARKER = "_remove"

MAX_CHANGE_FOLDERS = 8
COMPACTION_THRESHOLD = 0.25

Audit = Callable[[DataFrame], None]
ColumnTypes = dict[str, str]
# Metadata to store with a commit, or a function that computes it from the written rows.
CommitMetadata = Mapping[str, object] | Callable[[DataFrame], Mapping[str, object]]


@dataclass(frozen=True)
class _Commit:
    """A table version: its schema and data folders, ordered from base to latest changes.

    Each folder maps to its stored columns that have not since been dropped.
    """

    version: int = 0
    columns: ColumnTypes = field(default_factory=dict)
    folders: dict[str, ColumnTypes] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    notes: dict[str, object] = field(default_factory=dict)


class Table:
    """A versioned Parquet table stored under `path`.

    `audit` validates each new version after it is written and before it is visible to readers
    (write-audit-publish). If it raises, the table is unchanged.
    """

    def __init__(
        self, spark: SparkSession, path: str, audit: Audit | None = None
    ) -> None:
        self.spark = spark
        self._audit = audit
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        return self._folder.exists(_get_commit_path(1))

    def version(self) -> int:
        """Return the latest version, or 0 if none. Exponential search avoids listing commits."""
        latest, step = 0, 1
        while step:
            if self._folder.exists(_get_commit_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def notes(self) -> dict[str, object]:
        """Return the latest commit's metadata, such as source offsets."""
        return self._load().notes

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of `version` (default: latest). Later writes do not affect it."""
        return self._rows(self._load(version))

    def read_keys(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the latest version, applying `key_filter` before merging changes with the base."""
        return self._rows(self._load(), key_filter)

    def replace(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        *,
        order_by: Sequence[str] = (),
    ) -> Table:
        """Overwrite the table with `rows`, optionally sorted by `order_by` for key lookups."""
        written = self._write(rows, order_by)
        notes = self._noted(notes, written)
        self._commit(
            _Commit(self.version(), _get_column_types(rows), written, notes=notes)
        )
        return self

    def merge(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        notes: CommitMetadata | None = None,
        sync_columns: bool = False,
        is_read_by_key: bool = False,
    ) -> Table:
        """Upsert `rows` into the table by `key`.

        Keys must not be null. `sync_columns` evolves the schema to match `rows` without a rewrite:
        existing rows get null in new columns and lose dropped ones. With `is_read_by_key`, the
        table is sorted by key on the initial write; otherwise it is sorted during compaction.
        """
        commit = self._load()
        columns = _get_column_types(rows.drop(DELETE_MARKER))
        if not commit.folders:
            inserts_df = (
                rows.where(f"{DELETE_MARKER} is not true")
                if DELETE_MARKER in rows.columns
                else rows
            )
            return self.replace(
                inserts_df.drop(DELETE_MARKER),
                notes,
                order_by=key if is_read_by_key else (),
            )
        if commit.key not in ([], list(key)):
            raise ValueError(
                f"{self.path} is merged by {commit.key}, not by {list(key)}"
            )
        if columns != commit.columns and not sync_columns:
            mismatched = sorted(
                {name for name, _ in columns.items() ^ commit.columns.items()}
            )
            raise ValueError(
                f"the columns {mismatched} differ from those stored in {self.path}"
            )
        folders = {
            folder: {
                name: dtype
                for name, dtype in stored_types.items()
                if name in (*columns, DELETE_MARKER)
            }
            for folder, stored_types in commit.folders.items()
        }
        written = self._write(rows)
        notes = commit.notes | self._noted(notes, written)
        merge_commit = _Commit(
            commit.version, columns, folders | written, list(key), notes
        )
        self._commit(self._compacted(merge_commit))
        return self

    def compact(self) -> Table:
        """Compact the base and all changes into one folder that any Parquet reader can scan."""
        commit = self._load()
        if len(commit.folders) > 1:
            self._commit(
                replace(commit, folders=self._write(self._rows(commit), commit.key))
            )
        return self

    def folders(self, version: int | None = None) -> list[str]:
        """Return a version's data folders. After `replace` or `compact` there is exactly one."""
        return [f"{self.path}/{folder}" for folder in self._load(version).folders]

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """Return folders not referenced by the retained versions, for a retention job to delete.

        The result includes in-progress writes, so call this only when no writer is running.
        """
        latest = self.version()
        retained_versions = range(max(1, latest - keep_versions + 1), latest + 1)
        referenced = {
            folder for version in retained_versions for folder in self.folders(version)
        }
        all_folders = (
            f"{self.path}/data/{name}" for name in self._folder.children("data")
        )
        return [folder for folder in all_folders if folder not in referenced]

    def _compacted(self, commit: _Commit) -> _Commit:
        """Compact excess change folders into one, or into the base if large, to keep reads fast."""
        base, *change_folders = commit.folders
        if len(change_folders) <= MAX_CHANGE_FOLDERS:
            return commit
        compacted = self._write(
            _get_latest_changes(self._read_changes(commit), commit), commit.key
        )
        commit = replace(commit, folders={base: commit.folders[base], **compacted})
        if self._folder.size(*compacted) < COMPACTION_THRESHOLD * self._folder.size(
            base
        ):
            return commit
        return replace(commit, folders=self._write(self._rows(commit), commit.key))

    def _rows(
        self,
        commit: _Commit,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        if not commit.folders:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        base, *change_folders = commit.folders
        base_df = key_filter(self._read_folder(commit, base, commit.columns))
        if not change_folders:
            return base_df
        changes_df = key_filter(self._read_changes(commit))
        unchanged_df = base_df.join(changes_df, commit.key, "left_anti")
        upserts_df = (
            _get_latest_changes(changes_df, commit)
            .where(f"{DELETE_MARKER} is not true")
            .drop(DELETE_MARKER)
        )
        return upserts_df.unionByName(unchanged_df)

    def _read_changes(self, commit: _Commit) -> DataFrame:
        columns = {**commit.columns, DELETE_MARKER: "boolean"}
        change_dfs = (
            self._read_folder(commit, folder, columns).withColumn("_age", lit(age))
            for age, folder in enumerate(reversed(list(commit.folders)[1:]))
        )
        return reduce(DataFrame.unionByName, change_dfs)

    def _read_folder(
        self, commit: _Commit, folder: str, target_types: ColumnTypes
    ) -> DataFrame:
        stored_types = commit.folders[folder]
        rows = self._scan(folder, stored_types)
        if list(stored_types.items()) == list(target_types.items()):
            return rows
        exprs = {
            name: f"`{name}`" if name in stored_types else "null"
            for name in target_types
        }
        return rows.selectExpr(
            *(
                f"cast({exprs[name]} as {dtype}) as `{name}`"
                for name, dtype in target_types.items()
            )
        )

    def _scan(self, folder: str, columns: ColumnTypes) -> DataFrame:
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
        return self.spark.read.schema(schema).parquet(f"{self.path}/{folder}")

    def _noted(
        self, notes: CommitMetadata | None, written: dict[str, ColumnTypes]
    ) -> dict[str, object]:
        ((folder, columns),) = written.items()
        return dict(
            notes(self._scan(folder, columns)) if callable(notes) else notes or {}
        )

    def _write(
        self, rows: DataFrame, order_by: Sequence[str] = ()
    ) -> dict[str, ColumnTypes]:
        folder = f"data/{uuid4().hex}"
        if order_by:
            rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        rows.write.parquet(f"{self.path}/{folder}")
        return {folder: _get_column_types(rows)}

    def _load(self, version: int | None = None) -> _Commit:
        version = self.version() if version is None else version
        if not version:
            return _Commit()
        return _Commit(**json.loads(self._folder.read_text(_get_commit_path(version))))

    def _commit(self, pending_commit: _Commit) -> None:
        """Audit `pending_commit` and publish it as the version after the one it is based on."""
        commit = replace(pending_commit, version=pending_commit.version + 1)
        if self._audit:
            self._audit(self._rows(commit))
        self._folder.create_text(
            _get_commit_path(commit.version), json.dumps(asdict(commit))
        )


def _get_latest_changes(changes_df: DataFrame, commit: _Commit) -> DataFrame:
    """Return the most recently merged changes for each key."""
    if len(commit.folders) > 2:
        recency_rank = rank().over(Window.partitionBy(*commit.key).orderBy("_age"))
        changes_df = changes_df.withColumn("_age", recency_rank).where("_age = 1")
    return changes_df.drop("_age")


def _get_commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"


def _get_column_types(rows: DataFrame) -> ColumnTypes:
    return dict(rows.dtypes)
