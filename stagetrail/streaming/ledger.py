"""Streaming deduplication that relies only on a persisted table of seen keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stagetrail.operators.joins import KeySet
from stagetrail.session import materialize
from stagetrail.sources.tables import Table
from stagetrail.streaming.runner import is_batch_committed


@dataclass(frozen=True)
class SeenKeyStore:
    """Tracks the keys a stream has seen and the ID of the batch in which each first appeared.

    A batch is compared only with earlier batches, so replaying it after a restart gives the same
    result. Keys never expire, so duplicates are detected no matter how late they arrive.
    """

    table: Table
    key: Sequence[str] = ("event_id",)

    def first_sightings(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return distinct rows not seen in earlier batches. Rows sharing a key must be equal."""
        return (
            self.enter(batch.distinct(), batch_id)
            .where("is_new")
            .select(*batch.columns)
        )

    def enter(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Record the keys of `df` and return it with an `is_new` flag. Expects one row per key."""
        key_cols = list(self.key)
        df = materialize(df, "batch")
        flagged = df.withColumn("is_new", lit(True))
        if self.table.exists():
            seen = self.table.read_keys(KeySet.measured(df.select(key_cols)).keep)
            seen = seen.where(col("first_batch") < batch_id).selectExpr(
                *key_cols, "false as is_new"
            )
            flagged = materialize(
                df.join(seen, key_cols, "left").fillna({"is_new": True}), "judged"
            )
        if not is_batch_committed(self.table, batch_id):
            new_keys = flagged.where("is_new").selectExpr(
                *key_cols, f"{batch_id}L as first_batch"
            )
            self.table.merge(
                new_keys, key_cols, notes={"batch_id": batch_id}, is_read_by_key=True
            )
        return flagged
