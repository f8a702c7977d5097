"""An append-only streaming sink that writes each micro-batch exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagetrail.sources.folders import Folder


class BatchLog:
    """A Parquet table under `path` with one `batch=<id>` partition per micro-batch.

    Each batch is written to a hidden folder and then renamed, so readers never see a partial
    batch. Like streaming checkpoints, this requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        return any(name.startswith("batch=") for name in self._folder.children())

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, ignoring it if it was committed before a restart."""
        self._folder.create_folder(f"batch={batch_id}", df.write.parquet)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._folder.path).drop("batch")
