"""The warehouse storage layout: one folder per layer, with one subfolder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from stagetrail.session import new_scratch_path
from stagetrail.sources.batches import BatchLog
from stagetrail.sources.folders import Folder
from stagetrail.sources.tables import Audit, Table

# The layer of each model that can be persisted.
MODEL_LAYERS = {
    "stg_applications": "staging",
    "stg_events": "staging",
    "stg_products": "staging",
    "int_occurrences": "intermediate",
    "int_funnel_stages": "intermediate",
    "fct_applications": "marts",
    "fct_events": "marts",
    "dim_products": "marts",
}
# Models persisted by every build and refresh. The others are computed on demand.
PUBLISHED_MODELS = (
    "int_funnel_stages",
    "fct_applications",
    "fct_events",
    "dim_products",
)

_LOGS = "logs"
_INPUTS = "inputs"


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Return the warehouse at `root`, or a new empty one in the shared scratch folder."""
        return cls(
            spark, root.rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, self.path(layer, name))

    def model(self, name: str, audit: Audit | None = None) -> Table:
        return Table(self.spark, self.path(MODEL_LAYERS[name], name), audit)

    def log(self, name: str) -> BatchLog:
        return BatchLog(self.spark, self.path(_LOGS, name))

    def checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint path, inside the warehouse so it stays with the output."""
        return self.path("checkpoints", name)

    def tables(self) -> dict[str, Table | BatchLog]:
        """Return all existing tables and logs, keyed by name."""
        root = Folder(self.spark, self.root)
        candidates = (
            (name, self.log(name) if layer == _LOGS else self.table(layer, name))
            for layer in root.children()
            if layer != _INPUTS
            for name in root.children(layer)
        )
        return {name: table for name, table in candidates if table.exists()}

    def input_folder(self) -> str | None:
        """Return the most recently recorded input folder, if any."""
        folder = Folder(self.spark, f"{self.root}/{_INPUTS}")
        return next(map(folder.read_text, reversed(folder.children())), None)

    def remember_input(self, data_dir: str) -> None:
        """Record the input folder so inputs can be exposed as views alongside warehouse tables."""
        folder = Folder(self.spark, f"{self.root}/{_INPUTS}")
        if (path := Folder(self.spark, data_dir).absolute()) != self.input_folder():
            folder.create_text(f"{len(folder.children()):010d}", path)
