"""Warehouse-backed model registry that decouples scoring from training."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.ml import PipelineModel

from stagetrail.session import create_literal_df
from stagetrail.sources.warehouse import Warehouse


def save_model(
    warehouse: Warehouse, name: str, model: PipelineModel, cutoff: datetime
) -> None:
    """Save a new model version, keeping older ones. It becomes current only once fully written."""
    registry_table = warehouse.table("predictions", name)
    model_dir = f"fitted/{uuid4().hex}"
    model.save(f"{registry_table.path}/{model_dir}")
    metadata = {"folder": model_dir, "cutoff": cutoff}
    registry_table.replace(
        create_literal_df(
            warehouse.spark, [metadata], "folder string, cutoff timestamp_ntz"
        )
    )


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model version saved under `name`."""
    registry_table = warehouse.table("predictions", name)
    return PipelineModel.load(
        f"{registry_table.path}/{registry_table.read().first().folder}"
    )
