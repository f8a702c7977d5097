"""Full build of the warehouse."""

from __future__ import annotations

from functools import partial

from stagetrail.plans.models import Models
from stagetrail.session import run_concurrently
from stagetrail.sources.warehouse import Warehouse


def build(models: Models, warehouse: Warehouse) -> Models:
    """Overwrite the funnel table and the three marts without running data quality checks."""
    run_concurrently(
        warehouse.spark,
        partial(models.store, warehouse, "int_funnel_stages", "fct_applications"),
        partial(models.store, warehouse, "fct_events"),
        partial(models.store, warehouse, "dim_products"),
    )
    return models
