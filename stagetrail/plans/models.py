"""The eight warehouse models, defined as a DAG of lazy DataFrames."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame

from stagetrail.operators import staging
from stagetrail.operators.facts import application_fact, event_fact
from stagetrail.operators.funnel import funnel_stages, status_occurrences
from stagetrail.operators.joins import Lookup
from stagetrail.session import materialize, run_concurrently
from stagetrail.settings import RunSettings
from stagetrail.sources.raw import RawTables
from stagetrail.sources.warehouse import MODEL_LAYERS, PUBLISHED_MODELS, Warehouse


class Models:
    """Derives each model from its parents on first use, unless materialized data overrides it."""

    def __init__(self, raw: RawTables, settings: RunSettings) -> None:
        self.raw = raw
        self.settings = settings
        self._stored: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in MODEL_LAYERS:
            raise KeyError(
                f"no model is called {name}; there are {', '.join(MODEL_LAYERS)}"
            )
        return getattr(self, name)

    def store(self, warehouse: Warehouse, *names: str) -> None:
        """Overwrite these models' tables in order. Downstream models read the stored rows."""
        for name in names:
            self._stand_in(name, warehouse.model(name).replace(self[name]).read())

    def compute_once(self, *names: str) -> None:
        """Materialize these models to the scratch directory in order, unless already stored."""
        for name in names:
            if name not in self._stored:
                self._stand_in(name, materialize(self[name], name))

    def ready_for_checks(self) -> Models:
        """Materialize the models shared by several checks to avoid recomputing them."""
        run_concurrently(
            self.raw.events.sparkSession,
            partial(self.compute_once, "int_occurrences"),
            partial(self.compute_once, "int_funnel_stages", "fct_applications"),
        )
        return self

    def adopt_stored(self, warehouse: Warehouse) -> Models:
        """Read published models from their tables, where they exist, instead of deriving them."""
        for name in PUBLISHED_MODELS:
            if (table := warehouse.model(name)).exists():
                self._stand_in(name, table.read())
        return self

    @cached_property
    def stg_applications(self) -> DataFrame:
        return staging.clean_applications(self.raw.application_feed.arrived)

    @cached_property
    def stg_events(self) -> DataFrame:
        tie_breakers = [
            name for name in self.settings.funnel.tie_breakers if name != "event_id"
        ]
        return staging.clean_events(self.raw.event_feed.arrived, keep=tie_breakers)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.clean_products(self.raw.products)

    @cached_property
    def int_occurrences(self) -> DataFrame:
        return status_occurrences(self.stg_events)

    @cached_property
    def int_funnel_stages(self) -> DataFrame:
        return self.stages_of(self.stg_events)

    @cached_property
    def fct_applications(self) -> DataFrame:
        return self.fact_of(self.stg_applications, self.int_funnel_stages)

    @cached_property
    def fct_events(self) -> DataFrame:
        return event_fact(self.stg_events, self.stg_applications, self.settings.funnel)

    @cached_property
    def dim_products(self) -> DataFrame:
        return self.stg_products

    def stages_of(self, events: DataFrame) -> DataFrame:
        """Build funnel rows from the given cleaned events, such as an incremental run's subset."""
        return funnel_stages(events, self.settings.funnel)

    def fact_of(self, applications: DataFrame, stages: DataFrame) -> DataFrame:
        """Build fact rows from the given cleaned applications and their funnel rows."""
        return application_fact(applications, stages, self._products, self.settings)

    def _stand_in(self, name: str, stored_df: DataFrame) -> None:
        setattr(self, name, stored_df)
        self._stored.add(name)

    @cached_property
    def _products(self) -> Lookup:
        return staging.build_product_lookup(self.raw.products, self.raw.product_rank)
