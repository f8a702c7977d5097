"""Ad hoc SQL queries that reference models by name."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame

from stagetrail.plans.models import Models
from stagetrail.sources.warehouse import MODEL_LAYERS, PUBLISHED_MODELS, Warehouse

# Compares staged and published row counts. Events are pre-aggregated per application before the
# join to avoid skew: a hot key is joined as a single row.
MART_LAG_SQL = """
    with counts as (
        select product_type, channel, 'stg_applications' as model, 1L as n from stg_applications
        union all
        select product_type, channel, 'fct_applications', 1L from fct_applications
        union all
        select product_type, channel, 'stg_events', n
        from (select application_id, count(*) as n from stg_events group by application_id)
        left join stg_applications using (application_id)
        union all
        select product_type, channel, 'fct_events', 1L from fct_events
    ),
    totals as (
        select product_type, channel,
            sum(if(model = 'stg_applications', n, 0)) as staged_applications,
            sum(if(model = 'fct_applications', n, 0)) as published_applications,
            sum(if(model = 'stg_events', n, 0)) as staged_events,
            sum(if(model = 'fct_events', n, 0)) as published_events
        from counts
        group by product_type, channel
    )
    select product_type, channel, is_listed is not null as known_product,
        staged_applications, published_applications, staged_events, published_events
    from totals
    left join (select distinct product_type, true as is_listed from stg_products)
        using (product_type)
"""


def run_sql(
    statement: str, warehouse: Warehouse, models: Models | None = None
) -> DataFrame:
    """Return the full result of a Spark SQL query that can reference any stored table by name.

    With `models`, the models that a build does not store are exposed as views over their inputs.
    These are not materialized, so they include data loaded since the build. The temporary views are
    registered only while the query is analysed.
    """
    spark = warehouse.spark
    views = {name: table.read() for name, table in warehouse.tables().items()}
    if models:
        views |= {
            name: models[name] for name in MODEL_LAYERS if name not in PUBLISHED_MODELS
        }
    with ExitStack() as cleanup:
        for name, df in views.items():
            df.createTempView(name)
            cleanup.callback(spark.catalog.dropTempView, name)
        return spark.sql(statement)
