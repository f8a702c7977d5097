"""Registry of built-in queries by name. Each takes a session and a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stagetrail.analyses import queries as analyses
from stagetrail.plans import backfills
from stagetrail.plans import queries as plans
from stagetrail.predictions import queries as predictions
from stagetrail.quality import queries as quality
from stagetrail.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, backfills, quality, analyses, streaming, predictions)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.signature(function, eval_str=True).return_annotation is DataFrame
}


def get_query_description(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
