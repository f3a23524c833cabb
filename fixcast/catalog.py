"""Registry of named queries: public functions in the plan modules that take a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fixcast.plans import (
    bug_tables,
    deliveries,
    evaluation,
    exploration,
    features,
    history,
    ingest,
    networks,
    predictions,
    quality,
)
from fixcast.streaming import queries as streams

_MODULES = (
    ingest,
    bug_tables,
    quality,
    features,
    exploration,
    predictions,
    evaluation,
    history,
    networks,
    deliveries,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions keyed by name, roughly in pipeline order."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if not name.startswith("_")
        and inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
