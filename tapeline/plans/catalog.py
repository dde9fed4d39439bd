"""Catalog of the named queries available from the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tapeline.plans import (
    ingest,
    load_tests,
    monitoring,
    rollups,
    serving,
    streams,
    vectors,
)

_PLAN_MODULES = (ingest, rollups, serving, monitoring, load_tests, streams, vectors)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_options(query: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a query's options (its keyword-only parameters) and their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}
