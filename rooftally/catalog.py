"""Catalog of named queries: functions that take a SparkSession and a data directory and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from rooftally.analytics import queries as analytics
from rooftally.audit import queries as audit
from rooftally.etl import queries as etl
from rooftally.models import queries as models
from rooftally.quality import queries as quality
from rooftally.warehouse import queries as warehouse

Query = Callable[..., DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, in definition order."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def get_named_queries() -> dict[str, Query]:
    """Return all of the library's named queries, keyed by name."""
    return discover_queries(etl, warehouse, analytics, quality, audit, models)
