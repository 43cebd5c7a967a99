"""Registry of the named queries that can be run on a dataset folder."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from playledger.analytics import queries as analytics
from playledger.models import queries as models
from playledger.operators import queries as operators
from playledger.plans import queries as plans
from playledger.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``module``, in definition order."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (operators, plans, streaming, analytics, models)
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }
