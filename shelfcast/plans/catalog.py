"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import (
    accuracy,
    demand,
    exploration,
    features,
    maintenance,
    modelling,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    quality,
    exploration,
    demand,
    features,
    modelling,
    accuracy,
    maintenance,
    streams,
)


def catalog() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
