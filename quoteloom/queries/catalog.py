"""Catalog for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quoteloom.queries import (
    alerts,
    bars,
    bursts,
    feed,
    forecasts,
    indicators,
    market,
    screens,
    snapshots,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    bars,
    snapshots,
    indicators,
    market,
    screens,
    alerts,
    bursts,
    feed,
    forecasts,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
