"""Registry of all predefined queries by name, used by the command line and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapehouse.queries import (
    economy,
    flows,
    fundamentals,
    geo,
    gold,
    landing,
    loading,
    market,
    news,
    ownership,
    reports,
    silver,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    landing,
    loading,
    silver,
    gold,
    reports,
    market,
    news,
    economy,
    fundamentals,
    flows,
    ownership,
    geo,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
