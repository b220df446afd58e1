"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write tables or reports also take an ``output_dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from docktally.queries import (
    billing,
    estimates,
    packaging,
    rate_changes,
    rating,
    recovery,
    reports,
    shopping,
)

QUERY_MODULES = (
    reports,
    rating,
    billing,
    recovery,
    shopping,
    packaging,
    rate_changes,
    estimates,
)


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
