"""Registry of the ready-to-run queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from peerlake.plans import (
    campus,
    curriculum,
    estimates,
    incremental,
    points,
    progress,
    quality,
    social,
    transfers,
    writes,
)

TOPICS = (
    points,
    progress,
    curriculum,
    campus,
    social,
    estimates,
    quality,
    writes,
    transfers,
    incremental,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in TOPICS
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
