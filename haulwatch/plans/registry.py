"""Registry for looking up plans and their DuckDB reference queries by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

_EXACT_TOPICS = (
    "detection",
    "evaluation",
    "reports",
    "files",
    "zones",
    "maps",
    "movement",
    "episodes",
    "streams",
)
TOPICS = (*_EXACT_TOPICS,)


def plans(*topics: str) -> dict[str, Plan]:
    """Return the plans for the given topics (all by default), keyed by function name."""
    modules = [
        importlib.import_module(f"haulwatch.plans.{topic}")
        for topic in topics or TOPICS
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_duckdb_queries() -> dict[str, str]:
    """Return the DuckDB reference query for each plan that has one, keyed by plan name."""
    queries = {}
    for topic in _EXACT_TOPICS:
        constants = vars(importlib.import_module(f"haulwatch.plans.{topic}_sql"))
        queries |= {
            name: constants[name.upper()]
            for name in plans(topic)
            if name.upper() in constants
        }
    return queries
