"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A plan runs an operator, report or job on the directory's tables with the study's default settings.
Jobs run as plans write to a temporary directory; call them directly, or use the CLI, to keep their
output. Where a plan can be expressed in SQL, ``sql/NAME.sql`` holds the equivalent DuckDB query.
"""

import inspect
from collections.abc import Callable
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

# Plans use this fixed as-of time instead of the system clock, so their results are reproducible.
RUN_TIME = datetime(2024, 3, 31, tzinfo=UTC)
RUN_DATE = RUN_TIME.date()

AREAS = (
    "discovery",
    "catalogs",
    "mining",
    "results",
    "patterns",
    "findings",
    "learning",
    "streams",
    "steps",
)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plans, keyed by name: the public functions of the modules in ``AREAS``."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
