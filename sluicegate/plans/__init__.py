"""Predefined jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sluicegate.plans import delivery, ingestion, inspection, producers, repairs, tuning


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in (ingestion, inspection, delivery, tuning, producers, repairs)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
