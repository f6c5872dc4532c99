"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterline.plans import (
    cleaning,
    features,
    models,
    profiles,
    quality,
    reports,
    serving,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            storage,
            cleaning,
            profiles,
            quality,
            reports,
            features,
            models,
            serving,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
