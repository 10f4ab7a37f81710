"""Discovery and lookup of analyses by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.queries import (
    cleaning,
    evaluation,
    features,
    preparation,
    profiling,
    reporting,
    scoring,
    text,
    training,
)

Analysis = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    profiling,
    cleaning,
    preparation,
    text,
    features,
    reporting,
    training,
    scoring,
    evaluation,
)


def discover_analyses() -> dict[str, Analysis]:
    """Return all public functions defined in the analysis modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
