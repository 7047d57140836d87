"""Registry of predefined queries, used by the CLI to look them up by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from civicsky.queries import (
    analysis,
    dashboard,
    health,
    loading,
    modelling,
    quality,
    staging,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            staging,
            loading,
            streams,
            quality,
            health,
            dashboard,
            analysis,
            modelling,
        )
        for name, function in vars(module).items()
        if isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
