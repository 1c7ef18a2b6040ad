"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkrank.queries import (
    derived_tables,
    dumps,
    estimates,
    links,
    models,
    rankings,
    stored_ranks,
    streams,
    structure,
    triples,
    updates,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    batch_modules = (
        dumps,
        triples,
        links,
        stored_ranks,
        rankings,
        structure,
        updates,
        derived_tables,
    )
    return {
        name: function
        for module in (*batch_modules, streams, estimates, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
