"""Query registry. Every public function defined in the listed modules is registered by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from classmill.queries import (
    accident_cleaning,
    accident_loading,
    accident_profile,
    classifiers,
    experiments,
    features,
    run_curves,
    run_metrics,
    run_reports,
    streams,
    training_files,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    accident_loading,
    accident_profile,
    accident_cleaning,
    training_files,
    features,
    classifiers,
    experiments,
    run_metrics,
    run_curves,
    run_reports,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in pipeline order from loading to monitoring."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
