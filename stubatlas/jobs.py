"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stubatlas.plans import (
    analysis,
    catalogs,
    dependencies,
    discovery,
    graphs,
    impact,
    incremental,
    ingestion,
    learning,
    logs,
    planning,
    review,
    rewriting,
    streams,
)

_MODULES = (
    analysis,
    ingestion,
    discovery,
    catalogs,
    dependencies,
    graphs,
    planning,
    impact,
    rewriting,
    incremental,
    logs,
    review,
    learning,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
