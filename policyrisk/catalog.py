"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from policyrisk.queries import (
    audits,
    extracts,
    incremental,
    models,
    portfolio,
    preparation,
    scores,
    steps,
    streams,
)

MODULES = (
    extracts,
    preparation,
    models,
    scores,
    audits,
    portfolio,
    incremental,
    streams,
    steps,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
