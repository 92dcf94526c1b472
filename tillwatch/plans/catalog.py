"""Registry of the named queries that the CLI can list and run."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwatch.plans import attempts, funnels, learned, live, reports, steps, upkeep

_QUERY_MODULES = (reports, funnels, attempts, upkeep, live, learned, steps)


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
