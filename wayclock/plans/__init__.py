"""Predefined queries over a snapshot folder. Each takes `(spark, folder)` and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir` and return the data read
back from it. To write results to your own paths, call `wayclock.jobs` and `wayclock.streaming`
directly. The `*_sql` modules define equivalent queries in DuckDB SQL.
"""

from collections.abc import Callable
from importlib import import_module

_QUERY_MODULES = (
    "ingest routes history features evaluation forecasts training streams".split()
)


def all_queries() -> dict[str, Callable]:
    """Return the public functions of this package's query modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_name}") for module_name in _QUERY_MODULES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if getattr(member, "__module__", None) == module.__name__
        and not name.startswith("_")
    }
