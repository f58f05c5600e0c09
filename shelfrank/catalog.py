"""Query registry: functions of ``(spark, data_dir)`` that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_PACKAGES = ("shelfrank.plans", "shelfrank.streaming", "shelfrank.learning")

_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register ``function`` in the catalog under its own name and return it unchanged."""
    _queries[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, sorted by name."""
    for package_name in QUERY_PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))


def sql_definition(function: Query) -> str | None:
    """Return a query's reference DuckDB SQL, or None if it has no SQL equivalent.

    The SQL is stored in the ``sql`` folder of the query's package, and tests validate the query against it.
    """
    sql_file = resources.files(function.__module__) / "sql" / f"{function.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
