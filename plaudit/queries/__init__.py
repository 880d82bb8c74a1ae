"""Built-in queries over a dataset. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its files and tables to a scratch directory that is deleted when the
application exits. To keep the output, call the job directly with an output path.

``sql/NAME.sql`` is a reference implementation of the query ``NAME`` in plain DuckDB SQL, not
optimized for scale. It documents the query, and the tests compare the results of the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SHARED_VIEWS_FILE = "shared_views.sql"


def catalog() -> dict[str, Query]:
    """Return all queries by name, discovered from the public functions of this package's modules."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def with_shared_views(select_sql: str) -> str:
    """Prepend the decoded and parsed views in ``sql/shared_views.sql`` to a DuckDB ``SELECT``."""
    views_sql = (resources.files(__name__) / "sql" / _SHARED_VIEWS_FILE).read_text(
        encoding="utf-8"
    )
    return f"{views_sql}SELECT * FROM (\n{select_sql}\n)"


def load_sql_statements() -> dict[str, str]:
    """Load the available DuckDB statements by query name. They read views named after the tables."""
    files = sorted(
        (resources.files(__name__) / "sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): with_shared_views(
            file.read_text(encoding="utf-8")
        )
        for file in files
        if file.name.endswith(".sql") and file.name != _SHARED_VIEWS_FILE
    }
