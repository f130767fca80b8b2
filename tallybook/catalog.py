"""Look up queries by name and load their equivalent DuckDB SQL."""

import inspect
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from tallybook.plans.cricket import queries as cricket
from tallybook.plans.intake import queries as intake
from tallybook.plans.ledger import queries as ledger
from tallybook.streaming import queries as streaming

Query = Callable[..., DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the cricket, intake, ledger and streaming queries, keyed by name."""
    return discover_queries(cricket, intake, ledger, streaming)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Find every public function defined in ``modules`` that returns a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] is DataFrame
    }


def writes_output(query: Query) -> bool:
    """Return whether the query writes tables, i.e. takes an ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(query).parameters


def load_equivalent_sql(query: Query) -> str | None:
    """Load the query's SQL from the adjacent ``sql`` directory; estimates and models have none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
