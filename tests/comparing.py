"""Helpers for comparing Spark results with DuckDB results or hard-coded expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybook.sources.schemas import TABLES
from tallybook.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, with nulls first and floats used only as tie-breakers."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [(0,) if x is None or isinstance(x, float) else (1, x) for x in row]
        return exact_key, [x for x in row if isinstance(x, float)]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect ``result`` as sorted tuples, optionally selecting only ``columns``."""
    if columns:
        result = result.select(list(columns))
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_as_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that schema and rows match DuckDB's within float tolerance; return the row count."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return actual.num_rows


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
