"""Compare Spark results with each other and with DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillwatch.plans.sql import load_statement

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view over each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, name: str) -> list[dict]:
    """Run a named SQL statement in DuckDB and return its rows as dicts."""
    result = connect(data_dir).sql(load_statement(name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal as multisets, with a 1e-9 tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, name: str) -> None:
    """Assert that column names, types and rows match a named SQL statement run in DuckDB."""
    expected = connect(data_dir).sql(load_statement(name))
    assert result.columns == expected.columns, f"{result.columns} != {expected.columns}"
    types = [
        _DUCKDB_TYPES.get(spark_type, spark_type.upper())
        for _, spark_type in result.dtypes
    ]
    assert types == list(map(str, expected.types)), f"{types} != {expected.types}"
    assert_same_rows(result.collect(), expected.fetchall())
