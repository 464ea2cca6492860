"""Helpers for comparing Spark results with reference SQL and with each other."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from deskpulse.definitions import build_standalone_sql
from deskpulse.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def _connect(data_dir: str):
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def run_sql(data_dir: str, statement: str, **overrides: str) -> list[tuple]:
    """Run a SQL statement in DuckDB. It may reference input tables and definitions."""
    with _connect(data_dir) as connection:
        return connection.sql(build_standalone_sql(statement, overrides)).fetchall()


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a result has the columns, types and rows of a standalone SQL statement."""
    with _connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            result.dtypes == expected_dtypes
        ), f"got {result.dtypes}, expected {expected_dtypes}"
        assert_same_rows(result.collect(), expected.fetchall())
