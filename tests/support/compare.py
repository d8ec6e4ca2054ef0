"""Helpers for collecting DataFrames and comparing them with DuckDB query results."""

import contextlib
import io
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in df.selectExpr(*columns or ["*"]).collect()]


def sorted_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Return the result of `values` sorted in ascending order, nulls first."""
    return sorted(
        values(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> list[dict]:
    """Assert that types and rows match DuckDB on the query's columns, and return the full result."""
    cursor = connect_duckdb(data_dir).execute(sql)
    duckdb_types = {name: str(dtype) for name, dtype, *_ in cursor.description}
    expected_types = {
        name: _SPARK_TYPES.get(dtype, dtype.lower())
        for name, dtype in duckdb_types.items()
    }
    assert {
        name: dtype for name, dtype in result.dtypes if name in duckdb_types
    } == expected_types

    rows = [row.asDict() for row in result.collect()]
    actual = Counter(
        _normalize_row([row[name] for name in duckdb_types]) for row in rows
    )
    expected = Counter(map(_normalize_row, cursor.fetchall()))
    assert (
        actual == expected
    ), f"{data_dir}: extra {list(actual - expected)[:5]}, missing {list(expected - actual)[:5]}"
    return rows


def _normalize_row(row: list | tuple) -> tuple:
    return tuple(
        f"{value:.11g}" if isinstance(value, float) else value for value in row
    )
