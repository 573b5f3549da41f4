"""Helpers for comparing a Spark result with its SQL definition."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starmart.definitions import load_sql_definition

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(location: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``location``."""
    connection = duckdb.connect()
    for path in Path(location).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_definition(result_df: DataFrame, name: str, location: str) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the named SQL definition."""
    with connect_duckdb(location) as connection:
        expected = connection.sql(load_sql_definition(name))
        expected_types = [
            _DUCKDB_TYPES.get(dtype, dtype.lower())
            for dtype in map(str, expected.types)
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{result_df.dtypes} are not {expected_types}"
        assert_same_rows(result_df.collect(), expected.fetchall())
