"""Helpers for comparing Spark results with their reference SQL, run in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starmart.definitions import load_definition
from starmart.sources.extracts import SOURCE_TABLES

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        path = Path(folder) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def query_reference_rows(
    folder: str, name: str, query: str = "SELECT * FROM {}"
) -> list[tuple]:
    """Run the named SQL definition, optionally as a subquery of `query`, and return the rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(query.format(f"({load_definition(name)})")).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error cannot change the order."""

    def sort_key(row: Sequence) -> list:
        exact_key = [
            (0,) if value is None else (1,) if isinstance(value, float) else (2, value)
            for value in row
        ]
        return [exact_key, [value for value in row if isinstance(value, float)]]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-10)
    return found == expected


def assert_same_rows(result: DataFrame, expected_rows: Iterable[Sequence]) -> None:
    found = sort_rows(collect_rows(result))
    expected = sort_rows(expected_rows)
    for found_row, expected_row in zip(found, expected, strict=False):
        assert len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        ), f"found {found_row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that `result` matches the query's column names, types and order, and its rows in any order."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert (
            result.dtypes == expected_dtypes
        ), f"found {result.dtypes}, expected {expected_dtypes}"
        assert_same_rows(result, expected.fetchall())


def assert_matches_reference(result: DataFrame, folder: str, name: str) -> None:
    assert_matches_sql(result, folder, load_definition(name))
