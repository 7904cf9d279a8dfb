"""Comparing a result with its SQL statement over the corpus tables."""

import duckdb
from pyspark.sql import DataFrame

from starmart.definitions import load_definition
from tests.comparing import assert_same_rows


def assert_matches_reference(result: DataFrame, folder: str, name: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        expected = connection.sql(load_definition(name))
        assert_same_rows(result.select(expected.columns), expected.fetchall())
