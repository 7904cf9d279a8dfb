"""Conform DataFrames to a table's declared schema."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, inline, lit

from starmart.sources.spec import TableSpec


def overflow_flag(column: str) -> str:
    """Return the name of the flag column that `cast_to_spec` sets on numeric overflow."""
    return f"{column}_overflowed"


def overflow_flags(spec: TableSpec) -> list[str]:
    return [overflow_flag(field.name) for field in spec.fields if field.can_overflow]


def cast_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the spec's columns that are present in `df` to their declared types.

    Decimals round half away from zero. A value that overflows its type becomes null and sets its
    `overflow_flag`, which later calls preserve. Casting to narrower types before a join reduces shuffle size.
    """
    dtypes = dict(df.dtypes)
    casts = {}
    for field in (
        field for field in spec.fields if field.name in dtypes and not field.formula
    ):
        if field.can_overflow and overflow_flag(field.name) not in dtypes:
            cast_expr = f"try_cast({field.name} as {field.type})"
            casts[field.name] = expr(cast_expr)
            casts[overflow_flag(field.name)] = expr(
                f"{field.name} is not null and {cast_expr} is null"
            )
        elif dtypes[field.name] != field.type:
            casts[field.name] = col(field.name).cast(field.type)
    return df.withColumns(casts) if casts else df


def with_computed_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add or replace the spec's computed columns by evaluating their formulas."""
    computed = {
        field.name: expr(field.formula).cast(field.type)
        for field in spec.fields
        if field.formula
    }
    return df.withColumns(computed) if computed else df


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast to the spec's types, then derive computed columns from the rounded values. Extra columns are preserved."""
    return with_computed_columns(cast_to_spec(df, spec), spec)


def inline_rows(
    spark: SparkSession, spec: TableSpec, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame from literal rows, filling omitted columns with null.

    The rows are embedded in the query plan, so Spark knows their size and needs no Python worker to read them.
    """
    parsed = from_json(
        lit(json.dumps(list(rows))), f"array<struct<{spec.ddl}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))
