"""Helpers for unions, and for joins on nullable or skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    conditions: list[str],
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in keys}
    joined = left.join(
        right.withColumnsRenamed(key_aliases), expr(" and ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match each other."""
    return _join(left, right, keys, how, [f"{key} <=> _right_{key}" for key in keys])


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Perform an inner or left equi-join that stays eligible for skew handling. `where` is an extra join condition.

    Adaptive query execution splits a hot key only if neither of the join's shuffles is shared. An upstream
    aggregation on the join key, or a downstream step that could reuse the partitioning, silently disables this.
    Joining on `greatest(key, key)`, which equals the key, prevents the planner from sharing a shuffle.
    """
    key_conditions = [
        f"greatest({key}, {key}) = greatest(_right_{key}, _right_{key})" for key in keys
    ]
    return _join(left, right, keys, how, [*key_conditions, f"({where})"])
