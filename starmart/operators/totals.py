"""Aggregation helpers: rollup and cube grouping sets, gap filling, and distinct counts per level."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    grouping_id,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)


def rollup_grouping_sets(levels: Sequence[str]) -> list[Sequence[str]]:
    """Return the grouping sets of a hierarchy, from the grand total down to the leaf level."""
    return [levels[:depth] for depth in range(len(levels) + 1)]


def cube_grouping_sets(
    attributes: Sequence[str], max_size: int | None = None
) -> list[Sequence[str]]:
    """Return all grouping sets, optionally limited to `max_size` attributes, starting with the grand total."""
    sizes = range((len(attributes) if max_size is None else max_size) + 1)
    return [subset for size in sizes for subset in combinations(attributes, size)]


def rollup_depth(levels: Sequence[str]) -> Column:
    """Return the number of levels a row of `rollup(*levels)` is grouped by. Use inside `agg`."""
    return (len(levels) - bit_count(grouping_id())).alias("depth")


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    steps: Sequence[int],
    value_col: str,
) -> DataFrame:
    """Return one row per key for each of the `steps` (e.g. months), filling missing `value_col` values with 0.

    `df` must be unique per key and step, which bounds the size of the map collected for each key.
    """
    value_map = map_from_entries(collect_list(struct(step_col, value_col))).alias(
        "_known"
    )
    per_key = df.where(col(step_col).isin(*steps)).groupBy(*keys).agg(value_map)
    filled = per_key.withColumn(step_col, explode(lit(list(steps))))
    return filled.select(
        *keys,
        step_col,
        coalesce(try_element_at("_known", step_col), lit(0)).alias(value_col)
    )


def distinct_rollup(
    df: DataFrame, levels: Sequence[str], columns_by_alias: Mapping[str, str]
) -> DataFrame:
    """Return `depth`, the level columns, and an exact distinct count for each entry in `columns_by_alias`.

    Spark would expand every row once per level and counted column. Instead, each column's values are first
    deduplicated at the finest grain, and only those rows are expanded across the levels.
    """
    columns = list(columns_by_alias.values())
    per_column = df.groupingSets(
        [[*levels, column] for column in columns], *levels, *columns
    )
    leaf_values = per_column.agg(lit(1)).select(*levels, *columns)
    grouping_sets = [
        [*grouping_set, *columns] for grouping_set in rollup_grouping_sets(levels)
    ]
    rollup_values = leaf_values.groupingSets(grouping_sets, *levels, *columns).agg(
        rollup_depth(levels)
    )
    counts = [count(column).alias(name) for name, column in columns_by_alias.items()]
    return rollup_values.groupBy("depth", *levels).agg(*counts)
