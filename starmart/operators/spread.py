"""Repartitioning based on row counts.

Adaptive query execution (AQE) sizes partitions by compressed bytes. Narrow rows compress so well that one task may
have to sort or hash many millions of them. These shuffles set an explicit partition count, which AQE preserves.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, floor, lit, map_from_arrays, pmod, xxhash64

from starmart.operators.combine import union_all

ROWS_PER_TASK = 500_000


def partition_count_for(row_count: int) -> int:
    return row_count // ROWS_PER_TASK + 1


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition up to `row_count` rows into partitions of bounded size. The keys must not be skewed."""
    return (
        df.repartition(partition_count_for(row_count), *keys)
        if row_count > ROWS_PER_TASK
        else df
    )


def join_clustered(
    df: DataFrame, parent_df: DataFrame, join_key: str, group_expr: str
) -> DataFrame:
    """Left join, clustering each group's rows in adjacent partitions in preparation for a partitioned write.

    `group_expr` is a non-null, low-cardinality numeric SQL expression valid on both sides, such as a month. A parent
    in the same group as the row always matches; one in another group may not. Each group is assigned partitions in
    proportion to its row count. Columns present on both sides keep the value from `df`.
    """
    groups = union_all(
        side.selectExpr(f"bigint({group_expr}) as _group") for side in (df, parent_df)
    )
    group_sizes = dict(sorted(groups.groupBy("_group").count().collect())) or {0: 1}
    *offsets, total_rows = accumulate(group_sizes.values(), initial=0)
    offset, size = (
        map_from_arrays(lit(list(group_sizes)).cast("array<bigint>"), lit(values))[
            expr(f"bigint({group_expr})")
        ]
        for values in (offsets, list(group_sizes.values()))
    )
    partition_id = floor(
        (offset + pmod(xxhash64(join_key), size)) / ROWS_PER_TASK
    ).cast("int")
    left, right = df.withColumn("_task", partition_id), parent_df.withColumn(
        "_task", partition_id
    )
    right = right.drop(*(set(df.columns) - {join_key}))
    left, right = (
        side.repartitionById(partition_count_for(total_rows), "_task")
        for side in (left, right)
    )
    return left.join(right, [join_key, "_task"], "left").drop("_task")
