"""Select the top N rows or the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `rank_col`.

    Spark also applies the limit in each task before the shuffle, so even a hot key shuffles at most
    `limit` rows per input partition.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by `order_by` descending with nulls last."""
    return top_per_key(
        df, keys, [desc(column) for column in order_by], 1, "_place"
    ).drop("_place")
