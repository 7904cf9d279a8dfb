"""Mergeable quantile sketches stored as DataFrames (Masson, Rim and Lee, "DDSketch", 2019).

A sketch counts values in logarithmic buckets, so every quantile has a bounded relative error. Merging sums the
counts, so the result is independent of partitioning, and a skewed group is spread across tasks by bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, log, when, zeroifnull

from starmart.operators.totals import rollup_depth, rollup_grouping_sets


def build_quantile_sketch(
    df: DataFrame, keys: Sequence[str], value_col: str, relative_error: float
) -> DataFrame:
    """Return the `count` per group and `bucket` for a non-negative column, ignoring nulls."""
    gamma = (1 + relative_error) / (1 - relative_error)
    bucket_value = F.pow(lit(gamma), ceil(log(gamma, value_col))) * (1 - relative_error)
    return (
        df.dropna(subset=value_col)
        .groupBy(*keys, zeroifnull(bucket_value).alias("bucket"))
        .count()
    )


def rollup_sketches(sketches: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Merge sketches at each `depth` of the `levels` hierarchy (0 is the grand total). Other keys are not rolled up."""
    other_keys = [
        column for column in sketches.columns if column not in (*levels, "count")
    ]
    grouped = sketches.groupingSets(
        [[*grouping, *other_keys] for grouping in rollup_grouping_sets(levels)],
        *levels,
        *other_keys
    )
    return grouped.agg(rollup_depth(levels), F.sum("count").alias("count"))


def quantiles(sketches: DataFrame, probabilities: Mapping[str, float]) -> DataFrame:
    """Return each sketch's value count `n` and one quantile column per name in `probabilities`.

    A quantile is the smallest bucket whose cumulative fraction of values reaches the given probability.
    """
    keys = [column for column in sketches.columns if column not in ("bucket", "count")]
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    quantile_cols = (
        F.min(when(col("share") >= p, col("bucket"))).alias(name)
        for name, p in probabilities.items()
    )
    return (
        sketches.withColumn("share", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("n"), *quantile_cols)
    )
