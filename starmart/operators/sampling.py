"""Stratified sampling with exact sample sizes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, shiftright, xxhash64

from starmart.operators.combine import join_null_safe
from starmart.sources.folders import materialize

_BUCKET_BITS = 16


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    id_col: str,
    sample_size: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Sample exactly `sample_size(n)` of each stratum's n rows, adding `stratum_rows` and the sampling `weight`.

    Rows with the lowest hash of the unique `id_col` are selected, so task retries are deterministic.
    A histogram of the hashes identifies each stratum's cutoff bucket, and rows are ranked only within
    their bucket, so a large stratum is never sorted in a single task.
    """
    hashed = df.withColumn("_draw", xxhash64(id_col, lit(seed)))
    hashed = hashed.withColumn("_bucket", shiftright("_draw", 64 - _BUCKET_BITS))
    stratum_window = Window.partitionBy(stratum_col)
    histogram = hashed.groupBy(
        stratum_col, col("_bucket").alias("_last_bucket")
    ).count()
    preceding_count = F.sum("count").over(stratum_window.orderBy("_last_bucket")) - col(
        "count"
    )
    cutoffs = (
        histogram.withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn("_still_wanted", sample_size(col("stratum_rows")) - preceding_count)
        .where("_still_wanted between 1 and count")
        .drop("count")
    )
    candidates = join_null_safe(
        hashed, materialize(cutoffs), [stratum_col], "inner"
    ).where("_bucket <= _last_bucket")
    bucket_rank = row_number().over(
        Window.partitionBy("_bucket", stratum_col).orderBy("_draw", id_col)
    )
    sampled = candidates.withColumn("_place", bucket_rank).where(
        "_bucket < _last_bucket or _place <= _still_wanted"
    )
    weight = col("stratum_rows") / sample_size(col("stratum_rows"))
    return sampled.select(*df.columns, "stratum_rows", weight.alias("weight"))
