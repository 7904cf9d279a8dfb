"""Market basket analysis: find products that are frequently ordered together."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_set,
    lit,
    size,
    try_divide,
)

from starmart.sources.folders import materialize, scratch_tables
from starmart.warehouse.build import Source, WarehouseBuild


def frequent_product_sets(
    spark: SparkSession,
    source: Source,
    min_support: float = 0.005,
    min_orders: int = 20,
) -> DataFrame:
    """Find frequent itemsets of two or more products with FP-Growth.

    An itemset must appear in at least `min_orders` orders and at least a `min_support` fraction of all orders.
    An infrequent product cannot be in a frequent itemset, so it is pruned before baskets are built. This bounds
    basket size by the number of frequent products, regardless of order size.
    """
    lines = WarehouseBuild.of(spark, source).extracts.read("order_line")
    order_count = lines.select("order_id").distinct().count()
    threshold = max(min_orders, ceil(Fraction(str(min_support)) * order_count), 1)
    with scratch_tables(spark) as write_scratch:
        # A product has at least as many lines as orders, so pruning by line count never drops a frequent product.
        candidates = write_scratch(
            lines.groupBy("product_id").count().where(col("count") >= threshold)
        )
        items = lines.join(candidates, "product_id", "left_semi").groupBy("order_id")
        baskets = materialize(
            items.agg(collect_set("product_id").alias("items")).where("size(items) > 1")
        )

    basket_count = baskets.count()
    if basket_count < threshold:
        itemsets = baskets.where("false").selectExpr("items", "0L as freq")
    else:
        # FPGrowth uses ceil(minSupport * basket_count); subtracting 0.5 keeps that exact despite float error.
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        fp_growth = FPGrowth(
            minSupport=(threshold - 0.5) / basket_count, numPartitions=partitions
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.where("size(items) > 1").select(
        array_join(array_sort("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        try_divide("freq", lit(order_count)).alias("support"),
    )
