"""Single-pass approximate aggregations with minimal shuffle, and stratified sampling for quick previews."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
)

from starmart.cube.sales import PRICE_GAP, CubeSource, open_cube
from starmart.errors import InvalidRequest
from starmart.operators.sampling import stratified_sample
from starmart.operators.totals import rollup_depth
from starmart.sources.spec import TableSpec
from starmart.sources.store import TableStore
from starmart.warehouse.build import Source, WarehouseBuild
from starmart.warehouse.schema import FACT_CURRENCY_SALES

DISTINCT_SKETCHES = TableSpec.of(
    "distinct_sketches",
    "year int, color string, line_count bigint, orders binary, products binary, sellers binary",
)
SALES_SAMPLE = TableSpec.of(
    "sales_sample", f"{FACT_CURRENCY_SALES.ddl}, stratum_rows bigint, weight double"
)

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations out.
_SKETCH_BITS = 14
# Bounds a quantile's rank error at 1 / 1000 of the row count.
_QUANTILE_ACCURACY = 1000
# Pre-merge frequency sketches across this many tasks so that no single task receives every partition's sketch.
_MERGE_PARTITIONS = 64


def approx_distinct_rollup(
    spark: SparkSession, source: CubeSource, location: str | None = None
) -> DataFrame:
    """Store HyperLogLog sketches per year and colour, and use them to estimate distinct counts at each rollup level."""
    levels = ["year", "color"]
    id_columns = {
        "orders": "order_id",
        "products": "product_id",
        "sellers": "seller_id",
    }
    lines = open_cube(spark, source).drill_through(
        PRICE_GAP, [*levels, *id_columns.values()]
    )
    sketches = lines.groupBy(levels).agg(
        count("*").alias("line_count"),
        *(
            hll_sketch_agg(column, _SKETCH_BITS).alias(name)
            for name, column in id_columns.items()
        ),
    )
    stored = TableStore(spark, location).replace(DISTINCT_SKETCHES, sketches)
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in id_columns
    ]
    cells = stored.rollup(levels).agg(
        rollup_depth(levels), F.sum("line_count").alias("line_count"), *estimates
    )
    return cells.select("depth", *cells.drop("depth").columns)


def approx_gap_quantiles(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Estimate p10, p50, p90 and p99 of the unit price gap for each production type and year."""
    group_keys = ["production_type", "year"]
    percents = (10, 50, 90, 99)
    lines = (
        open_cube(spark, source)
        .drill_through(PRICE_GAP, [*group_keys, "unit_gap"])
        .where("unit_gap is not null")
    )
    quantiles = percentile_approx(
        "unit_gap", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    estimates = lines.groupBy(group_keys).agg(
        count("*").alias("line_count"), quantiles.alias("quantiles")
    )
    columns = [
        col("quantiles")[index].alias(f"p{percent}")
        for index, percent in enumerate(percents)
    ]
    return estimates.select(*group_keys, "line_count", *columns)


def approx_heavy_products(
    spark: SparkSession, source: Source, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find products on at least `share` of all order lines (heavy hitters) using frequent-item sketches.

    Each count is off by less than `error` times the total line count, and no product with a share below
    `share - error` is returned.
    """
    if not 0 < error < share:
        raise InvalidRequest("the error must be above 0 and below the share")
    # A sketch that tracks m items is off by at most 3.5 / m of the row count; size it to keep that under error / 2.
    max_tracked = ceil(7 / error)
    top_k = ceil(1 / (share - error))
    lines = WarehouseBuild.of(spark, source).extracts.read("order_line")
    partial_sketches = lines.groupBy(spark_partition_id() % _MERGE_PARTITIONS).agg(
        expr(f"approx_top_k_accumulate(product_id, {max_tracked}) as sketch"),
        count("*").alias("lines"),
    )
    # Group by a constant so empty input yields no rows; a global aggregate would fail with no sketches to merge.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k}) as top"
        ),
        F.sum("lines").alias("total_lines"),
    )
    top_products = merged.select(inline("top"), "total_lines").toDF(
        "product_id", "approx_lines", "total_lines"
    )
    return top_products.where(
        col("approx_lines") >= col("total_lines") * (share - error / 2)
    )


def sampled_sales_estimate(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    one_in: int = 10,
    at_least: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Store a weighted sales sample stratified by currency, and estimate each currency's total from it.

    The sampling rate is 1 / `one_in`, with a minimum of `at_least` lines per currency, so rare currencies are
    included in full.
    """

    def get_sample_size(line_count: Column) -> Column:
        return least(line_count, greatest(lit(at_least), F.ceil(line_count / one_in)))

    sales = (
        WarehouseBuild.of(spark, source)
        .detail(FACT_CURRENCY_SALES)
        .where("amount is not null")
    )
    sample = stratified_sample(sales, "currency_id", "line_id", get_sample_size, seed)
    stored = TableStore(spark, location).replace(SALES_SAMPLE, sample)
    return stored.groupBy("currency_id", col("stratum_rows").alias("line_count")).agg(
        count("*").alias("sample_rows"),
        (F.sum("amount") * F.max("weight")).alias("estimated_sales"),
    )
