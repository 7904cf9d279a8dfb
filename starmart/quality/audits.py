"""Audits of order lines and headers, and of how they map to warehouse tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    year,
    zeroifnull,
)

from starmart.cube.sales import CubeSource, open_cube
from starmart.functions.money import exact_sum, net_price, ratio
from starmart.operators import sliced
from starmart.operators.asof import BUSY_KEYS, join_periods
from starmart.operators.combine import join_skewed, union_all
from starmart.operators.conform import inline_rows
from starmart.operators.constraints import key_values, value_counts
from starmart.sources.folders import materialize
from starmart.sources.spec import TableSpec
from starmart.warehouse.build import Source, WarehouseBuild
from starmart.warehouse.facts import build_list_price_periods
from starmart.warehouse.schema import DEFAULT_KEY, FACT_PRICE_GAP

_ROLE_BINDINGS = TableSpec.of(
    "bindings",
    "fact_name string, role_name string, role_key string, column_name string",
)


def unknown_member_routing(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Count the rows that resolve to a known, default or Unknown member, per fact and dimension role."""
    cube = open_cube(spark, source)
    roles = {fact: cube.model.roles_of(fact) for fact in cube.model.facts}
    bindings = [
        {
            "fact_name": fact,
            "role_name": role.name,
            "role_key": role.key,
            "column_name": role.dimension.key,
        }
        for fact in roles
        for role in roles[fact]
    ]
    key_counts = union_all(
        value_counts(cube.tables.fact(fact), [role.key for role in roles[fact]])
        .withColumnRenamed("column_name", "role_key")
        .withColumn("fact_name", lit(fact))
        for fact in roles
    )
    dimensions = {role.dimension.key: role.dimension.name for role in cube.model.roles}
    members = key_values(
        {key: cube.tables.dimension(name, [key]) for key, name in dimensions.items()}
    )
    bindings_df = inline_rows(spark, _ROLE_BINDINGS, bindings)
    resolved = key_counts.join(bindings_df, ["fact_name", "role_key"]).join(
        members, ["value", "column_name"], "left"
    )

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("row_count"))))

    is_matched = isnotnull("found")
    is_default = (col("column_name") == "seller_id") & (
        col("value") == str(DEFAULT_KEY)
    )
    # Union in the bindings so that the roles of an empty fact table still appear in the result.
    return (
        union_all([resolved, bindings_df])
        .groupBy("fact_name", "role_name")
        .agg(
            count_rows_where(is_matched & ~is_default).alias("known_rows"),
            count_rows_where(is_matched & is_default).alias("default_rows"),
            count_rows_where(~is_matched).alias("unknown_rows"),
        )
    )


def line_load_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count all source lines by order year and the first reason, if any, for exclusion from a fact table."""
    build = WarehouseBuild.of(spark, source)
    headers = build.extracts.read("order_header").select(
        "order_id", "order_date", "seller_id"
    )
    lines = build.extracts.read("order_line").join(headers, "order_id", "left")
    prices = build_list_price_periods(build.extracts).withColumn(
        "is_priced", expr("(list_price > 0) is true")
    )
    outcome = (
        when(isnull("order_date"), "no_order")
        .when(isnull("seller_id"), "no_seller")
        .when(isnull("is_priced"), "no_product")
        .when(~col("is_priced"), "no_list_price")
        .otherwise("in_both")
    )
    return (
        join_periods(
            lines, prices, ["product_id"], "order_date", build.settings.calendar
        )
        .groupBy(year("order_date").alias("order_year"), outcome.alias("outcome"))
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("units"))
    )


def order_total_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders that are missing a header, lines or a total, or whose total is below the sum of their lines."""
    extracts = WarehouseBuild.of(spark, source).extracts
    line_value = net_price("unit_price", "discount").try_cast("decimal(10,2)") * col(
        "quantity"
    )
    lines = extracts.read("order_line").groupBy("order_id")
    lines = lines.agg(
        count("*").alias("line_count"), exact_sum(line_value).alias("line_total")
    )
    problem = (
        when(isnull("order_date"), "no_header")
        .when(isnull("line_count"), "no_lines")
        .when(isnull("total_due"), "no_total")
        .when(col("total_due") < col("line_total").cast("decimal(36,2)"), "below_lines")
    )
    orders = (
        extracts.read("order_header")
        .join(lines, "order_id", "full")
        .withColumn("problem", problem)
    )
    return orders.where("problem is not null").selectExpr(
        "order_id",
        "problem",
        "coalesce(line_count, 0) as line_count",
        "line_total",
        "total_due",
    )


def consolidate_repeated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate price gap rows with the same order and product, preserving the fact's primary key and totals."""
    price_gaps = WarehouseBuild.of(spark, source).read(FACT_PRICE_GAP)
    quantity = col("quantity")
    priced_units = F.sum(when(isnotnull("net_price"), quantity))
    return price_gaps.groupBy(*FACT_PRICE_GAP.primary_key, "date_id", "list_price").agg(
        count("*").alias("line_count"),
        F.sum(quantity).alias("quantity"),
        exact_sum("total_gap").alias("total_gap"),
        ratio(exact_sum(quantity * col("net_price")), priced_units).alias(
            "weighted_net_price"
        ),
    )


def unit_price_outliers(
    spark: SparkSession, source: Source, factor: int = 5, min_lines: int = 5
) -> DataFrame:
    """Return lines priced more than `factor` times above or below their product's lower median price.

    The median is exact. It is computed from cumulative counts of distinct prices, sorted in slices, so no task
    holds all the prices of a high-volume product. Medians for the products with the most lines are broadcast,
    which avoids shuffling all the lines of a hot key into one partition.
    """
    lines = (
        WarehouseBuild.of(spark, source)
        .extracts.read("order_line")
        .where("unit_price > 0")
    )
    price_counts = lines.groupBy(
        "product_id", col("unit_price").alias("median_price")
    ).count()
    cumulative_counts = sliced.SlicedRows.cut(
        price_counts, ["product_id"], ["median_price"]
    ).with_columns(
        through=sliced.running_sum("count"), product_lines=sliced.total("count")
    )
    medians = cumulative_counts.rows.where(
        "product_lines between 2 * (through - count) + 1 and 2 * through"
    )
    medians = medians.where(col("product_lines") >= min_lines).select(
        "product_id", "median_price", "product_lines"
    )
    medians = materialize(medians)
    hot_medians = broadcast(
        medians.orderBy(desc("product_lines"), "product_id").limit(BUSY_KEYS)
    )
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    remaining_lines = join_skewed(
        lines.join(hot_medians, "product_id", "left_anti"),
        medians,
        ["product_id"],
        "inner",
    )
    return (
        union_all([lines.join(hot_medians, "product_id"), remaining_lines])
        .withColumn("direction", direction)
        .where("direction is not null")
        .select(
            "line_id",
            "product_id",
            "unit_price",
            "median_price",
            "product_lines",
            "direction",
        )
    )
