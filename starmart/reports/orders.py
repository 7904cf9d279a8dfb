"""Order reports by status and seller."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_date, when

from starmart.cube.cube import grouping_depth
from starmart.cube.filters import excluding
from starmart.cube.sales import CubeSource, open_cube
from starmart.functions.money import ratio
from starmart.operators import sliced
from starmart.operators.totals import rollup_grouping_sets, cube_grouping_sets
from starmart.warehouse.build import Source, WarehouseBuild
from starmart.warehouse.schema import DEFAULT_KEY, DIM_DATE
from starmart.warehouse.settings import CANCELLED, REJECTED

_TOTAL_MEASURES = ["order_rows", "real_orders", "order_value"]
_SHARE_MEASURES = [
    "orders_all_statuses",
    "value_all_statuses",
    "order_share",
    "value_share",
]
_STATUS_COLUMNS = [
    "in_process",
    "approved",
    "on_hold",
    "rejected",
    "shipped",
    "cancelled",
    "other_status",
]


def order_status_shares(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Return each status's share of all orders, by count and by value."""
    return open_cube(spark, source).query(
        [*_TOTAL_MEASURES, *_SHARE_MEASURES], by=["status"]
    )


def order_status_shares_filtered(
    spark: SparkSession, source: CubeSource, year: int = 2013
) -> DataFrame:
    """Return the share of each seller's in-person orders in `year` that were cancelled or rejected.

    The year and channel filters apply to the numerator and denominator; the status filter only to the numerator.
    """
    cube = open_cube(spark, source)
    labels = cube.settings.labels
    failed_statuses = [labels.status(CANCELLED), labels.status(REJECTED)]
    return cube.query(
        ["real_orders", "order_value", *_SHARE_MEASURES],
        by=["seller_id"],
        where={"year": year, "channel": labels.in_person, "status": failed_statuses},
    )


def order_status_shares_by_level(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Return status shares of each group's total: overall (depth 0), per year (1) and per year and seller (2)."""
    levels = ["year", "seller_id"]
    measures = ["real_orders", "order_value", "order_share", "value_share"]
    grouping_sets = [[*grouping, "status"] for grouping in rollup_grouping_sets(levels)]
    cells = open_cube(spark, source).query(
        measures, by=[*levels, "status"], totals=grouping_sets
    )
    return cells.select(grouping_depth(levels), *levels, "status", *measures)


def order_subtotals(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Aggregate orders by year, status and channel, with subtotals for every subset of the three."""
    group_by = ["year", "status", "channel"]
    cells = open_cube(spark, source).query(
        _TOTAL_MEASURES, group_by, totals=cube_grouping_sets(group_by)
    )
    return cells.withColumnsRenamed(
        {
            "all_year": "all_years",
            "all_status": "all_statuses",
            "all_channel": "all_channels",
        }
    )


def rollup_seller_home(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Roll up orders by the seller's home country, state and city."""
    return open_cube(spark, source).rollup("seller_home", _TOTAL_MEASURES)


def order_seller_role(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Aggregate orders by both roles of the seller dimension: the fact's seller and the order's seller.

    The two differ for an order without a seller, which maps to the default member in the first role and the
    Unknown member in the second.
    """
    group_by = ["seller_id", "order_seller_id", "seller_name", "order_seller_name"]
    return open_cube(spark, source).query(_TOTAL_MEASURES, group_by, route_unknown=True)


def status_crosstab_by_month(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Pivot `real_orders` by status for each channel and month name, across all years."""
    cube = open_cube(spark, source)
    labels = cube.settings.labels
    group_by = ["channel", "month_name", "month_number"]
    cells = cube.query(
        ["real_orders"], by=[*group_by, "status"], route_unknown=True
    ).where("real_orders > 0")
    status_counts = [
        F.sum(when(col("status") == status, col("real_orders")).otherwise(0)).alias(
            column
        )
        for column, status in zip(
            _STATUS_COLUMNS, [*labels.statuses, labels.other_status], strict=True
        )
    ]
    return cells.groupBy(*group_by).agg(
        *status_counts, F.sum("real_orders").alias("real_orders")
    )


def calendar_orders(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Return date attributes and order totals for every calendar day, including days with no orders."""
    cube = open_cube(spark, source)
    dates = cube.tables.dimension("date", DIM_DATE.columns).select(DIM_DATE.columns)
    daily_orders = cube.query(["real_orders", "order_value"], by=["date_id"])
    return dates.join(daily_orders, "date_id", "left").fillna({"real_orders": 0})


def seller_ranking_by_territory(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Rank sellers by order value within each territory and year, and compute their share of its total."""
    cells = open_cube(spark, source).query(
        ["order_value"],
        by=["seller_id", "year", "territory_id"],
        where={"seller_id": excluding(DEFAULT_KEY)},
    )
    seller_totals = cells.where("order_value is not null").withColumn(
        "highest_first", -col("order_value")
    )
    ranked = sliced.SlicedRows.cut(
        seller_totals, ["territory_id", "year"], ["highest_first"]
    ).with_columns(
        value_rank=sliced.rank(), territory_value=sliced.total("order_value")
    )
    share = ratio("order_value", "territory_value").alias("territory_share")
    return ranked.rows.select(*cells.columns, "value_rank", share)


def seller_trailing_cancellations(
    spark: SparkSession, source: Source, days: int = 90
) -> DataFrame:
    """Return each seller's cancellation rate over the trailing `days`, for every day on which they have orders.

    Orders are pre-aggregated by day, so a window partition holds at most one row per day.
    """
    headers = WarehouseBuild.of(spark, source).extracts.read("order_header")
    daily_counts = (
        headers.fillna({"seller_id": DEFAULT_KEY})
        .groupBy("seller_id", "order_date")
        .agg(
            count("*").alias("orders"),
            count_if(col("status") == CANCELLED).alias("cancelled"),
        )
        .withColumn("day", unix_date("order_date"))
    )
    seller_window = Window.partitionBy("seller_id").orderBy("day")

    def trailing_sum(column: str) -> Column:
        # Subtracting two running sums is O(1) per row, whereas a sliding frame is fully re-aggregated for each row.
        running_sum = F.sum(column).over(
            seller_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        sum_before_period = F.sum(column).over(
            seller_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        return (running_sum - coalesce(sum_before_period, lit(0))).alias(
            f"trailing_{column}"
        )

    trailing_counts = daily_counts.select(
        "seller_id", "order_date", trailing_sum("orders"), trailing_sum("cancelled")
    )
    return trailing_counts.withColumn(
        "cancelled_share", ratio("trailing_cancelled", "trailing_orders")
    )
