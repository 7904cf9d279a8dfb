"""List price history reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct, zeroifnull

from starmart.operators.asof import close_periods, deduplicate_daily_versions, join_asof
from starmart.operators.combine import union_all
from starmart.operators.latest import latest_per_key
from starmart.warehouse.build import Source, WarehouseBuild


def _get_lines_with_order_date(build: WarehouseBuild, how: str) -> DataFrame:
    order_dates = build.extracts.read("order_header").select("order_id", "order_date")
    return build.extracts.read("order_line").join(order_dates, "order_id", how)


def latest_list_price(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each product's latest price history record with its current price and flag mismatches."""
    extracts = WarehouseBuild.of(spark, source).extracts
    latest_history = latest_per_key(
        extracts.read("price_history"), ["product_id"], ["start_date", "list_price"]
    )
    current_prices = extracts.read("product").selectExpr(
        "product_id", "list_price as current_price"
    )
    return latest_history.join(current_prices, "product_id", "left").selectExpr(
        "product_id",
        "start_date",
        "list_price as history_price",
        "current_price",
        "not list_price <=> current_price as differs",
    )


def list_price_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Join every order line to the price history record effective on its order date, if any."""
    build = WarehouseBuild.of(spark, source)
    priced_lines = join_asof(
        _get_lines_with_order_date(build, "left"),
        build.extracts.read("price_history"),
        keys=["product_id"],
        at="order_date",
        start="start_date",
        value="list_price",
        span=build.settings.calendar,
    )
    return priced_lines.select(
        "line_id", "product_id", "order_date", "start_date", "list_price"
    )


def price_period_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line count and units sold for each period in which a product's list price was constant.

    Sales are pre-aggregated by day, so a product's window partition holds at most two rows per day.
    """
    build = WarehouseBuild.of(spark, source)
    versions = deduplicate_daily_versions(
        build.extracts.read("price_history"), ["product_id"], "start_date", "list_price"
    )
    price = struct("list_price")
    is_change = (
        ~lag(price)
        .over(Window.partitionBy("product_id").orderBy("valid_from"))
        .eqNullSafe(price)
    )
    price_changes = versions.withColumns(
        {"is_change": is_change, "day": col("valid_from")}
    ).where("is_change")
    sales = (
        _get_lines_with_order_date(build, "inner")
        .groupBy("product_id", col("order_date").alias("day"))
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("units"))
    )
    # The default range frame includes all rows of the same day, so sales match a period that starts that day.
    period_start = F.max("valid_from").over(
        Window.partitionBy("product_id").orderBy("day")
    )
    timeline = (
        union_all([price_changes, sales])
        .withColumn("valid_from", period_start)
        .where("valid_from is not null")
    )
    periods = timeline.groupBy("product_id", "valid_from").agg(
        F.max("list_price").alias("list_price"),
        zeroifnull(F.sum("line_count")).alias("line_count"),
        zeroifnull(F.sum("units")).alias("units"),
    )
    return close_periods(periods, ["product_id"]).select(
        "product_id", "valid_from", "valid_to", "list_price", "line_count", "units"
    )
