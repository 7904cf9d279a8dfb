"""Foreign currency sales reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from starmart.cube.filters import excluding
from starmart.cube.sales import CURRENCY_SALES, CubeSource, open_cube
from starmart.functions.dates import month_keys, month_of_key
from starmart.functions.money import exact_sum, ratio
from starmart.operators.asof import join_asof
from starmart.operators.latest import latest_per_key
from starmart.operators.totals import fill_gaps, rollup_grouping_sets
from starmart.warehouse.build import Source, WarehouseBuild
from starmart.warehouse.schema import DIM_CURRENCY, FACT_CURRENCY_SALES
from starmart.warehouse.settings import CANCELLED

_SALES_MEASURES = ["currency_sales", "local_sales", "foreign_sales"]
_COLUMN_ALIASES = {
    "currency_lines": "line_count",
    "units_sold": "units",
    "currency_net_price_sum": "net_price_sum",
}


def currency_sales_by_year(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Return all currency measures by currency and year. The average rate weights each line equally."""
    measures = [
        "currency_lines",
        "units_sold",
        "currency_net_price_sum",
        "rate_sum",
        *_SALES_MEASURES,
        "average_rate",
    ]
    cells = open_cube(spark, source).query(
        measures, by=["currency_id", "year", "currency_name"]
    )
    return cells.withColumnsRenamed(_COLUMN_ALIASES)


def local_foreign_member_sales(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Return local and foreign sales per currency and in total, classified at both row and cell level.

    The two `_member_` measures check whether the cell itself is the base currency, so they treat the grand total
    as entirely foreign. Use `local_sales` and `foreign_sales` for totals.
    """
    group_by = ["currency_id"]
    measures = [*_SALES_MEASURES, "local_member_sales", "foreign_member_sales"]
    cells = open_cube(spark, source).query(
        measures, group_by, totals=rollup_grouping_sets(group_by)
    )
    return cells.withColumnRenamed("all_currency_id", "all_currencies")


def rollup_territory(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Roll up local and foreign sales by the group, country and name of the seller's territory."""
    measures = ["currency_lines", "units_sold", "local_sales", "foreign_sales"]
    return (
        open_cube(spark, source)
        .rollup("territory", measures)
        .withColumnsRenamed(_COLUMN_ALIASES)
    )


def captioned_currency_sales(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Return sales by seller country and currency, translated, formatted and sorted for display."""
    cube = open_cube(spark, source)
    group_by = ["home_country", "currency_name"]
    return cube.display(
        cube.query(["currency_sales", "average_rate"], group_by, formatted=True),
        group_by,
    )


def drill_through_cell(
    spark: SparkSession, source: CubeSource, year: int = 2013
) -> DataFrame:
    """Return all foreign currency sales lines for a year's cancelled orders."""
    cube = open_cube(spark, source)
    filters = {
        "year": year,
        "currency_id": excluding(cube.settings.base_currency),
        "status": cube.settings.labels.status(CANCELLED),
    }
    attributes = [
        "order_id",
        "date_id",
        "seller_id",
        "seller_name",
        "channel",
        "currency_id",
    ]
    return cube.drill_through(
        CURRENCY_SALES,
        [*attributes, "quantity", "net_price", "rate", "amount"],
        filters,
    )


def year_to_date_sales(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Return sales per currency for every calendar month, with year-to-date totals and year-over-year growth."""
    cube = open_cube(spark, source)
    years = cube.settings.calendar.years
    cells = cube.query(
        ["currency_sales"], by=["currency_id", "month_id"], where={"year": years}
    )
    monthly_sales = fill_gaps(
        cells, ["currency_id"], "month_id", month_keys(years), "currency_sales"
    ).selectExpr(
        "currency_id",
        "int(month_id div 100) as year",
        "month_id % 100 as month_number",
        "currency_sales as month_sales",
    )
    currency_window = Window.partitionBy("currency_id").orderBy("year", "month_number")
    ytd_window = Window.partitionBy("currency_id", "year").orderBy("month_number")
    comparison_df = monthly_sales.withColumns(
        {
            "year_to_date": F.sum("month_sales").over(ytd_window),
            "prior_year_sales": lag("month_sales", 12).over(currency_window),
        }
    )
    return comparison_df.withColumn(
        "growth", ratio(expr("month_sales - prior_year_sales"), "prior_year_sales")
    )


def constant_rate_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Restate monthly foreign sales at each currency's earliest known rate to isolate the exchange rate effect."""
    build = WarehouseBuild.of(spark, source)
    foreign_sales = build.read(FACT_CURRENCY_SALES).where(
        isnotnull("amount") & (col("currency_id") != build.settings.base_currency)
    )
    monthly_sales = foreign_sales.groupBy(
        "currency_id", month_of_key().alias("month_id")
    ).agg(
        exact_sum(col("quantity") * col("net_price")).alias("base_sales"),
        exact_sum("amount", 6).alias("currency_sales"),
    )
    opening_rates = (
        build.extracts.read("currency_rate")
        .where("average_rate is not null")
        .groupBy(col("to_currency").alias("currency_id"))
        .agg(
            min_by("average_rate", struct("rate_date", "rate_id")).alias("opening_rate")
        )
    )
    sales_at_opening_rate = col("base_sales") * col("opening_rate")
    return monthly_sales.join(opening_rates, "currency_id", "left").withColumns(
        {
            "constant_rate_sales": sales_at_opening_rate,
            "rate_effect": col("currency_sales") - sales_at_opening_rate,
            "weighted_rate": ratio("currency_sales", "base_sales"),
        }
    )


def reporting_currency_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Restate monthly sales in the base currency and each quoted currency, so local and foreign sales are additive.

    Each line uses the latest in-range rate on or before its order date, ignoring the order's own rate. Lines before
    a currency's first quote count as unconverted. Sales are pre-aggregated by day before being exploded by currency.
    """
    build = WarehouseBuild.of(spark, source)
    base = build.settings.base_currency
    currency = col("reporting_currency")
    rates = build.extracts.read("currency_rate").where(
        "average_rate > 0 and average_rate < 1000000"
    )
    valid_rates = rates.join(
        build.read(DIM_CURRENCY), expr("to_currency = currency_id"), "left_semi"
    )
    quotes = latest_per_key(
        valid_rates, ["to_currency", "rate_date"], ["rate_id"]
    ).selectExpr(
        "to_currency as reporting_currency",
        "rate_date",
        "cast(average_rate as decimal(10,4)) as rate",
    )
    currencies = array_union(
        valid_rates.agg(collect_set("to_currency")).scalar(), array(lit(base))
    )

    lines = build.detail(FACT_CURRENCY_SALES).where("net_price is not null")
    daily_sales = lines.groupBy(
        "order_date", "date_id", (col("currency_id") == base).alias("is_local")
    ).agg(
        count("*").alias("lines"),
        F.sum(col("quantity") * col("net_price")).cast("decimal(27,2)").alias("value"),
    )
    exploded_currency = explode("currencies").alias("reporting_currency")
    sales_by_currency = daily_sales.withColumn("currencies", currencies).select(
        *daily_sales.columns, exploded_currency
    )
    calendar = build.settings.calendar
    joined = join_asof(
        sales_by_currency,
        quotes,
        ["reporting_currency"],
        "order_date",
        "rate_date",
        "rate",
        calendar,
    )
    sales = joined.withColumn(
        "rate",
        when(currency == base, lit(1).cast("decimal(10,4)")).otherwise(col("rate")),
    )
    totals = sales.groupBy(currency, month_of_key().alias("month_id")).agg(
        expr("sum(if(rate is null, 0, lines)) as converted_lines"),
        expr("sum(if(rate is null, lines, 0)) as unconverted_lines"),
        expr("zeroifnull(sum(value * rate) filter (where is_local)) as local_sales"),
        expr(
            "zeroifnull(sum(value * rate) filter (where not is_local)) as foreign_sales"
        ),
    )
    return totals.withColumn(
        "foreign_share", ratio("foreign_sales", expr("local_sales + foreign_sales"))
    )
