"""Demand models: monthly order forecasts per territory and discount response per product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    median,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
    zeroifnull,
)

from starmart.cube.sales import CubeSource, open_cube
from starmart.errors import InvalidRequest
from starmart.functions.dates import month_keys
from starmart.operators.totals import fill_gaps
from starmart.warehouse.build import Source, WarehouseBuild

# Credibility constants: the order count at which a territory's own trend or seasonal index gets the same
# weight as the estimate pooled across all territories.
_TREND_CREDIBILITY = 2000
_SEASON_CREDIBILITY = 1000

_TERRITORY = ["territory_id"]


def _sum_over(value: Column | str, keys: Sequence[str]) -> Column:
    return F.sum(value).over(Window.partitionBy(*keys))


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return zeroifnull(try_divide(numerator, denominator))


def _dampen_spikes(months: DataFrame, limit: float) -> DataFrame:
    """Scale down `past` to cap each month's total at `limit` times the expected total for its year and season."""
    total, level = col("total"), col("level")
    expected = level * median(try_divide(total, level)).over(
        Window.partitionBy("month")
    )
    return (
        months.withColumn("total", _sum_over("past", ["month_id"]))
        .withColumn("level", median(total).over(Window.partitionBy("year")))
        .withColumn(
            "past", col("past") * least(lit(1.0), try_divide(limit * expected, total))
        )
    )


def _with_trend(months: DataFrame, years: range) -> DataFrame:
    """Add a linear `trend` column, fitted to whole years of `past` so that seasonality does not bias the slope."""
    past = col("past")
    year = col("year") - sum(years) / len(years)
    past_total = col("seen")
    own_trend = col("own_trend")
    slope = _divide_or_zero(
        _sum_over(past * year, _TERRITORY),
        _sum_over(when(past.isNotNull(), year * year), _TERRITORY),
    )
    pooled = _sum_over(own_trend, ["month_id"]) * _divide_or_zero(
        past_total, _sum_over(past_total, ["month_id"])
    )
    blended = (past_total * own_trend + _TREND_CREDIBILITY * pooled) / (
        past_total + _TREND_CREDIBILITY
    )
    return (
        months.withColumn("seen", _sum_over(past, _TERRITORY))
        .withColumn(
            "own_trend",
            past_total / (12 * len(years)) + slope * (year + (col("month") - 6.5) / 12),
        )
        .withColumn("trend", greatest(blended, lit(0.0)))
    )


def _seasonal_index() -> Column:
    """Return the ratio of past orders to trend per territory and calendar month, shrunk towards the pooled ratio."""
    expected = when(isnotnull("past"), col("trend"))
    keys = [*_TERRITORY, "month"]
    pooled = _divide_or_zero(
        _sum_over("past", ["month"]), _sum_over(expected, ["month"])
    )
    return (_sum_over("past", keys) + _SEASON_CREDIBILITY * pooled) / (
        _sum_over(expected, keys) + _SEASON_CREDIBILITY
    )


def territory_order_forecast(
    spark: SparkSession,
    source: CubeSource,
    year: int = 2014,
    months_ahead: int = 6,
    years_back: int = 3,
    spike_limit: float | None = None,
) -> DataFrame:
    """Forecast each territory's orders for the first months of a year from the preceding years.

    The model multiplies a trend by a seasonal index, both shrunk towards pooled estimates for small territories.
    The output includes actual orders and orders for the same month of the prior year, for evaluation.
    Outliers are not capped by default. If the history has a one-off such as a bulk import, set `spike_limit` (e.g.
    1.25) to cap each month at that multiple of its expected count. This also caps the first months of real growth.
    """
    if not 1 <= months_ahead <= 12 or years_back < 1:
        raise InvalidRequest("forecast 1 to 12 months from at least one year")
    past_years = range(year - years_back, year)
    month_ids = month_keys(past_years) + month_keys([year])[:months_ahead]
    cells = open_cube(spark, source).query(
        ["real_orders"], [*_TERRITORY, "month_id"], {"month_id": month_ids}
    )
    months = fill_gaps(
        cells, _TERRITORY, "month_id", month_ids, "real_orders"
    ).withColumns(
        {
            "year": expr("month_id div 100"),
            "month": col("month_id") % 100,
            "past": when(col("month_id") < year * 100, col("real_orders")),
            "prior_year_orders": lag("real_orders", 12).over(
                Window.partitionBy(_TERRITORY).orderBy("month_id")
            ),
        }
    )
    with_history = months.withColumn("seen", _sum_over("past", _TERRITORY)).where(
        "seen > 0"
    )
    trends = _with_trend(
        _dampen_spikes(with_history, spike_limit) if spike_limit else with_history,
        past_years,
    )
    forecast = trends.withColumn("forecast_orders", col("trend") * _seasonal_index())
    return forecast.where(col("year") == year).selectExpr(
        "territory_id",
        "month_id",
        "real_orders as actual_orders",
        "prior_year_orders",
        "forecast_orders",
    )


def discount_response_fit(
    spark: SparkSession, source: Source, min_lines: int = 30
) -> DataFrame:
    """Fit a linear regression of log quantity on discount for each product with at least `min_lines` lines."""
    lines = WarehouseBuild.of(spark, source).extracts.read("order_line")
    points = lines.where("discount is not null and quantity > 0").selectExpr(
        "product_id", "ln(quantity) as y", "double(discount) as x"
    )
    quantity_varies = F.min("y") < F.max("y")
    fits = points.groupBy("product_id").agg(
        count("*").alias("line_count"),
        when(quantity_varies, regr_slope("y", "x")).otherwise(0.0).alias("slope"),
        when(quantity_varies, regr_intercept("y", "x"))
        .otherwise(F.min("y"))
        .alias("intercept"),
        when(quantity_varies, regr_r2("y", "x")).alias("r_squared"),
        (F.min("x") < F.max("x")).alias("is_determined"),
    )
    return fits.where(col("is_determined") & (col("line_count") >= min_lines)).drop(
        "is_determined"
    )
