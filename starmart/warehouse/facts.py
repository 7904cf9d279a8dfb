"""Builders for the three fact tables.

The line-level facts retain the remaining order line and header columns. Spark prunes the ones a job does not use,
and a job that does use them, such as a report by status, avoids a second join with the orders.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, first, lit

from starmart.functions.dates import date_key
from starmart.functions.money import net_price
from starmart.operators.asof import (
    close_periods,
    deduplicate_daily_versions,
    join_periods,
)
from starmart.operators.combine import union_all
from starmart.operators.conform import conform, cast_to_spec
from starmart.sources.extracts import Extracts
from starmart.warehouse import dimensions, schema
from starmart.warehouse.settings import Settings


def build_list_price_periods(extracts: Extracts) -> DataFrame:
    """Build list price validity periods for each existing product, with the first and last open-ended.

    Falls back to the current price before the history begins and wherever the historical price is null.
    Resolving the fallback at the product level avoids an extra join on the much larger order lines.
    """
    history = deduplicate_daily_versions(
        extracts.read("price_history"), ["product_id"], "start_date", "list_price"
    )
    current = extracts.read("product").select("product_id", "list_price")
    # The current-price row has a null start, so it sorts first; ids missing from the product table have no such row.
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    periods = close_periods(union_all([history, current]), ["product_id"]).withColumns(
        {
            "list_price": coalesce(
                "list_price", first("list_price").over(product_window)
            ),
            "exists": first("valid_from").over(product_window).isNull(),
        }
    )
    return periods.where("exists").drop("exists")


def get_headers_with_seller(extracts: Extracts) -> DataFrame:
    """Return the order headers that have a seller. Only their lines are loaded into the facts."""
    return (
        extracts.read("order_header").where("seller_id is not null").drop("recorded_at")
    )


def with_exchange_rate(
    df: DataFrame, extracts: Extracts, settings: Settings
) -> DataFrame:
    """Add the order's currency and exchange rate to headers or lines, defaulting to the base currency at rate 1."""
    joined = df.join(extracts.read("currency_rate"), "rate_id", "left")
    currency_columns = {
        "currency_id": coalesce("to_currency", lit(settings.base_currency)),
        "rate": coalesce("average_rate", lit(1)),
    }
    return cast_to_spec(
        joined.withColumns(currency_columns), schema.FACT_CURRENCY_SALES
    )


def join_order_lines(headers: DataFrame, extracts: Extracts) -> DataFrame:
    """Join order lines to the given headers and add the net price and date key."""
    lines = extracts.read("order_line").withColumn(
        "net_price", net_price("unit_price", "discount")
    )
    return (
        cast_to_spec(lines, schema.FACT_PRICE_GAP)
        .join(headers, "order_id")
        .withColumn("date_id", date_key("order_date"))
    )


def with_price_gap(
    lines: DataFrame, periods: DataFrame, settings: Settings, how: str = "inner"
) -> DataFrame:
    """Add the price gap and `is_listed` flag to lines whose unrounded list price on the order date is above 0."""
    prices = cast_to_spec(
        periods.where("list_price > 0"), schema.FACT_PRICE_GAP
    ).withColumn("is_listed", lit(True))
    # The date key is derived from the order date, so recompute it after the join instead of shuffling it.
    priced_lines = join_periods(
        lines.drop("date_id"),
        prices,
        ["product_id"],
        "order_date",
        settings.calendar,
        how,
    )
    return conform(
        priced_lines.withColumn("date_id", date_key("order_date")),
        schema.FACT_PRICE_GAP,
    )


def price_gaps(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build the price gap fact: one row per order line with a seller and a list price."""
    return with_price_gap(
        join_order_lines(get_headers_with_seller(extracts), extracts),
        build_list_price_periods(extracts),
        settings,
    )


def currency_sales(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build the currency sales fact: one row per order line with a seller, converted at the order's exchange rate."""
    lines = join_order_lines(get_headers_with_seller(extracts), extracts)
    return conform(
        with_exchange_rate(lines, extracts, settings), schema.FACT_CURRENCY_SALES
    )


def build_sales_with_gaps(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build both line-level facts in one pass: all rows are currency sales, and `is_listed` rows are price gaps."""
    return with_price_gap(
        currency_sales(extracts, settings),
        build_list_price_periods(extracts),
        settings,
        "left",
    )


def to_order_fact(orders: DataFrame) -> DataFrame:
    """Convert order dimension rows to order fact rows, replacing a null seller with the default key."""
    column_mapping = {
        column: column.replace("total_paid", "order_total") for column in orders.columns
    }
    totals = orders.withColumnsRenamed(
        column_mapping | {"seller_id": "order_seller_id"}
    )
    return totals.withColumn(
        "seller_id", coalesce("order_seller_id", lit(schema.DEFAULT_KEY))
    )


def order_totals(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build the order fact: one row per order, including placeholder orders."""
    return to_order_fact(dimensions.orders(extracts, settings))
