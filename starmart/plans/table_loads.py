"""Single-table warehouse loads without constraint validation.

Each job overwrites the table at `location` with rows built from `source`, and returns the stored table.
Use the refresh jobs to load all tables with key constraints and column limits enforced.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.incremental.feed import publish_and_reset_consumers
from starmart.sources.store import TableStore
from starmart.warehouse import schema
from starmart.warehouse.build import Source, WarehouseBuild


def load_table(
    spark: SparkSession, source: Source, table: str, location: str | None = None
) -> DataFrame:
    """Load any of the twelve tables by name, including the calendar."""
    spec = schema.table(table)
    store = TableStore(spark, location)
    folders = store.write(spec, WarehouseBuild.of(spark, source).read(spec))
    feed_consumers = (
        [other.name for other in schema.ORDER_TABLES]
        if spec in schema.ORDER_TABLES
        else []
    )
    publish_and_reset_consumers(store, {spec: folders}, feed_consumers)
    return store.read(spec)


def dim_country(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the countries and the default country."""
    return load_table(spark, source, "dim_country", location)


def dim_state(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the states and the default state."""
    return load_table(spark, source, "dim_state", location)


def dim_city(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load employee home cities, one row per address link, and the default city."""
    return load_table(spark, source, "dim_city", location)


def dim_territory(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the sales territories with translated names, and the default territory."""
    return load_table(spark, source, "dim_territory", location)


def dim_currency(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the currencies."""
    return load_table(spark, source, "dim_currency", location)


def dim_product(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the products with their production type, colour and size labels."""
    return load_table(spark, source, "dim_product", location)


def dim_seller(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the sellers and the default seller, which represents online sales."""
    return load_table(spark, source, "dim_seller", location)


def dim_order(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the orders with their status and channel labels, and a placeholder per status."""
    return load_table(spark, source, "dim_order", location)


def fact_price_gap(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load each order line's difference from the list price effective on its order date."""
    return load_table(spark, source, "fact_price_gap", location)


def fact_currency_sales(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load each order line's amount in the order currency."""
    return load_table(spark, source, "fact_currency_sales", location)


def fact_orders(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load order totals, assigning orders without a seller to the default seller."""
    return load_table(spark, source, "fact_orders", location)
