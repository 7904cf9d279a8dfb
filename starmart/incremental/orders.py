"""Jobs that apply order changes to the stored warehouse tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starmart.functions.money import exact_sum
from starmart.incremental.checked import follow_order_changes
from starmart.incremental.feed import (
    BATCH_BOUNDARIES,
    get_upserted_headers,
    winning_changes,
)
from starmart.operators.diff import diff_rows
from starmart.sources.store import TableStore
from starmart.warehouse.build import Source, WarehouseBuild
from starmart.warehouse.dimensions import to_order_dimension
from starmart.warehouse.schema import DIM_ORDER, FACT_CURRENCY_SALES, FACT_ORDERS


def merge_order_changes(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    boundaries: Sequence[datetime] = BATCH_BOUNDARIES,
) -> DataFrame:
    """Upsert and delete orders in the stored dimension and fact, and return the join of the updated tables.

    In a refreshed warehouse the changed orders are validated, and the changes cascade to their lines.
    """
    store = TableStore(spark, location)
    follow_order_changes(
        WarehouseBuild.of(spark, source), store, [DIM_ORDER, FACT_ORDERS], boundaries
    )
    totals = store.read(FACT_ORDERS).selectExpr(
        "order_id", "seller_id as fact_seller_id", "order_total"
    )
    return store.read(DIM_ORDER).drop("total_paid").join(totals, "order_id")


def propagate_order_changes(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Rebuild the stored currency sales of changed orders, and aggregate the fact by seller and currency.

    Lines are updated when the seller or rate changes, deleted with their order, and inserted when their header
    arrives. In a refreshed warehouse they are validated, and the other order tables are updated with them.
    """
    store = TableStore(spark, location)
    follow_order_changes(WarehouseBuild.of(spark, source), store, [FACT_CURRENCY_SALES])
    grouped_sales = store.read(FACT_CURRENCY_SALES).groupBy("seller_id", "currency_id")
    return grouped_sales.agg(
        count("*").alias("line_count"), exact_sum("amount", 6).alias("currency_sales")
    )


def refresh_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orders that the next dimension load would add, remove or change, based on the change feed.

    Only orders that appear in the feed are compared, since no others can differ.
    """
    build = WarehouseBuild.of(spark, source)
    changes = build.extracts.read("order_change")
    old, new = (
        to_order_dimension(headers, build.settings.labels).select(DIM_ORDER.columns)
        for headers in (
            build.extracts.read("order_header").join(
                changes.select("order_id").distinct(), "order_id"
            ),
            get_upserted_headers(winning_changes(changes)),
        )
    )
    return diff_rows(old, new, ["order_id"]).selectExpr(
        "order_id",
        "change_kind",
        "changed_columns",
        "old.status as old_status",
        "new.status as new_status",
        "old.total_paid as old_total",
        "new.total_paid as new_total",
    )
