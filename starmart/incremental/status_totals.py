"""Stored order totals per day and status, maintained incrementally by applying each change as a delta."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from starmart.incremental.feed import (
    BATCH_BOUNDARIES,
    DELETE,
    VERSION_COLUMNS,
    process_pending_batches,
    winning_changes,
)
from starmart.operators.combine import union_all
from starmart.operators.keys import KeySet
from starmart.operators.latest import latest_per_key
from starmart.session import run_concurrently
from starmart.sources.folders import scratch_tables
from starmart.sources.spec import BY_ORDER_RANGE, TableSpec
from starmart.sources.store import Folders, TableStore
from starmart.warehouse.build import Source, WarehouseBuild
from starmart.warehouse.dimensions import to_order_dimension
from starmart.warehouse.settings import DisplayLabels

# Each order's contribution to the totals since its initial load (null version). The latest row is its current state.
COUNTED_ORDERS = TableSpec.of(
    "counted_orders",
    "order_id bigint, changed_at timestamp_ntz, change_id bigint, is_present boolean, date_id int, "
    "status string, total_paid decimal(10,2)",
    BY_ORDER_RANGE,
)
# `valued_orders` counts non-null totals, to distinguish a group that sums to 0 from one with only nulls left.
DAILY_STATUS_TOTALS = TableSpec.of(
    "daily_status_totals",
    "date_id int, status string, real_orders bigint, valued_orders bigint, order_value decimal(38,2)",
)


def _signed_deltas(orders: DataFrame, sign: int) -> DataFrame:
    return orders.where("is_present").selectExpr(
        "date_id",
        "status",
        f"{sign} as real_orders",
        f"if(total_paid is null, 0, {sign}) as valued_orders",
        f"cast({sign} * total_paid as decimal(38,2)) as order_value",
    )


def _aggregate_totals(dfs: Sequence[DataFrame]) -> DataFrame:
    non_null_count = F.sum("valued_orders")
    grouped = union_all(dfs).groupBy("date_id", "status")
    return grouped.agg(
        F.sum("real_orders").alias("real_orders"),
        non_null_count.alias("valued_orders"),
        when(non_null_count > 0, F.sum("order_value")).alias("order_value"),
    ).where("real_orders > 0")


def write_initial_totals(
    store: TableStore, build: WarehouseBuild
) -> dict[TableSpec, Folders]:
    """Write the initial totals from the extracted headers. Their version is null, so any change supersedes them."""
    orders = to_order_dimension(
        build.extracts.read("order_header"), build.settings.labels
    ).withColumns(
        {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "change_id": lit(None).cast("bigint"),
            "is_present": lit(True),
        }
    )
    writes = {
        COUNTED_ORDERS: partial(store.write, COUNTED_ORDERS, orders),
        DAILY_STATUS_TOTALS: partial(
            store.write,
            DAILY_STATUS_TOTALS,
            _aggregate_totals([_signed_deltas(orders, 1)]),
        ),
    }
    return run_concurrently(store.spark, writes)


def write_changed_totals(
    store: TableStore, labels: DisplayLabels, changes: DataFrame
) -> dict[TableSpec, Folders]:
    """Retract each changed order's old contribution from the totals and add its new one. Stale changes are ignored."""

    def to_versioned_struct(orders: DataFrame, name: str) -> DataFrame:
        row = struct(*COUNTED_ORDERS.columns)
        version = struct(*VERSION_COLUMNS)
        return orders.select(
            "order_id", row.alias(name), version.alias(f"{name}_version")
        )

    latest_changes = to_order_dimension(winning_changes(changes), labels)
    latest_changes = latest_changes.withColumn(
        "is_present", col("change_kind") != DELETE
    )
    stored_versions = store.read_matching(
        COUNTED_ORDERS, KeySet.of(changes.select("order_id"))
    )
    current = latest_per_key(stored_versions, ["order_id"], VERSION_COLUMNS)
    updates = to_versioned_struct(latest_changes, "new").join(
        to_versioned_struct(current, "old"), "order_id", "left"
    )
    with scratch_tables(store.spark) as materializer:
        updates = materializer(
            updates.where("old is null or old_version < new_version").select(
                "old", "new"
            )
        )
        old = updates.select("old.*")
        new = updates.select("new.*")
        totals = _aggregate_totals(
            [
                store.read(DAILY_STATUS_TOTALS),
                _signed_deltas(old, -1),
                _signed_deltas(new, 1),
            ]
        )
        writes = {
            COUNTED_ORDERS: partial(
                store.write_compacted, COUNTED_ORDERS, new, condense=winning_changes
            ),
            DAILY_STATUS_TOTALS: partial(store.write, DAILY_STATUS_TOTALS, totals),
        }
        return run_concurrently(store.spark, writes)


def incremental_cube_totals(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    boundaries: Sequence[datetime] = BATCH_BOUNDARIES,
) -> DataFrame:
    """Update the stored order count and value per day and status from the change feed, and return them."""
    build = WarehouseBuild.of(spark, source)
    store = TableStore(spark, location)
    if not store.has(DAILY_STATUS_TOTALS):
        build.extracts.verify(["order_change"])
        store.publish(write_initial_totals(store, build))
    write_batch = partial(write_changed_totals, store, build.settings.labels)
    process_pending_batches(store, build.extracts, "totals", write_batch, boundaries)
    return store.read(DAILY_STATUS_TOTALS).drop("valued_orders")
