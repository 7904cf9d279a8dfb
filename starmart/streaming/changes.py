"""Streaming jobs over the order change feed, which contains duplicate and out-of-order events."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from starmart.errors import InvalidRequest
from starmart.functions.dates import hour_start
from starmart.functions.money import ratio
from starmart.incremental.feed import DELETE
from starmart.incremental.status_totals import (
    DAILY_STATUS_TOTALS,
    write_changed_totals,
    write_initial_totals,
)
from starmart.operators.combine import union_all
from starmart.operators.keys import KeySet
from starmart.session import run_concurrently
from starmart.sources.extracts import SOURCE_TABLES
from starmart.sources.folders import scratch_tables
from starmart.sources.spec import BY_ORDER_RANGE, TableSpec, partition_by_month
from starmart.sources.store import Folders, TableStore, get_partition_values
from starmart.streaming.running import AVAILABLE_NOW, Pace, publish_batches
from starmart.warehouse.build import Source, WarehouseBuild
from starmart.warehouse.settings import APPROVED, CANCELLED, IN_PROCESS, ON_HOLD

_CHANGE_FEED_TABLES = ["order_change"]

STATUS_SHARES = TableSpec.of(
    "status_shares",
    "status string, real_orders bigint, order_value decimal(38,2), order_share double, value_share double",
)
LANDED_CHANGES = replace(
    SOURCE_TABLES["order_change"],
    name="landed_changes",
    partitioning=partition_by_month("changed_at"),
)
HOURLY_CHANGES = TableSpec.of(
    "hourly_changes",
    "hour_start timestamp_ntz, change_kind string, change_count bigint, cancelled_count bigint, "
    "late_count bigint",
)
# Per order and day: the time of the first change, and the last change with its status (null unless open).
ACTIVE_DAYS = TableSpec.of(
    "active_days",
    "order_id bigint, first_at timestamp_ntz, changed_at timestamp_ntz, change_id bigint, status_code int",
    BY_ORDER_RANGE,
)
_INACTIVITY_SCHEMA = "change_id bigint, order_id bigint, status_code int, stalled_since timestamp_ntz, resumed_at timestamp_ntz"
STALLED_ORDERS = TableSpec.of(
    "stalled_orders", _INACTIVITY_SCHEMA, partition_by_month("stalled_since")
)
WATCHED_ORDERS = TableSpec.of("watched_orders", _INACTIVITY_SCHEMA)
FEED_WATERMARK = TableSpec.of("feed_clock", "changed_at timestamp_ntz")


def stream_order_status_shares(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain each status's share of all orders, initialized from the extracted headers."""
    build = WarehouseBuild.of(spark, source)
    store = TableStore(spark, location)
    labels = build.settings.labels

    def write_shares(tables: dict[TableSpec, Folders]) -> dict[TableSpec, Folders]:
        daily_totals_df = store.read_folders(
            DAILY_STATUS_TOTALS, tables[DAILY_STATUS_TOTALS]
        )
        all_statuses_df = spark.range(1).select(
            explode(lit(list(labels.statuses))).alias("status")
        )
        measures = {"order_share": "real_orders", "value_share": "order_value"}
        by_status = union_all([daily_totals_df, all_statuses_df]).groupBy("status")
        shares_df = by_status.agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in measures.values())
        ).withColumns(
            {
                share: ratio(name, daily_totals_df.agg(F.sum(name)).scalar())
                for share, name in measures.items()
            }
        )
        return tables | {STATUS_SHARES: store.write(STATUS_SHARES, shares_df)}

    publish_batches(
        build.extracts,
        _CHANGE_FEED_TABLES,
        store,
        "status_share_stream",
        lambda: write_shares(write_initial_totals(store, build)),
        lambda changes: write_shares(write_changed_totals(store, labels, changes)),
        pace,
    )
    return store.read(STATUS_SHARES)


def write_landed_changes(
    store: TableStore, delivered: DataFrame
) -> dict[TableSpec, Folders]:
    """Deduplicate a batch against the landed changes, append the new ones and update the hourly counts.

    Duplicates of a change share its timestamp, so only the month partitions present in the batch are scanned.
    """
    existing_df = store.read(
        LANDED_CHANGES, get_partition_values(delivered, LANDED_CHANGES)
    )
    duplicates_df = KeySet.of(delivered.select("change_id")).matching(existing_df)
    with scratch_tables(store.spark) as materialize:
        new_changes_df = materialize(
            delivered.distinct().join(duplicates_df, "change_id", "left_anti")
        )
        counts_df = new_changes_df.groupBy(
            hour_start("changed_at").alias("hour_start"), "change_kind"
        ).agg(
            count("*").alias("change_count"),
            count_if(col("status") == CANCELLED).alias("cancelled_count"),
            count_if(expr("published_at > changed_at + interval 1 hour")).alias(
                "late_count"
            ),
        )
        by_hour_and_kind = (
            store.read(HOURLY_CHANGES)
            .unionByName(counts_df)
            .groupBy("hour_start", "change_kind")
        )
        totals_df = by_hour_and_kind.agg(
            *(F.sum(name).alias(name) for name in HOURLY_CHANGES.columns[2:])
        )
        writes = {
            LANDED_CHANGES: partial(
                store.write_compacted, LANDED_CHANGES, new_changes_df
            ),
            HOURLY_CHANGES: partial(store.write, HOURLY_CHANGES, totals_df),
        }
        return run_concurrently(store.spark, writes)


def stream_hourly_order_changes(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each change once and maintain hourly counts of changes, cancellations and changes over an hour late."""
    extracts = WarehouseBuild.of(spark, source).extracts
    store = TableStore(spark, location)
    empty_tables = {LANDED_CHANGES: [], HOURLY_CHANGES: []}
    publish_batches(
        extracts,
        _CHANGE_FEED_TABLES,
        store,
        "landing_stream",
        lambda: empty_tables,
        partial(write_landed_changes, store),
        pace,
    )
    return store.read(HOURLY_CHANGES)


def _aggregate_daily_activity(activity: DataFrame) -> DataFrame:
    """Aggregate activity to one row per order and day. Duplicate rows do not affect the result."""
    daily_df = activity.groupBy(
        "order_id", col("changed_at").cast("date").alias("day")
    ).agg(
        F.min("first_at").alias("first_at"),
        F.max(struct("changed_at", "change_id", "status_code")).alias("last"),
    )
    return daily_df.select("order_id", "first_at", "last.*")


def _find_inactivity_periods(daily_activity_df: DataFrame) -> DataFrame:
    """Return each day's last change if it leaves the order open, with the time of the order's next change."""
    resumed_at = lead("first_at").over(
        Window.partitionBy("order_id").orderBy("first_at")
    )
    periods_df = daily_activity_df.withColumns(
        {"stalled_since": col("changed_at"), "resumed_at": resumed_at}
    )
    return periods_df.where("status_code is not null").select(STALLED_ORDERS.columns)


def write_stalled_orders(
    store: TableStore, days: int, changes: DataFrame
) -> dict[TableSpec, Folders]:
    """Recompute inactivity periods for the orders in a batch, and report watched orders that have timed out.

    Only a day's last change can be followed by more than a day of inactivity, so an order's history is stored
    as one row per day, however many changes it has.
    """
    is_open = (col("change_kind") != DELETE) & col("status").isin(
        IN_PROCESS, APPROVED, ON_HOLD
    )
    activity_columns = {
        "first_at": col("changed_at"),
        "status_code": when(is_open, col("status")),
    }
    deadline = expr(f"stalled_since + interval {24 * days} hours")
    with scratch_tables(store.spark) as materialize:
        incoming_df = materialize(
            _aggregate_daily_activity(changes.withColumns(activity_columns))
        )
        order_keys = KeySet.of(incoming_df.select("order_id"))
        history_df = materialize(store.read_matching(ACTIVE_DAYS, order_keys))
        stalled_partitions = get_partition_values(
            history_df.selectExpr("changed_at as stalled_since"), STALLED_ORDERS
        )
        still_watched_df = order_keys.others(store.read(WATCHED_ORDERS))
        candidates_df = _find_inactivity_periods(
            _aggregate_daily_activity(history_df.unionByName(incoming_df))
        ).unionByName(still_watched_df)

        watermark_df = union_all([store.read(FEED_WATERMARK), incoming_df]).agg(
            F.max("changed_at").alias("changed_at")
        )
        is_overdue = coalesce("resumed_at", watermark_df.scalar()) > deadline
        inactivity_df = materialize(
            candidates_df.withColumn("overdue", is_overdue).where(
                "overdue or resumed_at is null"
            )
        )
        stalled_df = inactivity_df.where("overdue")
        writes = {
            STALLED_ORDERS: partial(
                store.write_merged,
                STALLED_ORDERS,
                order_keys,
                stalled_df,
                stalled_partitions,
            ),
            WATCHED_ORDERS: partial(
                store.write, WATCHED_ORDERS, inactivity_df.where("not overdue")
            ),
            ACTIVE_DAYS: partial(
                store.write_compacted,
                ACTIVE_DAYS,
                incoming_df,
                condense=_aggregate_daily_activity,
            ),
            FEED_WATERMARK: partial(store.write, FEED_WATERMARK, watermark_df),
        }
        return run_concurrently(store.spark, writes)


def stream_stalled_orders(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    days: int = 7,
) -> DataFrame:
    """Report each change that leaves an order open and is followed by more than `days` days of inactivity.

    The feed's latest event time serves as the current time. A late change retracts or corrects any report
    that it invalidates.
    """
    if days < 1:
        raise InvalidRequest("the silence must be at least one day")
    extracts = WarehouseBuild.of(spark, source).extracts
    store = TableStore(spark, location)
    empty_tables = {
        STALLED_ORDERS: [],
        WATCHED_ORDERS: [],
        ACTIVE_DAYS: [],
        FEED_WATERMARK: [],
    }
    write_batch = partial(write_stalled_orders, store, days)
    publish_batches(
        extracts,
        _CHANGE_FEED_TABLES,
        store,
        "stalled_order_stream",
        lambda: empty_tables,
        write_batch,
        pace,
    )
    return store.read(STALLED_ORDERS)
