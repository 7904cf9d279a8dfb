"""Order status history and daily snapshots, which a full refresh does not preserve."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lag,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from starmart.functions.dates import Calendar
from starmart.functions.money import exact_sum, ratio
from starmart.incremental.feed import DELETE, VERSION_COLUMNS
from starmart.operators import sliced
from starmart.operators.combine import union_all
from starmart.operators.latest import latest_per_key
from starmart.sources.folders import Materializer, materialize, scratch_tables
from starmart.sources.spec import TableSpec
from starmart.sources.store import TableStore
from starmart.warehouse.build import Source, WarehouseBuild
from starmart.warehouse.dimensions import to_order_dimension

STATUS_HISTORY = TableSpec.of(
    "order_status_history",
    "order_id bigint, period_no int, status string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "is_current boolean",
)

# Sentinel status for a deleted order. It cannot collide with a real status label.
_DELETED = ""


def status_periods(
    build: WarehouseBuild, slices: int | None = None, keep: Materializer = materialize
) -> DataFrame:
    """Return one row per period in which an order existed with the same status (SCD Type 2).

    Versions are sorted in slices to handle skew, so an order with very many changes is spread over many tasks.
    """
    headers, changes = (
        to_order_dimension(build.extracts.read(table), build.settings.labels)
        for table in ("order_header", "order_change")
    )
    initial = headers.selectExpr(
        "order_id", "false as is_change", "recorded_at as valid_from", "status"
    )
    updates = changes.select(
        "order_id",
        lit(True).alias("is_change"),
        col("changed_at").alias("valid_from"),
        when(col("change_kind") == DELETE, _DELETED)
        .otherwise(col("status"))
        .alias("status"),
        "change_id",
    )
    sort_columns = ["is_change", "valid_from", "change_id"]
    versions = sliced.SlicedRows.cut(
        union_all([initial, updates.distinct()]).withColumn(
            "counts", (col("status") != _DELETED).cast("int")
        ),
        ["order_id"],
        sort_columns,
        slices,
        keep,
    )
    transitions = versions.with_columns(earlier=sliced.lag_value("status")).where(
        "not status <=> earlier"
    )
    periods = transitions.with_columns(
        valid_to=sliced.lead_value("valid_from"), number=sliced.running_sum("counts")
    )
    return periods.rows.where("counts = 1").selectExpr(
        "order_id",
        "int(number) as period_no",
        "status",
        "valid_from",
        "valid_to",
        "valid_to is null as is_current",
    )


def order_status_history(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Store each order's statuses as numbered validity periods, and return them."""
    with scratch_tables(spark) as materializer:
        periods = status_periods(WarehouseBuild.of(spark, source), keep=materializer)
        return TableStore(spark, location).replace(STATUS_HISTORY, periods)


def daily_status_snapshot(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2014, 10, 1),
    last_day: date = date(2014, 12, 31),
) -> DataFrame:
    """Return the end-of-day order count and value per status for every day in a date range.

    To avoid generating a row per order per day, each order's last change of the day is converted to a delta. The
    deltas are aggregated by day and status, and only those aggregates are carried forward.
    """
    build = WarehouseBuild.of(spark, source)
    date_range = Calendar(first_day, last_day)
    labels = build.settings.labels
    start = lit(date_range.first_day)
    changes = build.extracts.read("order_change")
    changes = changes.withColumn("day", greatest(col("changed_at").cast("date"), start))
    end_of_day = latest_per_key(
        changes.where(col("day") <= date_range.last_day),
        ["order_id", "day"],
        VERSION_COLUMNS,
    )
    order_state = struct("status", zeroifnull("total_paid").alias("value"))
    # A header has a null day, so it sorts before every change to its order.
    versions = to_order_dimension(
        union_all([build.extracts.read("order_header"), end_of_day]), labels
    ).select(
        "order_id",
        "day",
        when(~col("change_kind").eqNullSafe(DELETE), order_state).alias("new"),
    )
    transitions = versions.withColumn(
        "old", lag("new").over(Window.partitionBy("order_id").orderBy("day"))
    )
    deltas = transitions.select(
        coalesce("day", start).alias("day"),
        expr(
            "stack(2, new.status, 1, new.value, old.status, -1, -old.value) as (status, orders, value)"
        ),
    )
    daily_deltas = (
        deltas.where("status is not null")
        .groupBy("day", "status")
        .agg(F.sum("orders").alias("orders"), exact_sum("value").alias("value"))
    )
    snapshots = (
        daily_deltas.withColumn(
            "snapshot_date", explode(sequence("day", lit(date_range.last_day)))
        )
        .groupBy("snapshot_date", "status")
        .agg(F.sum("orders").alias("real_orders"), F.sum("value").alias("order_value"))
        .where("real_orders > 0")
    )
    total_orders = F.sum("real_orders").over(Window.partitionBy("snapshot_date"))
    return snapshots.withColumn("order_share", ratio("real_orders", total_orders))
