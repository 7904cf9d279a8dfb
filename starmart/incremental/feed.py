"""Processing of the order change data capture (CDC) feed.

Each change either carries the full after-image of the order header or deletes the order. Delivery is at least once
and unordered, so the latest change by event time determines an order's state.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from starmart.functions.dates import timestamp_literal
from starmart.incremental.arrivals import Arrivals, file_log_spec
from starmart.operators.keys import KeySet
from starmart.operators.latest import latest_per_key
from starmart.sources.extracts import SOURCE_TABLES, Extracts
from starmart.sources.folders import Materializer, scratch_tables
from starmart.sources.spec import BY_ORDER_RANGE, TableSpec
from starmart.sources.store import Folders, TableStore

DELETE = "D"
VERSION_COLUMNS = ("changed_at", "change_id")

# Default boundaries for splitting a backlog into batches: the feed's month starts.
BATCH_BOUNDARIES = (datetime(2014, 11, 1), datetime(2014, 12, 1))

BatchWriter = Callable[[DataFrame], Mapping[TableSpec, Folders]]
"""Writes the output of a batch and returns the tables to publish."""

ChangeWriter = Callable[[DataFrame, KeySet, Materializer], Mapping[TableSpec, Folders]]
"""Like `BatchWriter`, but takes the latest change per order, the order keys and a materializer for scratch tables."""


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order, breaking timestamp ties by the highest change id."""
    return latest_per_key(changes, ["order_id"], VERSION_COLUMNS)


def get_upserted_headers(latest_changes: DataFrame) -> DataFrame:
    """Convert the latest changes to order headers, excluding deletes."""
    upserts = latest_changes.where(col("change_kind") != DELETE).withColumnRenamed(
        "changed_at", "recorded_at"
    )
    return upserts.select(SOURCE_TABLES["order_header"].columns)


def _progress_key(consumer: str) -> str:
    return f"{consumer}_feed_progress"


def process_pending_batches(
    store: TableStore,
    extracts: Extracts,
    consumer: str,
    write_batch: BatchWriter,
    boundaries: Sequence[datetime],
) -> None:
    """Process a consumer's unread feed files in batches, split by publication time at `boundaries`.

    Each batch is published together with its number as a checkpoint, so a restart on the same files resumes at the
    next batch. The final batch also logs the files as processed. `write_batch` must be idempotent, since changes
    may be replayed.
    """
    progress_key, boundaries = _progress_key(consumer), sorted(boundaries)
    batch_id_col = sum(
        (
            (col("published_at") >= timestamp_literal(ts)).cast("int")
            for ts in boundaries
        ),
        lit(0),
    )
    with scratch_tables(store.spark) as materializer:
        if not (
            arrivals := Arrivals.find(
                store, extracts, "order_change", consumer, materializer
            )
        ):
            return
        backlog_id = (
            arrivals.digest
            and f"{arrivals.digest} {' '.join(map(datetime.isoformat, boundaries))}"
        )
        progress = store.notes.get(progress_key, {})
        last_batch_id = (
            progress["batch"]
            if backlog_id and progress.get("backlog") == backlog_id
            else -1
        )
        batch_ids = sorted(
            row[0] for row in arrivals.rows.select(batch_id_col).distinct().collect()
        )
        for batch_id in (
            batch_id for batch_id in batch_ids if batch_id > last_batch_id
        ):
            tables = dict(write_batch(arrivals.rows.where(batch_id_col == batch_id)))
            tables |= arrivals.write_log(store) if batch_id == batch_ids[-1] else {}
            store.publish(
                tables, **{progress_key: {"backlog": backlog_id, "batch": batch_id}}
            )


def applied_changes_spec(consumer: str) -> TableSpec:
    """Return the spec of the table that tracks the change versions a consumer has applied.

    Deletes are kept as tombstones, so that a late-arriving older change cannot restore a deleted order.
    """
    schema = "order_id bigint, changed_at timestamp_ntz, change_id bigint"
    return TableSpec.of(f"changes_applied_to_{consumer}", schema, BY_ORDER_RANGE)


def publish_and_reset_consumers(
    store: TableStore, tables: Mapping[TableSpec, Folders], consumers: Sequence[str]
) -> None:
    """Publish tables that have no changes applied yet, and reset their consumers to the start of the feed."""
    to_drop = dict.fromkeys(
        spec
        for name in consumers
        for spec in (file_log_spec(name), applied_changes_spec(name))
    )
    store.publish(
        {**tables, **to_drop}, **{_progress_key(name): {} for name in consumers}
    )


def apply_new_changes(
    store: TableStore,
    extracts: Extracts,
    consumer: str,
    write_changes: ChangeWriter,
    boundaries: Sequence[datetime],
) -> None:
    """Apply the latest change per order in each pending batch, unless the same or a newer version is already applied."""
    versions_spec = applied_changes_spec(consumer)

    def write_batch(changes: DataFrame) -> Mapping[TableSpec, Folders]:
        with scratch_tables(store.spark) as materializer:
            latest_changes = materializer(winning_changes(changes))
            if store.has(versions_spec):
                applied = store.read_matching(
                    versions_spec, KeySet.of(latest_changes.select("order_id"))
                )
                applied = applied.select(
                    col("order_id").alias("applied_id"),
                    struct(*VERSION_COLUMNS).alias("applied"),
                )
                is_stale = (col("order_id") == col("applied_id")) & (
                    struct(*VERSION_COLUMNS) <= col("applied")
                )
                latest_changes = materializer(
                    latest_changes.join(applied, is_stale, "left_anti")
                )
            if not (keys := KeySet.of(latest_changes.select("order_id"))):
                return {}
            version_folders = store.write_compacted(
                versions_spec, latest_changes, condense=winning_changes
            )
            return {
                **write_changes(latest_changes, keys, materializer),
                versions_spec: version_folders,
            }

    process_pending_batches(store, extracts, consumer, write_batch, boundaries)
