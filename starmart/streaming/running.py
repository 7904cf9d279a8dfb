"""Run checkpointed streaming queries that can be stopped at any point and resumed."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from starmart.errors import LocationInUse, StarmartError
from starmart.incremental.feed import BatchWriter
from starmart.operators.combine import union_all
from starmart.sources.extracts import Extracts
from starmart.sources.spec import TableSpec
from starmart.sources.store import Folders, TableStore


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    With an `interval` such as '1 minute' the query runs until stopped. Without one, it processes the
    available data and terminates.
    """

    interval: str | None = None
    files_per_batch: int | None = 1000


AVAILABLE_NOW = Pace()


def publish_batches(
    extracts: Extracts,
    source_tables: Sequence[str],
    store: TableStore,
    stream_name: str,
    write_initial_tables: Callable[[], Mapping[TableSpec, Folders]],
    write_batch: BatchWriter,
    trigger_config: Pace,
) -> None:
    """Stream the union of the source tables and publish each micro-batch's output exactly once.

    The batch id is committed with the output tables, so a batch that Spark replays after a restart is skipped.
    `write_initial_tables` provides the initial state the first time the stream runs at a location.
    """
    stream_df = union_all(
        extracts.stream(table, trigger_config.files_per_batch)
        for table in source_tables
    )
    if stream_name not in store.notes:
        extracts.verify(source_tables)
        initial_tables = write_initial_tables()
        conflicting_tables = [
            spec.name
            for spec in initial_tables
            if store.has(spec) and not store.read(spec).isEmpty()
        ]
        if conflicting_tables:
            raise LocationInUse(
                f"{store.location} already holds {', '.join(conflicting_tables)} from another job"
            )
        store.publish(
            initial_tables,
            **{stream_name: {"checkpoint": f"_checkpoints/{uuid4().hex}", "batch": -1}},
        )
    batch_errors = []

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes[stream_name]["batch"]:
            try:
                extracts.verify(source_tables)
                store.publish(
                    write_batch(batch_df),
                    **{stream_name: store.notes[stream_name] | {"batch": batch_id}},
                )
            except StarmartError as batch_error:
                batch_errors.append(batch_error)
                raise

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    checkpoint = f"{store.location}/{store.notes[stream_name]['checkpoint']}"
    query = (
        stream_df.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as query_error:
        # Spark propagates only the message of a foreachBatch exception, so re-raise the original if captured.
        raise batch_errors[0] if batch_errors else query_error from None
    finally:
        query.stop()
