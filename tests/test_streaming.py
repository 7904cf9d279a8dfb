"""Test that streams converge to the batch result regardless of arrival order or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from starmart.errors import LocationInUse
from starmart.plans.table_loads import fact_currency_sales
from starmart.sources.store import FOLDER_LIMIT, TableStore
from starmart.streaming.changes import (
    stream_hourly_order_changes,
    stream_order_status_shares,
    stream_stalled_orders,
)
from starmart.streaming.lines import (
    stream_currency_sales,
    stream_order_line_match,
    stream_price_gap_alerts,
)
from starmart.streaming.running import Pace
from starmart.warehouse import schema
from tests import made_up
from tests.comparing import assert_matches_reference, assert_same_rows, collect_rows
from tests.made_up import change

STREAMED_TABLES = {
    stream_currency_sales: ["order_line"],
    stream_price_gap_alerts: ["order_line"],
    stream_order_line_match: ["order_line", "order_header"],
    stream_order_status_shares: ["order_change"],
    stream_hourly_order_changes: ["order_change"],
    stream_stalled_orders: ["order_change"],
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def test_small_micro_batches_are_compacted(spark, tmp_path, location):
    source = made_up.write_tables(
        tmp_path, **made_up.SAMPLE_TABLES | {"order_line": []}
    )
    for line_id in range(FOLDER_LIMIT + 2):
        made_up.add_file(source, "order_line", [(line_id, 11, 1, 1, "10", "0")])
    assert_matches_reference(
        stream_currency_sales(spark, source, location, ONE_FILE_PER_BATCH),
        source,
        "stream_currency_sales",
    )
    store = TableStore(spark, location)
    assert len(store.folders(schema.FACT_CURRENCY_SALES)) < FOLDER_LIMIT
    assert_matches_reference(
        store.read(schema.FACT_CURRENCY_SALES), source, "fact_currency_sales"
    )


def test_stalled_order_is_emitted_as_event_time_advances_then_updated_and_retracted_by_late_changes(
    spark, tmp_path, location
):
    source = made_up.write_tables(tmp_path)
    stalled_order = (1, 1, 3, datetime(2014, 10, 1))

    def process_changes(*changes):
        made_up.add_file(source, "order_change", changes)
        return collect_rows(stream_stalled_orders(spark, source, location))

    assert (
        process_changes(
            change(1, 1, "2014-10-01", status=3), change(2, 2, "2014-10-08", status=5)
        )
        == []
    )
    assert process_changes(change(5, 3, "2014-11-20", status=5)) == [
        (*stalled_order, None)
    ]
    assert process_changes(change(4, 1, "2014-10-10", "D")) == [
        (*stalled_order, datetime(2014, 10, 10))
    ]
    assert process_changes(change(3, 1, "2014-10-05", status=2)) == []


def test_line_joins_header_across_month_boundary_in_either_arrival_order(
    spark, tmp_path, location
):
    def make_header(order_id, recorded_at):
        return {"order_id": order_id, "recorded_at": recorded_at}

    def make_line(line_id, order_id, recorded_at):
        return make_header(order_id, recorded_at) | {
            "line_id": line_id,
            "product_id": 1,
            "quantity": 1,
        }

    lines = [
        make_line(1, 1, "2012-01-31T12:00"),
        make_line(2, 1, "2012-01-31T11:59:59.999999"),
    ]
    source = made_up.write_tables(
        tmp_path,
        order_line=lines,
        order_header=[make_header(2, "2012-05-31T23:59:59.5")],
    )
    assert stream_order_line_match(spark, source, location).isEmpty()
    made_up.add_file(source, "order_header", [make_header(1, "2012-02-01T12:00")])
    made_up.add_file(source, "order_line", [make_line(3, 2, "2012-06-01T00:00:01")])
    matched_df = stream_order_line_match(spark, source, location).select(
        "line_id", "delay_seconds"
    )
    assert_same_rows(matched_df, [(1, -86_400), (3, 1)])


def test_stream_rejects_location_used_by_another_job(spark, shop, location):
    fact_currency_sales(spark, shop, location)
    with pytest.raises(LocationInUse):
        stream_currency_sales(spark, shop, location)


def test_processing_time_trigger_ingests_new_files_until_stopped(
    spark, tmp_path, location
):
    source = made_up.write_tables(tmp_path, order_change=[change(1, 1, "2014-10-01")])

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while (
            TableStore(spark, location).notes.get("landing_stream", {}).get("batch")
            != batch_id
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_hourly_order_changes, spark, source, location, Pace("1 second")
        )
        try:
            wait_for_batch(0)
            made_up.add_file(
                source,
                "order_change",
                [change(1, 1, "2014-10-01"), change(2, 1, "2014-10-01T00:59")],
            )
            wait_for_batch(1)
        finally:
            # An assertion can fail before the query starts, so keep stopping active queries until the job exits.
            while not stream_future.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.2)
    assert_same_rows(stream_future.result(), [(datetime(2014, 10, 1), "U", 2, 0, 0)])
