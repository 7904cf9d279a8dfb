"""Test that incremental loads match a full rebuild regardless of batching, interruptions or reruns."""

import pytest
from pyspark.sql import functions as F
from starmart.errors import LocationInUse
from starmart.functions.dates import month_keys
from starmart.incremental.history import status_periods
from starmart.incremental.lines import (
    append_currency_sales,
    reload_year,
    restate_backdated_prices,
)
from starmart.incremental.orders import merge_order_changes, propagate_order_changes
from starmart.incremental.status_totals import incremental_cube_totals
from starmart.plans.table_loads import dim_order, fact_currency_sales, fact_price_gap
from starmart.sources.spec import TableSpec
from starmart.sources.store import TableStore
from starmart.warehouse import schema
from starmart.warehouse.build import WarehouseBuild
from tests import made_up
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    query_reference_rows,
    collect_rows,
)
from tests.made_up import change, create_df
from tests.stopping import stopped_at_publish


def test_late_arriving_change_does_not_override_newer_update_or_delete(
    spark, tmp_path, location
):
    feed = [
        change(3, 11, "2014-10-20", "D"),
        change(4, 12, "2014-10-20", status=2, order_date="2012-07-15"),
        change(1, 11, "2014-10-10", status=1, published_at="2014-11-05"),
        change(2, 12, "2014-10-20", "D", published_at="2014-12-05"),
    ]
    source = made_up.write_tables(tmp_path, **made_up.SAMPLE_TABLES, order_change=feed)
    dim_order(spark, source, location)
    other_folders = TableStore(spark, location).folders(
        schema.DIM_ORDER, month_keys([2011, 2013, 2014])
    )
    merged_df = (
        merge_order_changes(spark, source, location)
        .where("order_id > 0")
        .select("order_id", "status")
    )
    assert_same_rows(merged_df, [(10, "Enviado"), (12, "Aprobado"), (13, "Enviado")])
    store = TableStore(spark, location)
    assert (
        store.read(schema.FACT_ORDERS).count()
        == store.read(schema.DIM_ORDER).count()
        == 9
    )
    assert (
        other_folders
        and store.folders(schema.DIM_ORDER, month_keys([2011, 2013, 2014]))
        == other_folders
    )


def test_deletes_drop_empty_cells_and_null_totals_with_no_remaining_values(
    spark, tmp_path
):
    headers = [
        (1, "2012-01-01", 1, 5, False, None, "7"),
        (2, "2012-01-01", 1, 5),
        (3, "2012-01-01", 1, 6),
    ]
    feed = [change(1, 1, "2014-10-02", "D"), change(2, 3, "2014-10-02", "D")]
    source = made_up.write_tables(tmp_path, order_header=headers, order_change=feed)
    assert_same_rows(
        incremental_cube_totals(spark, source), [(20120101, "Enviado", 1, None)]
    )


def test_change_propagation_is_idempotent(spark, odd, location):
    propagate_order_changes(spark, odd, location)
    assert_matches_reference(
        propagate_order_changes(spark, odd, location), odd, "propagate_order_changes"
    )


def get_table_folders(spark, location):
    store = TableStore(spark, location)
    return {name: store.folders(TableSpec(name, ())) for name in store.table_names}


def test_change_feed_is_replayed_after_full_reload(spark, odd, location):
    propagate_order_changes(spark, odd, location)
    fact_currency_sales(spark, odd, location)
    assert_matches_reference(
        propagate_order_changes(spark, odd, location), odd, "propagate_order_changes"
    )


def test_lines_with_tied_or_older_timestamps_or_late_headers_are_appended_once(
    spark, tmp_path, location
):
    headers = made_up.SAMPLE_TABLES["order_header"]
    lines = made_up.SAMPLE_TABLES["order_line"]
    source = made_up.write_tables(
        tmp_path, **made_up.SAMPLE_TABLES | {"order_header": headers[1:]}
    )
    append_currency_sales(spark, source, location)
    tied_line = (6, 11, 2, 1, "7", "0", "2011-01-01")
    older_line = (7, 12, 1, 1, "8", "0", "2010-01-01")
    made_up.add_file(source, "order_line", [tied_line, older_line])
    made_up.add_file(source, "order_header", headers[:1])
    expected = query_reference_rows(source, "fact_currency_sales")
    made_up.add_file(source, "order_line", [*lines, tied_line])
    for _ in range(2):
        report_df = append_currency_sales(spark, source, location)
        assert_same_rows(
            TableStore(spark, location).read(schema.FACT_CURRENCY_SALES), expected
        )
    assert_same_rows(report_df.groupBy("load_run").sum("line_count"), [(1, 2), (2, 4)])


def build_with_lines_before(spark, source, year):
    build = WarehouseBuild.of(spark, source)
    return build.replacing(
        order_line=build.extracts.read("order_line").where(F.year("recorded_at") < year)
    )


def test_incremental_append_loads_each_line_exactly_once(spark, odd, location):
    first_run = collect_rows(
        append_currency_sales(
            spark, build_with_lines_before(spark, odd, 2013), location
        )
    )
    with stopped_at_publish("before"):
        append_currency_sales(
            spark, build_with_lines_before(spark, odd, 2014), location
        )
    append_currency_sales(spark, build_with_lines_before(spark, odd, 2014), location)
    append_currency_sales(spark, odd, location)
    report_df = append_currency_sales(spark, odd, location)
    assert {row[0] for row in collect_rows(report_df)} == {1, 2, 3}
    assert_same_rows(report_df.where("load_run = 1"), first_run)
    assert_matches_reference(
        TableStore(spark, location).read(schema.FACT_CURRENCY_SALES),
        odd,
        "fact_currency_sales",
    )


def test_append_rejects_fact_table_without_incremental_state(spark, shop, location):
    fact_currency_sales(spark, shop, location)
    with pytest.raises(LocationInUse):
        append_currency_sales(spark, shop, location)


def test_reload_year_preserves_other_partitions(spark, odd, empty, location):
    fact_price_gap(spark, build_with_lines_before(spark, odd, 2014), location)
    store = TableStore(spark, location)
    months = month_keys([2013])
    other_folders = set(store.folders(schema.FACT_PRICE_GAP)) - set(
        store.folders(schema.FACT_PRICE_GAP, months)
    )
    expected = query_reference_rows(
        odd, "fact_price_gap", "SELECT * FROM {} WHERE date_id // 10000 = 2013"
    )
    for changed_years in ([(2013,)], []):
        report_df = reload_year(spark, odd, location, 2013)
        assert_same_rows(
            report_df.where("rows_before != rows_after").select("year"), changed_years
        )
        assert_same_rows(
            TableStore(spark, location).read(schema.FACT_PRICE_GAP, months), expected
        )
    reload_year(spark, empty, location, 2013)
    assert (
        set(TableStore(spark, location).folders(schema.FACT_PRICE_GAP)) == other_folders
    )


def test_restatement_matches_rebuild_from_full_price_history(spark, odd, location):
    expected = query_reference_rows(
        odd, "fact_price_gap", "SELECT * FROM {} WHERE date_id < 20140101"
    )
    for is_first_run in (True, False):
        assert restate_backdated_prices(spark, odd, location).isEmpty() != is_first_run
        assert_same_rows(
            TableStore(spark, location).read(schema.FACT_PRICE_GAP), expected
        )


def test_backdated_prices_add_remove_and_reprice_lines(spark, tmp_path):
    backdated_prices = [
        (3, "2011-01-01", "6", "2014-01-01"),
        (2, "2012-01-01", "0", "2014-05-01"),
        (1, "2012-01-01", "99", "2014-05-01"),
    ]
    tables = made_up.SAMPLE_TABLES | {
        "price_history": made_up.SAMPLE_TABLES["price_history"] + backdated_prices
    }
    corrections_df = restate_backdated_prices(
        spark, made_up.write_tables(tmp_path, **tables)
    )
    assert_same_rows(
        corrections_df.drop("old_total_gap"),
        [
            (2, "added", None, 6, 1),
            (3, "repriced", 90, 99, 12),
            (4, "removed", 50, None, None),
        ],
    )


def test_status_history_matches_reference_when_orders_span_slices(spark, odd):
    assert_matches_reference(
        status_periods(WarehouseBuild.of(spark, odd), slices=40),
        odd,
        "order_status_history",
    )
