"""Test physical plans with auto-broadcast disabled to simulate production-scale tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from starmart.cli import discover_jobs
from starmart.cube.sales import open_cube
from starmart.incremental.feed import winning_changes
from starmart.incremental.lines import append_currency_sales
from starmart.operators import keys as key_sets
from starmart.operators.asof import BUSY_KEYS
from starmart.quality import audits
from starmart.quality.faults import source_fault_impact
from starmart.reports import price_gap
from starmart.sources.extracts import SOURCE_TABLES, Extracts
from starmart.sources.store import TableStore
from starmart.warehouse import schema
from starmart.warehouse.build import WarehouseBuild
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    query_reference_rows,
)

LAZY_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__.startswith(
        ("starmart.reports", "starmart.quality.checks", "starmart.quality.audits")
    )
}


@pytest.fixture(autouse=True)
def nothing_is_small(session_conf):
    session_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def find_table_scans(plan, table):
    return [
        line for line in plan.splitlines() if "FileScan" in line and f"/{table}" in line
    ]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, shop, capsys, name):
    plan = get_query_plan(LAZY_JOBS[name](spark, shop), capsys)
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
    # Only sliced window summaries and the as-of join's bounded list of hot keys are explicitly broadcast.
    broadcast_joins = [
        line
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line and "_slice" not in line
    ]
    assert len(broadcast_joins) == plan.count(
        f"TakeOrderedAndProject(limit={BUSY_KEYS},"
    )


def test_price_gap_scans_order_lines_once_without_windowing_them(spark, shop, capsys):
    plan = get_query_plan(
        WarehouseBuild.of(spark, shop).read(schema.FACT_PRICE_GAP), capsys
    )
    (line_scan,), (header_scan,) = find_table_scans(
        plan, "order_line"
    ), find_table_scans(plan, "order_header")
    assert "line_id" not in line_scan and "recorded_at" not in line_scan
    assert "IsNotNull(seller_id)" in header_scan and "total_due" not in header_scan
    assert plan.index(line_scan) < plan.index("Window")


def count_shuffles_after_scan(plan, scan):
    """Count the Exchange nodes between a scan and the root of the printed plan."""
    lines = plan.splitlines()
    shuffles = 0
    depth = len(scan)
    for line in reversed(lines[: lines.index(scan) + 1]):
        node = line.lstrip(" :+-")
        if len(line) - len(node) < depth:
            shuffles = shuffles + node.startswith("Exchange")
            depth = len(line) - len(node)
    return shuffles


def test_cube_query_scans_only_required_tables(spark, shop, capsys):
    plan = get_query_plan(
        open_cube(spark, shop).query(["order_share"], ["territory_name", "status"]),
        capsys,
    )
    scan_counts = {
        name: len(find_table_scans(plan, name))
        for name in SOURCE_TABLES
        if find_table_scans(plan, name)
    }
    assert scan_counts == dict.fromkeys(
        ["order_header", "person", "entity_address", "address", "territory"], 1
    )


def test_orders_are_preaggregated_before_seller_join_to_avoid_skew(spark, shop, capsys):
    plan = get_query_plan(
        open_cube(spark, shop).query(["order_value"], ["home_city"]), capsys
    )
    assert re.search(
        r"HashAggregate\(keys=\[seller_id#\d+L\], functions=\[partial_sum", plan
    )


def test_latest_change_applies_partial_window_limit_before_shuffle(spark, shop, capsys):
    plan = get_query_plan(
        winning_changes(Extracts(spark, shop).read("order_change")), capsys
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each Parquet write, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize("broadcast_keys", [0, key_sets.BROADCAST_KEYS])
def test_append_skips_window_for_unique_lines(
    spark, shop, location, monkeypatch, written_plans, broadcast_keys
):
    monkeypatch.setattr(key_sets, "BROADCAST_KEYS", broadcast_keys)
    build = WarehouseBuild.of(spark, shop)
    for source in (
        build.replacing(
            order_line=build.extracts.read("order_line").where("line_id % 2 = 1")
        ),
        build,
    ):
        append_currency_sales(spark, source, location)
    assert_same_rows(
        TableStore(spark, location).read(schema.FACT_CURRENCY_SALES),
        query_reference_rows(shop, "fact_currency_sales"),
    )
    assert not any("Window" in plan for plan in written_plans.values())


def get_shuffle_columns(column, df, capsys):
    """Return the input column names of each shuffle that includes `column`, in execution order."""
    df.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    return [
        set(re.findall(r"(\w+)#", exchange))
        for exchange in exchanges
        if f"{column}#" in exchange
    ]


def test_gap_decomposition_does_not_shuffle_unit_price_or_date_key(spark, shop, capsys):
    header_join_cols, price_join_cols = get_shuffle_columns(
        "quantity", price_gap.price_gap_decomposition(spark, shop), capsys
    )
    assert not (header_join_cols | price_join_cols) & {"unit_price", "date_id"}


def test_key_set_handles_bit_filter_false_positives(spark, monkeypatch):
    monkeypatch.setattr(key_sets, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(key_sets, "_FILTER_WORDS", 1)
    keys = key_sets.KeySet.of(spark.range(0, 200, 5))
    df = spark.range(201).selectExpr("nullif(id, 200) as id")
    assert_same_rows(keys.matching(df), [(key,) for key in range(0, 200, 5)])
    assert_same_rows(
        keys.others(df), [(None,), *((key,) for key in range(200) if key % 5)]
    )


def test_drill_through_adds_calendar_labels_after_large_dimension_joins(
    spark, shop, capsys
):
    fields = ["month_name", "product_name", "seller_name", "total_gap"]
    shuffles = get_shuffle_columns(
        "total_gap",
        open_cube(spark, shop).drill_through("fact_price_gap", fields),
        capsys,
    )
    label_cols = {"month_name", "product_name", "seller_name"}
    assert [columns & label_cols for columns in shuffles] == [
        set(),
        {"product_name"},
        {"product_name", "seller_name"},
    ]


def test_hot_product_lines_join_medians_without_shuffle(
    spark, medium, capsys, monkeypatch
):
    monkeypatch.setattr(audits, "BUSY_KEYS", 20)
    outliers_df = audits.unit_price_outliers(spark, medium)
    plan = get_query_plan(outliers_df, capsys)
    assert [
        count_shuffles_after_scan(plan, scan)
        for scan in find_table_scans(plan, "order_line")
    ] == [0, 1]
    assert_matches_reference(outliers_df, medium, "unit_price_outliers")
