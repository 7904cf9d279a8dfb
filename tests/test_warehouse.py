"""Test warehouse table builds against manually calculated values."""

import json
from datetime import date
from decimal import Decimal

from starmart.sources.extracts import Extracts
from starmart.warehouse import schema
from starmart.warehouse.build import WarehouseBuild
from starmart.warehouse.settings import Settings
from tests import made_up
from tests.comparing import assert_matches_reference, assert_same_rows


def build_table(spark, source, spec):
    return WarehouseBuild.of(spark, source).read(spec)


def parse_decimals(*row):
    return tuple(
        Decimal(value) if isinstance(value, str) and value[-1].isdigit() else value
        for value in row
    )


def test_price_gap_uses_effective_price_and_rounds_before_multiplying(spark, shop):
    assert_same_rows(
        build_table(spark, shop, schema.FACT_PRICE_GAP),
        [
            parse_decimals(1, 1, 10, 20110601, "80", "67.50", 2, "12.50", "25"),
            parse_decimals(1, 1, 11, 20120101, "90", "95", 3, "-5", "-15"),
            parse_decimals(2, 2, 12, 20120715, "50", "40.01", 4, "9.99", "39.96"),
        ],
    )


def test_currency_sales_default_to_base_currency(spark, shop):
    assert_same_rows(
        build_table(spark, shop, schema.FACT_CURRENCY_SALES),
        [
            parse_decimals(10, "USD", 1, 20110601, 2, "67.50", "1", "135"),
            parse_decimals(10, "USD", 1, 20110601, 1, "5", "1", "5"),
            parse_decimals(11, "CAD", 1, 20120101, 3, "95", "1.5", "427.5"),
            parse_decimals(12, "EUR", 2, 20120715, 4, "40.01", "0.9", "144.036"),
        ],
    )


def test_null_latest_price_falls_back_to_current_price_and_ties_use_highest(
    spark, tmp_path
):
    price_history = [
        (1, "2011-01-01", "80"),
        (1, "2011-01-01", "81"),
        (1, "2012-01-01", None),
        (2, "2012-07-15", "0.004"),
    ]
    source = made_up.write_tables(
        tmp_path, **made_up.SAMPLE_TABLES | {"price_history": price_history}
    )
    prices_df = build_table(spark, source, schema.FACT_PRICE_GAP).select(
        "order_id", "list_price"
    )
    assert_same_rows(prices_df, [(10, 81), (11, 100), (12, 0)])


def test_net_price_is_rounded_to_four_decimals_and_then_to_two(spark, tmp_path):
    source = made_up.write_tables(
        tmp_path,
        **made_up.SAMPLE_TABLES | {"order_line": [(1, 10, 1, 1, "2.0099", "0.5")]}
    )
    assert_same_rows(
        build_table(spark, source, schema.FACT_CURRENCY_SALES).select("net_price"),
        [parse_decimals("1.01")],
    )


def test_dim_seller_applies_labels_and_includes_online_seller(spark, shop):
    assert_same_rows(
        build_table(spark, shop, schema.DIM_SELLER),
        [
            parse_decimals(
                1,
                "Ada Pine",
                1,
                1,
                "Representante de Ventas",
                "Asalariado",
                "0.02",
                "SP",
                "Femenino",
            ),
            parse_decimals(
                2,
                "Bo Oak",
                2,
                2,
                "No aplica",
                "No Asalariado",
                "0",
                "SP",
                "No especificado",
            ),
            parse_decimals(
                -1,
                "Venta en línea",
                -1,
                -1,
                "No aplica",
                "No Asalariado",
                "0",
                "IN",
                None,
            ),
        ],
    )


def test_dim_date_contains_every_day_with_labels(spark, empty):
    dates_df = build_table(spark, empty, schema.DIM_DATE)
    assert_matches_reference(dates_df, empty, "dim_date")
    leap_day = (
        20120229,
        date(2012, 2, 29),
        2012,
        "Febrero",
        2,
        1,
        "1er Trimestre",
        "1er Semestre",
        29,
        "Miércoles",
    )
    assert_same_rows(dates_df.where("date_id = 20120229"), [leap_day])
    assert dates_df.count() == 1461


def test_tables_match_declared_schemas_and_constraint_counts(spark, empty):
    specs = schema.TABLES.values()
    for spec in specs:
        assert build_table(spark, empty, spec).dtypes == [
            (field.name, field.type) for field in spec.fields
        ]
    assert sum(bool(spec.primary_key) for spec in specs) == 11
    assert sum(len(spec.foreign_keys) for spec in specs) == 17
    assert sum(len(spec.required) for spec in specs) == 12


def test_settings_override_calendar_base_currency_and_labels(spark, shop):
    overrides = {
        "calendar": ["2011-06-01", "2012-12-31"],
        "base_currency": "CAD",
        "labels": {"online": "Web"},
    }
    build = WarehouseBuild(Extracts(spark, shop), Settings.from_json(overrides))
    placeholder_orders_df = (
        build.read(schema.DIM_ORDER)
        .where("order_id between -3 and -1")
        .select("date_id", "channel")
    )
    assert_same_rows(
        placeholder_orders_df, [(20110601, "Web"), (20120101, "Web"), (20110601, "Web")]
    )
    sales_without_rate_df = (
        build.read(schema.FACT_CURRENCY_SALES)
        .where("order_id = 10")
        .select("currency_id")
    )
    assert_same_rows(sales_without_rate_df, [("CAD",), ("CAD",)])


def test_settings_round_trip_through_json():
    assert (
        Settings.from_json(json.loads(json.dumps(Settings().to_json()))) == Settings()
    )
