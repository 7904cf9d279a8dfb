"""Test the load plans' guarantees for the stored warehouse, especially on failure."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from starmart.plans.append import AppendOutcome, append_checked
from starmart.plans.table_loads import dim_city, dim_state, fact_orders
from starmart.quality.faults import source_fault_impact
from starmart.reports.price_gap import price_gap_star
from starmart.sources.store import TableStore
from starmart.warehouse import schema
from tests import made_up
from tests.comparing import assert_same_rows, sort_rows, collect_rows
from tests.made_up import create_df


def content(store):
    return {
        name: sort_rows(collect_rows(store.read(spec)))
        for name, spec in schema.TABLES.items()
    }


@pytest.fixture
def long_city(tmp_path):
    """Write the sample shop dataset with the second seller's city name exceeding the length limit."""
    addresses = [(1, "Pinefield", "A1", 1), (2, "O" * 31, "B2", 2)]
    return made_up.write_tables(
        tmp_path / "long_city", **made_up.SAMPLE_TABLES | {"address": addresses}
    )


def test_fault_impact_attributes_seller_orders_solely_to_invalid_city(spark, long_city):
    impact_df = source_fault_impact(spark, long_city)
    assert_same_rows(
        impact_df, [("dim_city", "2", 1, Decimal("39.96"), 1, 1, 100, 1, 100)]
    )


def test_batch_append_is_atomic(spark, shop, location):
    dim_state(spark, shop, location)
    dim_city(spark, shop, location)
    store = TableStore(spark, location)
    initial_folders = store.folders(schema.DIM_CITY)
    valid = [(3, "Elm", "C3", 1), (4, "Ash", "D4", None)]
    invalid = [
        (1, "Taken", "A", 1),
        (5, "Twice", "A", 1),
        (5, "Twice", "A", 9),
        (6, None, "A", 1),
        (7, "Lost", "A", 9),
    ]

    def append_batch(rows):
        return append_checked(
            store, schema.DIM_CITY, create_df(spark, schema.DIM_CITY.ddl, rows)
        )

    assert append_batch(valid + invalid) == AppendOutcome(
        rows_offered=7, rows_violating=5
    )
    assert TableStore(spark, location).folders(schema.DIM_CITY) == initial_folders
    assert append_batch([]).accepted and append_batch(valid).accepted
    assert append_batch(valid) == AppendOutcome(rows_offered=2, rows_violating=2)
    assert store.folders(schema.DIM_CITY)[:1] == initial_folders
    assert_same_rows(
        TableStore(spark, location).read(schema.DIM_CITY).where("city_id > 2"), valid
    )
