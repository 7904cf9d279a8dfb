"""Test cube queries against hand-calculated totals for the four orders in the sample shop dataset."""

import pytest
from starmart.cube.sales import open_cube
from starmart.errors import InvalidRequest
from starmart.reports.members import ordered_members
from tests import made_up
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module", params=["shop", "shop_cube"])
def cube(request, spark):
    """Open the same cube from either the source tables or the processed output."""
    return open_cube(spark, request.getfixturevalue(request.param))


@pytest.mark.parametrize(
    "request_",
    [
        {"measures": []},
        {"measures": ["profit"]},
        {"measures": ["total_gap"], "by": ["shoe_size"]},
        {"measures": ["total_gap"], "by": ["year", "year"]},
        {"measures": ["total_gap"], "where": {"shoe_size": 9}},
        {"measures": ["total_gap"], "by": ["year"], "totals": [["status"]]},
    ],
)
def test_rejects_invalid_query(spark, shop, request_):
    with pytest.raises(InvalidRequest):
        open_cube(spark, shop).query(**request_)


def test_member_sort_is_case_insensitive_and_accent_sensitive(spark, tmp_path):
    names = ["Aba", "aba", "Ába", "bo", "c a", "Ca", "Ñu", "nz"]
    source = made_up.write_tables(
        tmp_path, product=list(enumerate([*reversed(names), None, "bo"]))
    )
    members_df = ordered_members(spark, source, ["product_name"]).select(
        "ordinal", "member_text"
    )
    assert_same_rows(members_df, enumerate(names, start=1))
