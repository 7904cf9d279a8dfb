"""The sales cube: seven dimension roles, three hierarchies, sixteen base and eight calculated measures."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from starmart.cube.cube import Cube
from starmart.cube.model import Dimension, Model, OnMember, OverAll, Ratio, Role, Sum
from starmart.cube.tables import (
    CUBE_DIMENSIONS,
    CUBE_FACTS,
    DerivedTables,
    ProcessedTables,
)
from starmart.errors import InvalidRequest
from starmart.functions.formats import as_currency, as_percent, as_rate
from starmart.sources.store import TableStore
from starmart.warehouse import schema
from starmart.warehouse.build import Source, WarehouseBuild
from starmart.warehouse.settings import Settings

PRICE_GAP = schema.FACT_PRICE_GAP.name
CURRENCY_SALES = schema.FACT_CURRENCY_SALES.name
ORDERS = schema.FACT_ORDERS.name


def _year_key_range(year: int | str) -> tuple[int, int]:
    if not str(year).isdigit():
        raise InvalidRequest(f"{year!r} is not a year")
    return int(f"{year}0101"), int(f"{year}1231")


def _month_key_range(month: int | str) -> tuple[int, int]:
    if not str(month).isdigit():
        raise InvalidRequest(f"{month!r} is not a month like 201307")
    return int(f"{month}01"), int(f"{month}31")


_SELLER = Dimension(
    "seller",
    CUBE_DIMENSIONS["seller"].columns,
    hierarchies={
        "territory": ("territory_group", "territory_country", "territory_name"),
        "seller_home": ("home_country", "home_state", "home_city"),
    },
    captions={"home_state": "state_caption", "home_country": "country_caption"},
)
_PRODUCT = Dimension(
    "product",
    CUBE_DIMENSIONS["product"].columns,
    captions={"product_number": "product_caption"},
)
_DATE = Dimension(
    "date",
    CUBE_DIMENSIONS["date"].columns,
    hierarchies={"time": ("year", "semester_name", "quarter_name", "month_name")},
    sort_by={
        "semester_name": "quarter",
        "quarter_name": "quarter",
        "month_name": "month_number",
        "day_name": "weekday_number",
    },
    key_ranges={"year": _year_key_range, "month_id": _month_key_range},
    grows=False,
    lists_unknown=True,
)
# An order's date and seller are queried through separate roles.
_ORDER = Dimension(
    "order", ("order_id", "status", "channel", "placeholder_id"), lists_unknown=True
)
_CURRENCY = Dimension(
    "currency",
    CUBE_DIMENSIONS["currency"].columns,
    captions={"currency_name": "currency_caption"},
    grows=False,
    lists_unknown=True,
)

_ROLES = (
    Role("order", _ORDER),
    Role("product", _PRODUCT),
    Role("seller", _SELLER),
    Role("date", _DATE),
    Role("currency", _CURRENCY),
    Role("order_seller", _SELLER, prefix="order_"),
    Role("order_date", _DATE, prefix="order_"),
)
_SHARED_ROLES = {"order", "seller", "date", "order_seller", "order_date"}
_FACT_ROLES = {
    PRICE_GAP: _SHARED_ROLES | {"product"},
    CURRENCY_SALES: _SHARED_ROLES | {"currency"},
    ORDERS: _SHARED_ROLES,
}

# Prices and rates are plain sums, meant to be divided by a line count. Amounts are in each order's own
# currency, so `currency_sales` and `foreign_sales` mix currencies unless they are grouped by currency.
BASE_MEASURES = (
    Sum("gap_lines", PRICE_GAP, "1", "bigint", if_empty=0),
    Sum("list_price_sum", PRICE_GAP, "list_price", "decimal(38,2)"),
    Sum("net_price_sum", PRICE_GAP, "net_price", "decimal(38,2)"),
    Sum("product_units", PRICE_GAP, "quantity", "bigint"),
    Sum("unit_gap_sum", PRICE_GAP, "unit_gap", "decimal(38,2)"),
    Sum("total_gap", PRICE_GAP, "total_gap", "decimal(38,2)"),
    Sum("currency_lines", CURRENCY_SALES, "1", "bigint", if_empty=0),
    Sum("units_sold", CURRENCY_SALES, "quantity", "bigint"),
    Sum("currency_net_price_sum", CURRENCY_SALES, "net_price", "decimal(38,2)"),
    Sum("rate_sum", CURRENCY_SALES, "rate", "decimal(38,4)"),
    Sum("currency_sales", CURRENCY_SALES, "amount", "decimal(38,6)"),
    Sum("local_sales", CURRENCY_SALES, "local_amount", "decimal(38,6)"),
    Sum("foreign_sales", CURRENCY_SALES, "foreign_amount", "decimal(38,6)"),
    Sum("order_rows", ORDERS, "1", "bigint", if_empty=0),
    Sum("real_orders", ORDERS, "real_order", "bigint", if_empty=0),
    Sum("order_value", ORDERS, "order_total", "decimal(38,2)"),
)


def sales_model(base_currency: str) -> Model:
    """Build the sales cube model for a warehouse whose prices are in `base_currency`."""
    calculated_measures = (
        OverAll("orders_all_statuses", "real_orders", "status"),
        OverAll("value_all_statuses", "order_value", "status"),
        Ratio("order_share", "real_orders", "orders_all_statuses", as_percent),
        Ratio("value_share", "order_value", "value_all_statuses", as_percent),
        Ratio("average_rate", "rate_sum", "currency_lines", as_rate),
        Ratio("average_total_gap", "total_gap", "gap_lines", as_currency),
        OnMember("local_member_sales", "currency_sales", "currency_id", base_currency),
        OnMember(
            "foreign_member_sales",
            "currency_sales",
            "currency_id",
            base_currency,
            inverted=True,
        ),
    )
    return Model(_ROLES, _FACT_ROLES, BASE_MEASURES + calculated_measures)


@dataclass(frozen=True)
class SalesCube(Cube):
    """The sales cube and the settings used to build its tables."""

    settings: Settings


CubeSource = Source | SalesCube


def open_cube(spark: SparkSession, source: CubeSource) -> SalesCube:
    """Open the processed cube at `source` if there is one, otherwise derive a cube from unvalidated source data."""
    if isinstance(source, SalesCube):
        return source
    if isinstance(source, str) and (store := TableStore(spark, source)).has(
        CUBE_FACTS[ORDERS]
    ):
        settings = Settings.from_json(store.notes["settings"])
        tables = ProcessedTables(store)
    else:
        build = WarehouseBuild.of(spark, source)
        settings = build.settings
        tables = DerivedTables(build)
    return SalesCube(sales_model(settings.base_currency), tables, settings)
