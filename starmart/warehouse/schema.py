"""Specs for the twelve warehouse tables, in foreign key dependency order."""

from starmart.errors import InvalidRequest
from starmart.sources.spec import BY_MONTH, Field, TableSpec

# Key of a dimension's default member, used when no value applies, such as for the seller of an online order.
DEFAULT_KEY = -1

DIM_COUNTRY = TableSpec(
    "dim_country",
    (
        Field("country_id", "string", max_length=3),
        Field("name", "string", max_length=50, required=True),
    ),
    primary_key=("country_id",),
)

DIM_STATE = TableSpec(
    "dim_state",
    (
        Field("state_id", "bigint"),
        Field("state_code", "string", max_length=3, required=True),
        Field("name", "string", max_length=50, required=True),
        Field("country_id", "string", max_length=3, parent="dim_country"),
    ),
    primary_key=("state_id",),
)

DIM_CITY = TableSpec(
    "dim_city",
    (
        Field("city_id", "bigint"),
        Field("name", "string", max_length=30, required=True),
        Field("postal_code", "string", max_length=15, required=True),
        Field("state_id", "bigint", parent="dim_state"),
    ),
    primary_key=("city_id",),
)

DIM_TERRITORY = TableSpec(
    "dim_territory",
    (
        Field("territory_id", "bigint"),
        Field("name", "string", max_length=100, required=True),
        Field("group_name", "string", max_length=50),
        Field("country", "string", max_length=50),
        Field("region", "string", max_length=50),
    ),
    primary_key=("territory_id",),
)

DIM_CURRENCY = TableSpec(
    "dim_currency",
    (
        Field("currency_id", "string", max_length=3),
        Field("name", "string", max_length=50),
    ),
    primary_key=("currency_id",),
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    (
        Field("product_id", "bigint"),
        Field("name", "string", max_length=100),
        Field("number", "string", max_length=50),
        Field("production_type", "string", max_length=20),
        Field("color", "string", max_length=50),
        Field("size", "string", max_length=50),
    ),
    primary_key=("product_id",),
)

DIM_DATE = TableSpec(
    "dim_date",
    (
        Field("date_id", "int"),
        Field("full_date", "date", required=True),
        Field("year", "int", required=True),
        Field("month_name", "string", max_length=20, required=True),
        Field("month_number", "int", required=True),
        Field("quarter", "int", required=True),
        Field("quarter_name", "string", max_length=20),
        Field("semester_name", "string", max_length=20),
        Field("day_number", "int", required=True),
        Field("day_name", "string", max_length=20),
    ),
    primary_key=("date_id",),
)

DIM_SELLER = TableSpec(
    "dim_seller",
    (
        Field("seller_id", "bigint"),
        Field("full_name", "string", max_length=101),
        Field("city_id", "bigint", parent="dim_city"),
        Field("territory_id", "bigint", parent="dim_territory"),
        Field("job_title", "string", max_length=101),
        Field("contract_type", "string", max_length=20),
        Field("commission", "decimal(5,2)"),
        Field("person_type", "string", max_length=2),
        Field("gender", "string", max_length=20),
    ),
    primary_key=("seller_id",),
)

DIM_ORDER = TableSpec(
    "dim_order",
    (
        Field("order_id", "bigint"),
        Field("seller_id", "bigint", parent="dim_seller"),
        Field("date_id", "int", parent="dim_date"),
        Field("status", "string", max_length=15),
        Field("channel", "string", max_length=20),
        Field("total_paid", "decimal(10,2)"),
    ),
    primary_key=("order_id",),
    partitioning=BY_MONTH,
)

FACT_PRICE_GAP = TableSpec(
    "fact_price_gap",
    (
        Field("product_id", "bigint", parent="dim_product"),
        Field("seller_id", "bigint", parent="dim_seller"),
        Field("order_id", "bigint", parent="dim_order"),
        Field("date_id", "int", parent="dim_date"),
        Field("list_price", "decimal(10,2)"),
        Field("net_price", "decimal(10,2)"),
        Field("quantity", "int"),
        Field("unit_gap", "decimal(11,2)", formula="list_price - net_price"),
        Field(
            "total_gap", "decimal(22,2)", formula="(list_price - net_price) * quantity"
        ),
    ),
    primary_key=("product_id", "seller_id", "order_id"),
    partitioning=BY_MONTH,
)

FACT_CURRENCY_SALES = TableSpec(
    "fact_currency_sales",
    (
        Field("order_id", "bigint", parent="dim_order"),
        Field("currency_id", "string", max_length=3, parent="dim_currency"),
        Field("seller_id", "bigint", parent="dim_seller"),
        Field("date_id", "int", parent="dim_date"),
        Field("quantity", "int"),
        Field("net_price", "decimal(10,2)"),
        Field("rate", "decimal(10,4)"),
        Field("amount", "decimal(32,6)", formula="quantity * net_price * rate"),
    ),
    partitioning=BY_MONTH,
)

FACT_ORDERS = TableSpec(
    "fact_orders",
    (
        Field("order_id", "bigint", parent="dim_order"),
        Field("seller_id", "bigint", parent="dim_seller"),
        Field("date_id", "int", parent="dim_date"),
        Field("order_total", "decimal(10,2)"),
    ),
    primary_key=("order_id",),
    partitioning=BY_MONTH,
)

DIMENSIONS = (
    DIM_COUNTRY,
    DIM_STATE,
    DIM_CITY,
    DIM_TERRITORY,
    DIM_CURRENCY,
    DIM_PRODUCT,
    DIM_DATE,
    DIM_SELLER,
    DIM_ORDER,
)
LINE_FACTS = (FACT_PRICE_GAP, FACT_CURRENCY_SALES)
FACTS = (*LINE_FACTS, FACT_ORDERS)
# The large tables, at order or order line grain.
ORDER_TABLES = (DIM_ORDER, *FACTS)
TABLES = {spec.name: spec for spec in DIMENSIONS + FACTS}


def table(name: str) -> TableSpec:
    """Look up a table spec by a user-supplied name."""
    if name not in TABLES:
        raise InvalidRequest(f"unknown table {name!r}; choose from {', '.join(TABLES)}")
    return TABLES[name]
