"""Builders for the nine dimension tables.

No cleansing happens here: duplicate keys, nulls and over-length strings are preserved for the data quality
checks to report and the refresh to quarantine.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    dayofmonth,
    lit,
    month,
    quarter,
    rtrim,
    weekday,
)

from starmart.functions.dates import date_key, date_to_key, name_at, semester
from starmart.functions.labels import (
    code_label,
    truncate_text,
    default_if_blank,
    flag_label,
    full_name,
    recode_or_default,
    recode_or_keep,
)
from starmart.operators.conform import conform, inline_rows
from starmart.sources.extracts import Extracts
from starmart.sources.spec import TableSpec
from starmart.warehouse import schema
from starmart.warehouse.schema import DEFAULT_KEY
from starmart.warehouse.settings import DisplayLabels, Settings


def _with_default_member(
    df: DataFrame, spec: TableSpec, **attributes: object
) -> DataFrame:
    """Add the default member (key -1), whose foreign keys reference the default members of its parent tables."""
    default_keys = dict.fromkeys([*spec.primary_key, *spec.foreign_keys], DEFAULT_KEY)
    return conform(
        df.unionByName(inline_rows(df.sparkSession, spec, [default_keys | attributes])),
        spec,
    )


def code_list(extracts: Extracts, list_name: str) -> DataFrame:
    """Return the `entry_code` and `entry_text` columns of one lookup list."""
    return (
        extracts.read("code_list")
        .where(col("list_name") == list_name)
        .drop("list_name")
    )


def countries(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build the country dimension: one row per country code."""
    df = code_list(extracts, "country").selectExpr(
        "entry_code as country_id", "entry_text as name"
    )
    return _with_default_member(df, schema.DIM_COUNTRY, name=settings.labels.no_country)


def currencies(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build the currency dimension: one row per currency code, including currencies with no sales."""
    df = code_list(extracts, "currency").selectExpr(
        "entry_code as currency_id", "entry_text as name"
    )
    return conform(df, schema.DIM_CURRENCY)


def states(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build the state dimension: one row per state or province."""
    df = extracts.read("state_province").selectExpr(
        "state_id",
        "rtrim(state_code) as state_code",
        "state_name as name",
        "country_code as country_id",
    )
    return _with_default_member(
        df, schema.DIM_STATE, state_code="XXX", name=settings.labels.no_state
    )


def _get_employee_addresses(extracts: Extracts) -> DataFrame:
    """Return one row per link between an employee and an existing address."""
    employees_df = extracts.read("person").where("is_employee")
    address_links_df = extracts.read("entity_address").join(employees_df, "entity_id")
    return address_links_df.join(extracts.read("address"), "address_id")


def cities(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build the city dimension: one row per employee address.

    The key is the address id, so a shared address produces duplicate keys.
    """
    df = _get_employee_addresses(extracts).selectExpr(
        "address_id as city_id", "city as name", "postal_code", "state_id"
    )
    return _with_default_member(
        df, schema.DIM_CITY, name=settings.labels.no_city, postal_code="00000"
    )


def territories(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build the territory dimension: one row per sales territory. `region` keeps the untranslated country code."""
    labels = settings.labels
    df = extracts.read("territory").select(
        "territory_id",
        recode_or_keep("territory_name", labels.territories).alias("name"),
        recode_or_keep("group_name", labels.territory_groups).alias("group_name"),
        recode_or_keep("country_code", labels.territory_countries).alias("country"),
        truncate_text("country_code", 10).alias("region"),
    )
    default_attributes = dict.fromkeys(
        ["group_name", "country", "region"], labels.undefined
    )
    return _with_default_member(
        df, schema.DIM_TERRITORY, name=labels.no_territory, **default_attributes
    )


def products(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build the product dimension: one row per product, with production type, color and size labels."""
    labels = settings.labels
    df = extracts.read("product").select(
        "product_id",
        col("product_name").alias("name"),
        col("product_number").alias("number"),
        flag_label("make_flag", labels.made, labels.bought).alias("production_type"),
        recode_or_default("color", labels.colors, labels.other_color).alias("color"),
        default_if_blank("product_size", labels.no_size).alias("size"),
    )
    return conform(df, schema.DIM_PRODUCT)


def days(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build the date dimension: one row per day of the configured calendar."""
    calendar = settings.calendar
    labels = settings.labels
    dates_df = extracts.spark.range(calendar.day_count, numPartitions=1).select(
        date_add(lit(calendar.first_day), col("id").cast("int")).alias("full_date")
    )
    return dates_df.select(
        date_key("full_date").alias("date_id"),
        "full_date",
        F.year("full_date").alias("year"),
        name_at(month("full_date"), labels.months).alias("month_name"),
        month("full_date").alias("month_number"),
        quarter("full_date").alias("quarter"),
        name_at(quarter("full_date"), labels.quarters).alias("quarter_name"),
        name_at(semester("full_date"), labels.semesters).alias("semester_name"),
        dayofmonth("full_date").alias("day_number"),
        name_at(weekday("full_date") + 1, labels.weekdays).alias("day_name"),
    )


def sellers(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build the seller dimension: one row per address of each employee flagged as a seller.

    Sellers without an address are omitted, and those with multiple addresses produce duplicate keys.
    """
    labels = settings.labels
    seller_addresses_df = _get_employee_addresses(extracts).where("is_seller")
    df = seller_addresses_df.select(
        col("entity_id").alias("seller_id"),
        full_name("first_name", "last_name").alias("full_name"),
        col("address_id").alias("city_id"),
        coalesce("territory_id", lit(DEFAULT_KEY)).alias("territory_id"),
        recode_or_default("job_title", labels.job_titles, labels.other_job_title).alias(
            "job_title"
        ),
        flag_label("salaried", labels.salaried, labels.not_salaried).alias(
            "contract_type"
        ),
        coalesce("commission", lit(0)).alias("commission"),
        rtrim(truncate_text("person_type", 2)).alias("person_type"),
        recode_or_default("gender", labels.genders, labels.other_gender).alias(
            "gender"
        ),
    )
    return _with_default_member(
        df,
        schema.DIM_SELLER,
        full_name=labels.online_seller,
        job_title=labels.other_job_title,
        contract_type=labels.not_salaried,
        commission=0,
        person_type="IN",
    )


def build_order_label_columns(labels: DisplayLabels) -> dict[str, Column]:
    """Build the `status` and `channel` label columns from a header's `status` code and `is_online` flag."""
    return {
        "status": code_label("status", labels.statuses, labels.other_status),
        "channel": flag_label("is_online", labels.online, labels.in_person),
    }


def to_order_dimension(headers_df: DataFrame, labels: DisplayLabels) -> DataFrame:
    """Conform order headers to the order dimension's schema, preserving any extra columns."""
    columns = {
        "date_id": date_key("order_date"),
        "total_paid": col("total_due"),
        **build_order_label_columns(labels),
    }
    return conform(headers_df.withColumns(columns), schema.DIM_ORDER)


def build_placeholder_orders(settings: Settings) -> list[dict[str, object]]:
    """Build one zero-value order per status, so that every status appears in reports.

    Their ids are the negated status codes, and their dates cycle through the first day of each year in the calendar.
    """
    calendar = settings.calendar
    labels = settings.labels
    year_starts = [max(date(year, 1, 1), calendar.first_day) for year in calendar.years]
    return [
        {
            "order_id": -code,
            "seller_id": DEFAULT_KEY,
            "date_id": date_to_key(year_starts[(code - 1) % len(year_starts)]),
            "status": status,
            "channel": labels.online,
            "total_paid": 0,
        }
        for code, status in enumerate(labels.statuses, start=1)
    ]


def orders(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build the order dimension: one row per order, plus the placeholders. A missing `seller_id` stays null."""
    placeholders_df = inline_rows(
        extracts.spark, schema.DIM_ORDER, build_placeholder_orders(settings)
    )
    placeholders_df = conform(placeholders_df, schema.DIM_ORDER)
    orders_df = to_order_dimension(extracts.read("order_header"), settings.labels)
    return orders_df.select(placeholders_df.columns).unionByName(placeholders_df)
