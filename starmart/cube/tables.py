"""Query-ready tables for the sales cube: five flattened dimensions and three denormalized facts.

The order dimension is as large as the order fact, so joining it at query time would shuffle an entire fact
table. Each fact therefore includes its order's status, channel, date key and seller key.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starmart.cube.model import KeyRanges
from starmart.functions.dates import month_of_key
from starmart.functions.money import foreign_amount, local_amount
from starmart.operators.conform import with_computed_columns
from starmart.operators.latest import top_per_key
from starmart.operators.lookups import Lookup, flatten_snowflake
from starmart.operators.spread import join_clustered
from starmart.sources.spec import BY_MONTH, TableSpec
from starmart.sources.store import TableStore
from starmart.warehouse import schema
from starmart.warehouse.build import WarehouseBuild
from starmart.warehouse.dimensions import code_list, build_order_label_columns
from starmart.warehouse.facts import build_sales_with_gaps
from starmart.warehouse.settings import Settings

_DIMENSION_COLUMNS = {
    "seller": (
        "seller_id bigint, seller_name string, job_title string, contract_type string, "
        "commission decimal(5,2), gender string, territory_id bigint, territory_name string, "
        "territory_group string, territory_country string, city_id bigint, home_city string, "
        "state_id bigint, home_state string, country_id string, home_country string, "
        "state_caption string, country_caption string"
    ),
    "product": (
        "product_id bigint, product_name string, product_number string, production_type string, "
        "color string, size string, product_caption string"
    ),
    "date": f"{schema.DIM_DATE.ddl}, month_id int, weekday_number int",
    "order": "order_id bigint, date_id int, seller_id bigint, status string, channel string, placeholder_id bigint",
    "currency": "currency_id string, currency_name string, currency_caption string",
}
_COMMON_FACT_DDL = "order_date_id int, order_seller_id bigint, status string, channel string, month_id int"
_ORDER_COLUMN_EXPRS = (
    "order_id",
    "date_id as order_date_id",
    "seller_id as order_seller_id",
    "status",
    "channel",
)
_EXTRA_FACT_DDL = {
    schema.FACT_PRICE_GAP: _COMMON_FACT_DDL,
    schema.FACT_CURRENCY_SALES: f"{_COMMON_FACT_DDL}, local_amount decimal(32,6), foreign_amount decimal(32,6)",
    schema.FACT_ORDERS: f"{_COMMON_FACT_DDL}, real_order int",
}

CUBE_DIMENSIONS = {
    name: TableSpec.of(f"cube_{name}", ddl, BY_MONTH if name == "order" else None)
    for name, ddl in _DIMENSION_COLUMNS.items()
}
CUBE_FACTS = {
    fact.name: TableSpec.of(f"cube_{fact.name}", f"{fact.ddl}, {extra_ddl}", BY_MONTH)
    for fact, extra_ddl in _EXTRA_FACT_DDL.items()
}


def _build_dimension_lookups(settings: Settings) -> dict[str, list[Lookup]]:
    """Build each dimension's lookups against its parent dimensions and the caption tables.

    A missing caption falls back to null for states, the name for countries and currencies, and a default
    label for products.
    """

    def caption_lookup(name: str, join_key: str, **kwargs: object) -> Lookup:
        return Lookup(name, join_key, "entry_code", {name: "entry_text"}, **kwargs)

    territory_columns = {
        "territory_name": "name",
        "territory_group": "group_name",
        "territory_country": "country",
    }
    return {
        "seller": [
            Lookup("dim_territory", "territory_id", "territory_id", territory_columns),
            Lookup(
                "dim_city",
                "city_id",
                "city_id",
                {"home_city": "name", "state_id": "state_id"},
            ),
            Lookup(
                "dim_state",
                "state_id",
                "state_id",
                {"home_state": "name", "country_id": "country_id"},
            ),
            Lookup("dim_country", "country_id", "country_id", {"home_country": "name"}),
            caption_lookup("state_caption", "home_state"),
            caption_lookup(
                "country_caption", "home_country", on_miss=lambda: col("home_country")
            ),
        ],
        "currency": [
            caption_lookup(
                "currency_caption",
                "currency_name",
                on_miss=lambda: col("currency_name"),
            )
        ],
        "product": [
            caption_lookup(
                "product_caption",
                "product_name",
                on_miss=lambda: lit(settings.labels.unknown_product),
            )
        ],
    }


@dataclass(frozen=True)
class DerivedTables:
    """Cube tables computed on demand from a stored `warehouse` or, if none is given, directly from the source.

    Captions always come from the source's lookup tables. `months` restricts which partitions of a stored
    warehouse's order tables are read.
    """

    build: WarehouseBuild
    warehouse: TableStore | None = None
    months: Collection[int] | None = None

    @property
    def settings(self) -> Settings:
        return self.build.settings

    def _read(self, spec: TableSpec) -> DataFrame:
        if self.warehouse:
            return self.warehouse.read(spec, self.months if spec.partitioning else None)
        return self.build.read(spec)

    def _lookup_table(self, name: str) -> DataFrame:
        if name not in schema.TABLES:
            return code_list(self.build.extracts, name)
        lookup_df = self._read(schema.TABLES[name])
        # Deduplicate cities: an unvalidated build has one row per employee living in the city.
        return lookup_df.distinct() if name == schema.DIM_CITY.name else lookup_df

    def lookup(self, table: str) -> Lookup:
        """Return the lookup for a parent dimension or caption table."""
        chains = _build_dimension_lookups(self.settings).values()
        return next(
            lookup for chain in chains for lookup in chain if lookup.table == table
        )

    def _own_attributes(self, name: str) -> DataFrame:
        dim_df = self._read(schema.TABLES[f"dim_{name}"])
        match name:
            case "seller":
                # An unvalidated build has one row per seller address; keep the one with the lowest city_id.
                deduplicated_df = top_per_key(dim_df, ["seller_id"], ["city_id"], 1)
                return deduplicated_df.withColumnRenamed("full_name", "seller_name")
            case "date":
                weekday = F.weekday("full_date") + 1
                return dim_df.withColumns(
                    {"month_id": month_of_key(), "weekday_number": weekday}
                )
            case "order":
                return dim_df.withColumn(
                    "placeholder_id", when(col("order_id") < 0, col("order_id"))
                )
            case _:
                return dim_df.withColumnsRenamed(
                    {"name": f"{name}_name", "number": f"{name}_number"}
                )

    def dimension(self, name: str, attributes: Collection[str]) -> DataFrame:
        lookups = _build_dimension_lookups(self.settings).get(name, [])
        return flatten_snowflake(
            self._own_attributes(name), lookups, self._lookup_table, attributes
        )

    def _with_order(self, spec: TableSpec) -> DataFrame:
        """Return a fact with its order columns. Facts built from the source are already joined to order headers."""
        if self.warehouse:
            return self._read(spec).join(
                self._read(schema.DIM_ORDER).selectExpr(*_ORDER_COLUMN_EXPRS),
                "order_id",
                "left",
            )
        if spec is schema.FACT_ORDERS:
            return self.build.detail(spec).withColumn("order_date_id", col("date_id"))
        return self._with_own_order(self.build.detail(spec))

    def _with_own_order(self, lines_df: DataFrame) -> DataFrame:
        order_keys = {
            "order_date_id": col("date_id"),
            "order_seller_id": col("seller_id"),
        }
        return lines_df.withColumns(
            order_keys | build_order_label_columns(self.settings.labels)
        )

    def _calculated(self, spec: TableSpec) -> dict[str, Column]:
        derived_columns = {"month_id": month_of_key()}
        if spec is schema.FACT_ORDERS:
            derived_columns["real_order"] = (col("order_id") >= 0).cast("int")
        if spec is schema.FACT_CURRENCY_SALES:
            base_currency = self.settings.base_currency
            derived_columns["local_amount"] = local_amount(
                "amount", "currency_id", base_currency
            )
            derived_columns["foreign_amount"] = foreign_amount(
                "amount", "currency_id", base_currency
            )
        return derived_columns

    def host_of(self, name: str) -> str | None:
        """Return the fact whose scan this fact can share, or None.

        When built from the source, both line-level facts share one scan of the order lines and one header join.
        """
        return (
            schema.FACT_CURRENCY_SALES.name
            if name == schema.FACT_PRICE_GAP.name and not self.warehouse
            else None
        )

    def fact(
        self,
        name: str,
        key_ranges: KeyRanges | None = None,
        shared_facts: Collection[str] = (),
    ) -> DataFrame:
        spec = schema.TABLES[name]
        if not shared_facts:
            return (
                self._with_order(spec)
                .withColumns(self._calculated(spec))
                .select(CUBE_FACTS[name].columns)
            )
        (gap_fact,), lines_df = shared_facts, self._with_own_order(
            build_sales_with_gaps(self.build.extracts, self.settings)
        )
        columns = dict.fromkeys(
            [*CUBE_FACTS[name].columns, *CUBE_FACTS[gap_fact].columns]
        )
        return lines_df.withColumns(self._calculated(spec)).selectExpr(
            *columns, f"is_listed as in_{gap_fact}"
        )

    def fact_by_month(self, name: str) -> DataFrame:
        """Join a stored fact to its orders and cluster it by month in a single shuffle.

        A row whose order is in a different month may get null order columns, but refreshes never leave such rows.
        """
        spec = schema.TABLES[name]
        orders_df = self._read(schema.DIM_ORDER).selectExpr(
            "date_id", *_ORDER_COLUMN_EXPRS
        )
        df = join_clustered(
            self._read(spec).drop(*spec.computed),
            orders_df,
            "order_id",
            BY_MONTH.expression,
        )
        return (
            with_computed_columns(df, spec)
            .withColumns(self._calculated(spec))
            .select(CUBE_FACTS[name].columns)
        )


@dataclass(frozen=True)
class ProcessedTables:
    """Cube tables materialized by cube processing."""

    store: TableStore

    def dimension(self, name: str, attributes: Collection[str]) -> DataFrame:
        return self.store.read(CUBE_DIMENSIONS[name])

    def host_of(self, name: str) -> None:
        """Return None, since materialized facts are cheapest to scan separately."""

    def fact(
        self,
        name: str,
        key_ranges: KeyRanges | None = None,
        shared_facts: Collection[str] = (),
    ) -> DataFrame:
        spec = CUBE_FACTS[name]
        if (date_ranges := (key_ranges or {}).get("date_id")) is None:
            return self.store.read(spec)
        return self.store.read(
            spec,
            {
                month
                for start, end in date_ranges
                for month in range(start // 100, end // 100 + 1)
            },
        )
