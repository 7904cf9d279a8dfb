"""Build the warehouse tables from the source, without validating or writing them."""

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.database import Database
from starmart.sources.extracts import Extracts
from starmart.sources.spec import TableSpec
from starmart.sources.store import TableStore
from starmart.warehouse import dimensions, facts, schema
from starmart.warehouse.settings import Settings

_BUILDERS = {
    schema.DIM_COUNTRY: dimensions.countries,
    schema.DIM_STATE: dimensions.states,
    schema.DIM_CITY: dimensions.cities,
    schema.DIM_TERRITORY: dimensions.territories,
    schema.DIM_CURRENCY: dimensions.currencies,
    schema.DIM_PRODUCT: dimensions.products,
    schema.DIM_DATE: dimensions.days,
    schema.DIM_SELLER: dimensions.sellers,
    schema.DIM_ORDER: dimensions.orders,
    schema.FACT_PRICE_GAP: facts.price_gaps,
    schema.FACT_CURRENCY_SALES: facts.currency_sales,
    schema.FACT_ORDERS: facts.order_totals,
}


class WarehouseBuild:
    """Source extracts and the settings used to build the warehouse from them.

    Every job accepts one as its `source`. Passing a folder or database instead uses the default settings.
    """

    def __init__(self, extracts: Extracts, settings: Settings | None = None):
        self.spark = extracts.spark
        self.extracts = extracts
        self.settings = settings or Settings()

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "WarehouseBuild":
        return source if isinstance(source, cls) else cls(Extracts(spark, source))

    def detail(self, spec: TableSpec) -> DataFrame:
        """Build a table, including its overflow flags and any pass-through source columns."""
        return _BUILDERS[spec](self.extracts, self.settings)

    def read(self, spec: TableSpec) -> DataFrame:
        """Build a table and select only its declared columns."""
        return self.detail(spec).select(spec.columns)

    def replacing(self, **tables: DataFrame) -> "WarehouseBuild":
        """Return a copy of this build with the given source tables overridden."""
        return WarehouseBuild(self.extracts.replacing(**tables), self.settings)

    def as_stored_in(self, store: TableStore) -> "WarehouseBuild":
        """Return a build with the settings that `store` was refreshed with, or this build if none are recorded."""
        stored_settings = store.notes.get("settings")
        return (
            WarehouseBuild(self.extracts, Settings.from_json(stored_settings))
            if stored_settings
            else self
        )


Source = str | Database | WarehouseBuild
