"""Reports that list the cube's dimension members."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from starmart.cube.sales import CubeSource, open_cube
from starmart.cube.tables import CUBE_DIMENSIONS, DerivedTables
from starmart.operators import sliced
from starmart.operators.combine import union_all
from starmart.session import run_concurrently
from starmart.warehouse import schema
from starmart.warehouse.build import Source, WarehouseBuild
from starmart.warehouse.dimensions import code_list

# Maps each translated attribute to its member key column. Translations are always looked up by name.
_TRANSLATED_ATTRIBUTES = {
    "state": "name",
    "country": "name",
    "currency": "name",
    "product": "number",
}


def seller_snowflake(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Return one row per seller, with their territory and their home city, state and country."""
    attributes = [
        name
        for name in CUBE_DIMENSIONS["seller"].columns
        if not name.endswith("_caption")
    ]
    sellers = (
        open_cube(spark, source)
        .tables.dimension("seller", attributes)
        .select(attributes)
    )
    return sellers.withColumnRenamed("seller_name", "full_name")


def member_captions(spark: SparkSession, source: Source) -> DataFrame:
    """List every state, country, currency and product number with its caption, for reviewing translations."""
    build = WarehouseBuild.of(spark, source)

    def get_captions(attribute: str, key_column: str) -> DataFrame:
        lookup = DerivedTables(build).lookup(f"{attribute}_caption")
        dimension_df = build.read(schema.TABLES[f"dim_{attribute}"]).where(
            isnotnull(key_column)
        )
        members = dimension_df.selectExpr(
            f"{key_column} as member_key", f"name as {lookup.on}"
        )
        return lookup.apply(members, code_list(build.extracts, lookup.table)).select(
            lit(attribute).alias("attribute_name"),
            "member_key",
            col(lookup.table).alias("caption"),
        )

    members = union_all(
        get_captions(attribute, key_column)
        for attribute, key_column in _TRANSLATED_ATTRIBUTES.items()
    )
    return members.groupBy(members.columns).agg(count("*").alias("row_count"))


def ordered_members(
    spark: SparkSession,
    source: CubeSource,
    attributes: Sequence[str] = ("order_id", "month_name", "product_name"),
) -> DataFrame:
    """Assign 1-based ordinals to each attribute's members in display order, regardless of cardinality."""
    cube = open_cube(spark, source)

    def assign_ordinals(attribute: str) -> DataFrame:
        members = cube.members(attribute).where("member is not null").drop("caption")
        sliced_members = sliced.SlicedRows.cut(members, [], ["sort_key", "member"])
        return sliced_members.with_columns(ordinal=sliced.row_number()).rows.select(
            lit(attribute).alias("attribute_name"),
            col("member").cast("string").alias("member_text"),
            "ordinal",
        )

    return union_all(
        run_concurrently(
            spark, {name: partial(assign_ordinals, name) for name in attributes}
        ).values()
    )
