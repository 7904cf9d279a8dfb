"""Reports on the gap between list price and selling price."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, when

from starmart.cube.sales import PRICE_GAP, CubeSource, open_cube
from starmart.functions.money import exact_sum, net_price, ratio
from starmart.operators import sliced
from starmart.operators.combine import all_of
from starmart.operators.latest import top_per_key
from starmart.operators.totals import distinct_rollup
from starmart.sources.folders import COMPRESSION, generate_output_path
from starmart.sources.spec import TableSpec
from starmart.sources.store import TableStore
from starmart.warehouse.build import Source, WarehouseBuild
from starmart.warehouse.schema import FACT_PRICE_GAP
from starmart.warehouse.settings import SHIPPED

_GAP_MEASURES = ["gap_lines", "product_units", "total_gap", "average_total_gap"]
_COLUMN_ALIASES = {"gap_lines": "line_count", "product_units": "units"}

PRODUCT_MONTH_GAP = TableSpec.of(
    "product_month_gap",
    "product_id bigint, month_id int, year int, gap_lines bigint, product_units bigint, "
    "total_gap decimal(38,2)",
)


def price_gap_by_product(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Return all price gap measures by product and year. The average is per line, not per order."""
    measures = [
        "gap_lines",
        "list_price_sum",
        "net_price_sum",
        "unit_gap_sum",
        *_GAP_MEASURES[1:],
    ]
    cells = open_cube(spark, source).query(
        measures, by=["product_id", "year", "product_name"]
    )
    return cells.withColumnsRenamed(_COLUMN_ALIASES)


def price_gap_by_product_attributes(
    spark: SparkSession, source: CubeSource
) -> DataFrame:
    """Aggregate the gap by production type, colour, size, type and colour, and overall, labelled by `set_name`."""
    group_by = ["production_type", "color", "size"]
    grouping_sets = {
        "type": ["production_type"],
        "color": ["color"],
        "size": ["size"],
        "type_color": ["production_type", "color"],
        "all": [],
    }
    cells = open_cube(spark, source).query(
        _GAP_MEASURES, group_by, totals=list(grouping_sets.values())
    )
    labels = [
        when(
            all_of(
                col(f"all_{attribute}") != (attribute in grouping)
                for attribute in group_by
            ),
            name,
        )
        for name, grouping in grouping_sets.items()
    ]
    return cells.select(
        coalesce(*labels).alias("set_name"), *group_by, *_GAP_MEASURES
    ).withColumnsRenamed(_COLUMN_ALIASES)


def rollup_time(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Roll up the price gap by year, semester, quarter and month."""
    return (
        open_cube(spark, source)
        .rollup("time", _GAP_MEASURES)
        .withColumnsRenamed(_COLUMN_ALIASES)
    )


def slice_dice(
    spark: SparkSession, source: CubeSource, years: Sequence[int] = (2012, 2013)
) -> DataFrame:
    """The gap on black and red products that European and North American sellers shipped in some years."""
    cube = open_cube(spark, source)
    labels = cube.settings.labels
    filters = {
        "year": years,
        "color": [labels.colors[color] for color in ("Black", "Red")],
        "territory_group": [
            labels.territory_groups.get(name, name)
            for name in ("Europe", "North America")
        ],
        "status": labels.status(SHIPPED),
    }
    cells = cube.query(
        _GAP_MEASURES,
        by=["year", "territory_country", "production_type"],
        where=filters,
    )
    return cells.withColumnsRenamed(_COLUMN_ALIASES)


def price_gap_star(
    spark: SparkSession, source: CubeSource, location: str | None = None
) -> DataFrame:
    """Export the fact as a denormalized table, for tools that cannot join, and read it back.

    Writes plain Parquet files to `location` so that any reader can open them. Fails if the path already exists.
    """
    keys = ["order_id", "product_id", "seller_id"]
    attributes = [
        "product_name",
        "color",
        "seller_name",
        "territory_name",
        "status",
        "channel",
    ]
    columns = [*keys, *attributes, "year", "month_name", "quantity", "total_gap"]
    # The snowflaked seller dimension is planned as a shuffle join, so join it first while the rows are still narrow.
    columns_in_join_order = list(dict.fromkeys(["seller_name", *columns]))
    denormalized_df = (
        open_cube(spark, source)
        .drill_through(PRICE_GAP, columns_in_join_order)
        .select(columns)
    )
    output_path = location or generate_output_path(spark, "export")
    denormalized_df.write.parquet(
        output_path, mode="errorifexists", compression=COMPRESSION
    )
    return spark.read.schema(denormalized_df.schema).parquet(output_path)


def price_gap_decomposition(spark: SparkSession, source: Source) -> DataFrame:
    """Split each seller's yearly gap into a below-list pricing component and a discount component."""
    build = WarehouseBuild.of(spark, source)
    # Carry the discount through the joins at cent precision: it is narrower than the unit price, and 0 if undiscounted.
    discount = F.round("unit_price", 2) - net_price("unit_price", "discount").try_cast(
        "decimal(10,2)"
    )
    order_lines = build.extracts.read("order_line").withColumn(
        "unit_discount", discount.cast("decimal(18,2)")
    )
    gap_lines = (
        build.replacing(order_line=order_lines)
        .detail(FACT_PRICE_GAP)
        .where("total_gap is not null")
    )
    totals = gap_lines.groupBy(
        "seller_id", build.settings.calendar.year_of().alias("year")
    ).agg(
        count("*").alias("line_count"),
        exact_sum(col("unit_discount") * col("quantity")).alias("discount_gap"),
        exact_sum("total_gap").alias("total_gap"),
    )
    pricing_gap = (col("total_gap") - col("discount_gap")).alias("pricing_gap")
    return totals.select(
        "seller_id", "year", "line_count", pricing_gap, "discount_gap", "total_gap"
    )


def aggregate_table_answers(
    spark: SparkSession, source: CubeSource, location: str | None = None
) -> DataFrame:
    """Store the gap by product and month, then roll it up by year and production type without rereading the fact."""
    cube = open_cube(spark, source)
    monthly_totals = cube.query(
        ["gap_lines", "product_units", "total_gap"],
        by=["product_id", "month_id", "year"],
    )
    aggregate_table = TableStore(spark, location).replace(
        PRODUCT_MONTH_GAP, monthly_totals
    )
    products = cube.tables.dimension("product", ["production_type"])
    yearly_totals = (
        aggregate_table.join(products, "product_id", "left")
        .groupBy("year", "production_type")
        .agg(
            count("*").alias("aggregate_rows"),
            F.sum("gap_lines").alias("line_count"),
            F.sum("product_units").alias("units"),
            F.sum("total_gap").alias("total_gap"),
        )
    )
    return yearly_totals.withColumn(
        "average_total_gap", ratio("total_gap", "line_count")
    )


def top_gap_products_by_territory(
    spark: SparkSession, source: CubeSource, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by total price gap in each territory and year."""
    cells = open_cube(spark, source).query(
        ["total_gap"], by=["territory_id", "year", "product_id"]
    )
    order_by = [desc("total_gap"), "product_id"]
    top_products = top_per_key(
        cells.where("total_gap is not null"), ["territory_id", "year"], order_by, top_n
    )
    return top_products.select(
        "territory_id", "year", "place", "product_id", "total_gap"
    )


def gap_pareto_classes(
    spark: SparkSession, source: CubeSource, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products sold below list price as A, B or C by the cumulative gap share of higher-ranked products."""
    cells = open_cube(spark, source).query(["total_gap"], by=["product_id"])
    positive_gaps = cells.where("total_gap > 0").withColumn(
        "highest_first", -col("total_gap")
    )
    ranked = sliced.SlicedRows.cut(
        positive_gaps, [], ["highest_first", "product_id"]
    ).with_columns(
        place=sliced.row_number(),
        so_far=sliced.running_sum("total_gap"),
        whole=sliced.total("total_gap"),
    )
    prior_gap_x100 = (col("so_far") - col("total_gap")) * 100
    total = col("whole")
    gap_class = (
        when(prior_gap_x100 < total * a_percent, "A")
        .when(prior_gap_x100 < total * b_percent, "B")
        .otherwise("C")
    )
    share = ratio("so_far", "whole").alias("cumulative_share")
    return ranked.rows.select(
        "product_id", "total_gap", "place", share, gap_class.alias("gap_class")
    )


def distinct_counts_rollup(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Roll up exact distinct counts of orders, products and sellers with below-list sales by year and quarter."""
    levels = ["year", "quarter"]
    count_columns = {
        "order_count": "order_id",
        "product_count": "product_id",
        "seller_count": "seller_id",
    }
    gap_lines = open_cube(spark, source).drill_through(
        PRICE_GAP, [*levels, *count_columns.values(), "unit_gap"]
    )
    return distinct_rollup(gap_lines.where("unit_gap > 0"), levels, count_columns)


def empty_product_cells(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Return the calendar years in which a product has no price gap rows, with the date of its latest prior row."""
    cube = open_cube(spark, source)
    years = cube.settings.calendar.years
    last_sale_by_year_end = [
        F.max(when(col("date_id") < (year + 1) * 10000, col("date_id"))).alias(
            str(year)
        )
        for year in years
    ]
    last_sales = (
        cube.tables.fact(PRICE_GAP).groupBy("product_id").agg(*last_sale_by_year_end)
    )
    products = cube.tables.dimension("product", ["production_type"]).join(
        last_sales, "product_id", "left"
    )
    cells = products.unpivot(
        ["product_id", "production_type"], list(map(str, years)), "year", "last_date_id"
    )
    cells = cells.select(
        "product_id", col("year").cast("int"), "production_type", "last_date_id"
    )
    return cells.where("last_date_id is null or last_date_id < year * 10000")
