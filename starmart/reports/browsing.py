"""Cube navigation: drill down into hierarchy members and drill through to the fact rows of a cell."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, lit, size, zeroifnull

from starmart.cube.cube import Filters, grouping_depth
from starmart.cube.filters import build_filters
from starmart.cube.sales import CubeSource, open_cube
from starmart.errors import InvalidRequest
from starmart.functions.money import ratio
from starmart.operators.combine import all_of, any_of, join_skewed, union_all
from starmart.operators.totals import rollup_grouping_sets
from starmart.session import run_concurrently
from starmart.sources.folders import materialize
from starmart.warehouse.settings import CANCELLED, SHIPPED

ALL_MEMBERS = "*"

_BASE_MEASURES = ("total_gap", "currency_sales", "real_orders", "order_value")


def _is_child_of(member: Sequence[str]) -> Column:
    conditions = (
        get("path", level) == part
        for level, part in enumerate(member)
        if part != ALL_MEMBERS
    )
    return (size("path") == len(member) + 1) & all_of(conditions)


def open_members(
    spark: SparkSession,
    source: CubeSource,
    hierarchy: str = "time",
    opened: Sequence[str] = (),
    measures: Sequence[str] = _BASE_MEASURES,
    where: Filters | None = None,
    without: Filters | None = None,
) -> DataFrame:
    """Return filtered measures for a hierarchy's top-level members and the children of the `opened` members.

    A member is identified by its path, such as '2013/2do Semestre', where '*' matches every member and 'Unknown'
    represents null. Python callers may also pass a path as a tuple. Each row contains its path (`level_1`, `level_2`,
    etc.), its `child_count`, and `parent_share`, the ratio of its value to its parent's for the last measure.
    Only members with fact rows are returned.
    """
    cube = open_cube(spark, source)
    levels = cube.model.levels(hierarchy)
    members = [
        (),
        *(
            member.split("/") if isinstance(member, str) else list(map(str, member))
            for member in opened
        ),
    ]
    if (max_depth := max(map(len, members))) >= len(levels):
        raise InvalidRequest(
            f"{hierarchy} has {len(levels)} levels, so only members above the last can be opened"
        )
    group_cols = levels[: max_depth + 2]
    totals = cube.query(
        measures,
        group_cols,
        build_filters(where, without),
        totals=rollup_grouping_sets(group_cols),
        as_text=True,
    )
    cells = materialize(
        totals.select(
            F.slice(array(*group_cols), 1, grouping_depth(group_cols)).alias("path"),
            *measures,
        )
    )

    children = cells.where("size(path) > 0").withColumn(
        "parent", expr("slice(path, 1, greatest(size(path) - 1, 0))")
    )
    child_counts = children.groupBy(col("parent").alias("path")).count()
    parents = cells.selectExpr("path as parent", f"{measures[-1]} as whole")
    visible_members = children.where(any_of(map(_is_child_of, members))).join(
        child_counts, "path", "left"
    )
    return join_skewed(visible_members, parents, ["parent"]).select(
        *(
            get("path", level).alias(f"level_{level + 1}")
            for level in range(len(levels))
        ),
        zeroifnull("count").alias("child_count"),
        *measures,
        ratio(measures[-1], "whole").alias("parent_share"),
    )


def browse_hierarchy(
    spark: SparkSession, source: CubeSource, year: int = 2013
) -> DataFrame:
    """Drill down on shipped orders to the months of the year's last quarter, US territories and seller home states."""
    cube = open_cube(spark, source)
    labels = cube.settings.labels
    last_quarter = (year, labels.semesters[-1], labels.quarters[-1])
    north_america = labels.territory_groups.get("North America", "North America")
    united_states = (north_america, labels.territory_countries.get("US", "US"))
    views = {
        "time": ("time", rollup_grouping_sets(last_quarter)),
        "territory": ("territory", rollup_grouping_sets(united_states)),
        "home": ("seller_home", [ALL_MEMBERS]),
    }
    shipped_filter = {"status": labels.status(SHIPPED)}
    tasks = {
        name: partial(open_members, spark, cube, *view, where=shipped_filter)
        for name, view in views.items()
    }
    results = run_concurrently(spark, tasks)
    return union_all(
        df.select(lit(name).alias("hierarchy_name"), "*")
        for name, df in results.items()
    )


def get_drill_through_rows(
    spark: SparkSession,
    source: CubeSource,
    measure: str = "total_gap",
    where: Filters | None = None,
    without: Filters | None = None,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return all fact rows for a cell, with additional `attributes` and each row's contribution as `measure_value`.

    A cell is defined by a base measure and members of any attributes and roles. An empty member for a key selects
    Unknown, which covers keys that are null or missing from their dimension. Filters on dimensions unrelated to the
    fact table are ignored.
    """
    return open_cube(spark, source).rows_behind(
        measure, build_filters(where, without), attributes
    )


def drill_through_any_cell(spark: SparkSession, source: CubeSource) -> DataFrame:
    """Return the drill-through rows for four cells worth investigating.

    The cells are the gap on red products in 2013, sales in an unknown currency in 2012 and 2014, cancelled orders
    with an unknown seller, and 2011 orders with no territory.
    """
    cube = open_cube(spark, source)
    labels = cube.settings.labels
    cells = [
        (
            "total_gap",
            {
                "color": labels.colors["Red"],
                "year": 2013,
                "currency_id": cube.settings.base_currency,
            },
        ),
        ("currency_sales", {"currency_id": None, "order_year": (2012, 2014)}),
        ("order_value", {"status": labels.status(CANCELLED), "order_seller_id": None}),
        ("order_value", {"territory_group": labels.undefined, "year": 2011}),
    ]
    cell_dfs = (
        get_drill_through_rows(spark, cube, measure, filters)
        for measure, filters in cells
    )
    fact_rows = union_all(
        df.withColumn("cell_no", lit(cell_no))
        for cell_no, df in enumerate(cell_dfs, start=1)
    )
    columns = [
        "cell_no",
        "order_id",
        "seller_id",
        "date_id",
        "product_id",
        "currency_id",
        "quantity",
    ]
    return fact_rows.select(*columns, col("measure_value").cast("decimal(38,6)"))
