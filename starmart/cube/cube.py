"""Query API for OLAP cubes."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collate,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starmart.cube.cells import CellQuery
from starmart.cube.filters import parse_selections
from starmart.cube.model import CubeTables, Model, Sum
from starmart.cube.star import UNKNOWN, StarSchema
from starmart.errors import InvalidRequest
from starmart.operators.combine import union_all
from starmart.operators.totals import rollup_grouping_sets

# Case-insensitive, accent-sensitive sort order.
CAPTION_COLLATION = "UNICODE_CI"

Filters = Mapping[str, Any]


def grouping_depth(levels: Sequence[str]) -> Column:
    """Return the number of hierarchy levels that a rollup row is grouped by."""
    return expr(" + ".join(f"int(not all_{level})" for level in levels)).alias("depth")


@dataclass(frozen=True)
class Cube:
    """A cube model bound to its tables. All queries return lazily evaluated DataFrames."""

    model: Model
    tables: CubeTables

    def query(
        self,
        measures: Sequence[str],
        by: Sequence[str] = (),
        where: Filters | None = None,
        totals: Sequence[Collection[str]] | None = None,
        route_unknown: bool = False,
        formatted: bool = False,
        as_text: bool = False,
    ) -> DataFrame:
        """Aggregate measures, returning one row per combination of `by` attributes that has fact rows.

        Each fact ignores attributes and filters from dimensions it is not related to.

        Args:
            measures: Measures to compute, one output column each.
            by: Attributes to group by.
            where: Maps attributes to a member, a collection of members or `excluding(...)`.
            totals: Grouping sets, each a subset of `by`. When the result may contain totals over an
                attribute, an `all_<attribute>` flag identifies those rows.
            route_unknown: Map keys missing from their dimension to the Unknown member.
            formatted: Return ratios as display strings.
            as_text: Group by each member's string value, treating null as 'Unknown'.
        """
        if not measures:
            raise InvalidRequest("ask for at least one measure")
        if len(set(by)) < len(by):
            raise InvalidRequest(f"an attribute is repeated in {list(by)}")
        if totals is not None and not (
            totals and all(set(grouping) <= set(by) for grouping in totals)
        ):
            raise InvalidRequest(f"totals must list one or more subsets of {list(by)}")
        star = StarSchema(self.model, self.tables, route_unknown)
        cell_query = CellQuery(
            star,
            self.model.with_inputs(measures),
            list(by),
            parse_selections(where),
            totals or [by],
            as_text,
        )
        result_df = cell_query.compute(formatted)
        null_columns = {
            name: lit(None).cast(self._type_of(name))
            for name in by
            if name not in result_df.columns
        }
        flagged_attributes = (
            by if totals or tuple(by) not in cell_query.facts_by_reach() else ()
        )
        total_flags = [
            cell_query.is_total(name).alias(f"all_{name}")
            for name in flagged_attributes
        ]
        return result_df.withColumns(null_columns).select(*total_flags, *by, *measures)

    def rollup(
        self, hierarchy: str, measures: Sequence[str], where: Filters | None = None
    ) -> DataFrame:
        """Aggregate measures at every level of a hierarchy.

        `depth` 0 is the grand total. Members are identified by their full path in the hierarchy.
        """
        levels = self.model.levels(hierarchy)
        cells_df = self.query(
            measures, levels, where, totals=rollup_grouping_sets(levels)
        )
        return cells_df.select(grouping_depth(levels), *levels, *measures)

    def _described(
        self,
        fact: str,
        columns: Sequence[str],
        where: Filters | None,
        route_unknown: bool,
    ) -> DataFrame:
        """Filter a fact and join the attributes in `columns`, preserving the original row in the `_own` struct."""
        star, filters = StarSchema(
            self.model, self.tables, route_unknown
        ), parse_selections(where)
        filters = {name: filters[name] for name in self.model.reached(fact, filters)}
        related_attributes = {
            name for role in self.model.roles_of(fact) for name in role.attributes
        }
        fact_df = self.tables.fact(fact, star.key_ranges(filters))
        invalid_columns = [
            name
            for name in columns
            if name not in related_attributes and name not in fact_df.columns
        ]
        if invalid_columns:
            raise InvalidRequest(
                f"{fact} has no column or attribute {', '.join(invalid_columns)}"
            )
        attributes = [name for name in columns if name in related_attributes]
        return star.describe(
            fact_df.withColumn("_own", struct("*")), attributes, filters
        )

    def drill_through(
        self, fact: str, columns: Sequence[str], where: Filters | None = None
    ) -> DataFrame:
        """Return the requested fact columns and dimension attributes for all fact rows matching the filters."""
        return self._described(fact, columns, where, route_unknown=False).select(
            *columns
        )

    def rows_behind(
        self, measure: str, where: Filters | None = None, attributes: Sequence[str] = ()
    ) -> DataFrame:
        """Return the original fact rows that contribute to a cell, each with its `measure_value`.

        Filters are applied as in a query with `route_unknown=True`.
        """
        measure_spec = self.model.measure(measure)
        if not isinstance(measure_spec, Sum):
            raise InvalidRequest(
                f"{measure} is calculated; ask for the rows behind {' or '.join(measure_spec.inputs)}"
            )
        fact_df = self._described(
            measure_spec.fact, attributes, where, route_unknown=True
        )
        joined_attributes = [
            name
            for name in attributes
            if name not in fact_df.schema["_own"].dataType.names
        ]
        return fact_df.select("_own.*", *joined_attributes).withColumn(
            "measure_value", expr(measure_spec.value)
        )

    def _type_of(self, attribute: str) -> str:
        role = self.model.role_of(attribute)
        dim_column = role.attributes[attribute]
        return dict(self.tables.dimension(role.dimension.name, [dim_column]).dtypes)[
            dim_column
        ]

    def members(self, attribute: str) -> DataFrame:
        """Return the `member`, `caption` and `sort_key` of all members of an attribute, even those without facts.

        Display order is by sort key, then member: numbers, dates and keys sort by value, month names by
        month number and other strings by caption. The Unknown member, if listed, has a null member and sort key.
        """
        role = self.model.role_of(attribute)
        dimension = role.dimension
        dim_column = role.attributes[attribute]
        caption = dimension.captions.get(dim_column, dim_column)
        sort_by = dimension.sort_by.get(dim_column, caption)
        dim_df = self.tables.dimension(
            dimension.name, {dim_column, caption, sort_by}
        ).where(isnotnull(dim_column))
        if dim_column != dimension.key:
            agg_exprs = [
                F.min(column).alias(column)
                for column in {caption, sort_by} - {dim_column}
            ]
            dim_df = (
                dim_df.groupBy(dim_column).agg(*agg_exprs)
                if agg_exprs
                else dim_df.select(dim_column).distinct()
            )
        use_collation = (
            sort_by != dimension.key and dict(dim_df.dtypes)[sort_by] == "string"
        )
        members_df = dim_df.select(
            col(dim_column).alias("member"),
            col(caption).cast("string").alias("caption"),
            (
                collate(sort_by, CAPTION_COLLATION) if use_collation else col(sort_by)
            ).alias("sort_key"),
        )
        if not dimension.lists_unknown:
            return members_df
        return union_all(
            [
                members_df,
                dim_df.sparkSession.range(1).select(lit(UNKNOWN).alias("caption")),
            ]
        )

    def display(self, cells_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Add `<attribute>_label` captions and sort cells for display, with each subtotal before its members."""
        sort_exprs, sort_keys = [], []
        for attribute in by:
            label = f"{attribute}_label"
            sort_key = f"_sort_{attribute}"
            is_total = (
                col(f"all_{attribute}")
                if f"all_{attribute}" in cells_df.columns
                else lit(False)
            )
            fallback_caption = coalesce(col(attribute).cast("string"), lit(UNKNOWN))
            caption = (
                when(is_total, "All")
                .when(isnull("_listed"), fallback_caption)
                .otherwise(col(label))
            )
            members_df = self.members(attribute).toDF(attribute, label, sort_key)
            cells_df = cells_df.join(
                members_df.withColumn("_listed", lit(True)), attribute, "left"
            ).select(*cells_df.columns, caption.alias(label), sort_key)
            sort_exprs += [
                is_total.desc(),
                asc_nulls_last(sort_key),
                asc_nulls_last(attribute),
            ]
            sort_keys.append(sort_key)
        return cells_df.orderBy(sort_exprs).drop(*sort_keys) if sort_exprs else cells_df
