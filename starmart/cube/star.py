"""Star joins between a fact table and only the dimensions that a query needs."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from starmart.cube.filters import Selection
from starmart.cube.model import CubeTables, KeyRanges, Model, Role
from starmart.operators.combine import any_of, join_skewed

UNKNOWN = "Unknown"


def sum_by(
    df: DataFrame, keys: Collection[str], sum_columns: Collection[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(expr(f"sum({name}) as {name}") for name in sum_columns)
    )


def _order_roles_for_join(
    roles: Sequence[Role], attributes: Sequence[str], filter_columns: Collection[str]
) -> list[Role]:
    """Order roles for joining: filtered dimensions, then growing ones in attribute order, then fixed-size ones.

    Each join widens the rows for all later shuffles, so joins that need no shuffle come last.
    """
    filtered_roles = [role for role in roles if role.attributes.keys() & filter_columns]

    def sort_key(role: Role) -> tuple[bool, int]:
        return not role.dimension.grows, min(
            map(attributes.index, role.attributes.keys() & attributes)
        )

    return filtered_roles + sorted(
        (role for role in roles if role not in filtered_roles), key=sort_key
    )


@dataclass(frozen=True)
class StarSchema:
    """Joins facts to their dimensions without dropping or duplicating fact rows.

    Null or unmatched foreign keys get null attributes. With `route_unknown` they map to the Unknown member
    instead: the key is set to null and its string attributes to 'Unknown'.
    """

    model: Model
    tables: CubeTables
    route_unknown: bool = False

    def _roles_to_join(self, df: DataFrame, attributes: Collection[str]) -> list[Role]:
        """Return the roles that supply attributes missing from `df`, with fixed-size dimensions first."""
        available_columns = set(df.columns) - {
            role.key for role in self.model.roles if self.route_unknown
        }
        missing_columns = set(attributes) - available_columns
        roles = [
            role
            for role in self.model.roles
            if missing_columns & role.attributes.keys()
        ]
        return sorted(roles, key=lambda role: role.dimension.grows)

    def _join(
        self, df: DataFrame, role: Role, attributes: Collection[str]
    ) -> DataFrame:
        missing_columns = set(attributes) - set(df.columns)
        added_columns = {
            name: dim_column
            for name, dim_column in role.attributes.items()
            if name in missing_columns
        }
        dim_df = self.tables.dimension(
            role.dimension.name, added_columns.values()
        ).selectExpr(
            f"{role.dimension.key} as {role.key}",
            f"{role.dimension.key} as _member",
            *(f"{dim_column} as {name}" for name, dim_column in added_columns.items()),
        )
        joined_df = join_skewed(df, dim_df, [role.key])
        if self.route_unknown:
            string_columns = [
                name
                for name, dtype in dim_df.dtypes
                if name in added_columns and dtype == "string"
            ]
            fill_exprs = {
                name: when(isnull("_member"), UNKNOWN).otherwise(col(name))
                for name in string_columns
            }
            joined_df = joined_df.withColumns({role.key: col("_member"), **fill_exprs})
        return joined_df.drop("_member")

    def key_ranges(self, where: Mapping[str, Selection]) -> KeyRanges:
        """Convert filters such as a year to fact key ranges for partition pruning and file skipping."""
        ranges = {}
        for attribute, selection in where.items():
            role = self.model.role_of(attribute)
            to_key_range = role.dimension.key_ranges.get(role.attributes[attribute])
            if (
                to_key_range
                and not selection.excluded
                and None not in selection.members
            ):
                ranges[role.key] = list(map(to_key_range, selection.members))
        return ranges

    def describe(
        self,
        df: DataFrame,
        attributes: Sequence[str],
        where: Mapping[str, Selection],
        sum_columns: Collection[str] = (),
    ) -> DataFrame:
        """Join dimension attributes to fact rows and apply the filters.

        Pass `sum_columns` if only the totals of those columns are needed. Rows are then pre-aggregated before
        the join with the last growing dimension, which reduces a skewed seller or product key to a few rows.
        """
        required_attributes = [*attributes, *where]
        for key, ranges in self.key_ranges(where).items():
            df = df.where(any_of(col(key).between(*bounds) for bounds in ranges))
        roles = self._roles_to_join(df, required_attributes)
        if not sum_columns:
            roles = _order_roles_for_join(roles, attributes, where)
        pending_filters = dict(where)
        while True:
            unjoined_attributes = {name for role in roles for name in role.attributes}
            for attribute in [
                name for name in pending_filters if name not in unjoined_attributes
            ]:
                df = df.where(pending_filters.pop(attribute).holds(attribute))
            if not roles:
                return df
            referenced_columns = {
                *attributes,
                *pending_filters,
                *(role.key for role in roles),
            }
            grain = [name for name in df.columns if name in referenced_columns]
            growing_dimensions = {
                r.dimension.name
                for r in self.model.roles
                if r.dimension.grows and r.key in grain
            }
            if (
                sum_columns
                and roles[0].dimension.grows
                and len(growing_dimensions) == 1
            ):
                df, sum_columns = sum_by(df, grain, sum_columns), ()
            df = self._join(df, roles.pop(0), required_attributes)
