"""Lookup joins that add columns without dropping or duplicating rows."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from starmart.operators.combine import join_skewed


@dataclass(frozen=True)
class Lookup:
    """A lookup in a snowflake schema, joining column `on` to the unique `key` of `table`.

    `columns` maps output names to source columns in that table. Missing values default to `on_miss()` if set, or null.
    """

    table: str
    on: str
    key: str
    columns: Mapping[str, str]
    on_miss: Callable[[], Column] | None = None

    def apply(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        select_exprs = [f"{source} as {name}" for name, source in self.columns.items()]
        joined = join_skewed(
            df,
            lookup_df.selectExpr(f"{self.key} as {self.on}", *select_exprs),
            [self.on],
        )
        if self.on_miss is None:
            return joined
        return joined.withColumns(
            {name: coalesce(name, self.on_miss()) for name in self.columns}
        )


def flatten_snowflake(
    df: DataFrame,
    lookups: Sequence[Lookup],
    read_table: Callable[[str], DataFrame],
    columns: Collection[str],
) -> DataFrame:
    """Apply a chain of lookups, reading and joining only the tables needed to produce `columns`."""
    required_cols, required_lookups = set(columns), []
    for lookup in reversed(lookups):
        if required_cols & lookup.columns.keys():
            required_cols.add(lookup.on)
            required_lookups.append(lookup)
    for lookup in reversed(required_lookups):
        df = lookup.apply(df, read_table(lookup.table))
    return df
