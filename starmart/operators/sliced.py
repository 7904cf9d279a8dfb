"""Window functions for groups that may be too large for one task.

A standard window sends an entire group, or the entire table if there are no keys, to a single task. Here the rows
are first range-partitioned by sort order into evenly sized slices. The window is evaluated within each slice, and
groups that span slice boundaries are corrected using one partial aggregate per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from starmart.operators.combine import join_null_safe
from starmart.sources.folders import Materializer, materialize


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function evaluated in three phases.

    `summary` computes a group's partial aggregate in one slice. `carry` combines the partial aggregates from the
    group's other slices. `finish` merges that carry value (null if there is none) with the slice-local window result.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def _sum_preceding(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(Window.unboundedPreceding, -1))


def _sum_partition(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _make_ranking_function(local_rank: Column) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        lambda sort_key: count("*"),
        _sum_preceding,
        lambda carry, window: local_rank.over(window) + zeroifnull(carry),
    )


def row_number() -> SlicedWindowFunction:
    return _make_ranking_function(F.row_number())


def rank() -> SlicedWindowFunction:
    """Compute 1 plus the number of preceding rows. Ties always fall in the same slice, so they share a rank."""
    return _make_ranking_function(F.rank())


def running_sum(column: str) -> SlicedWindowFunction:
    """Compute the cumulative sum of a non-null column, including the current row."""
    return SlicedWindowFunction(
        lambda sort_key: F.sum(column),
        _sum_preceding,
        lambda carry, window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        + zeroifnull(carry),
    )


def total(column: str) -> SlicedWindowFunction:
    """Sum a column over the row's entire group."""
    return SlicedWindowFunction(
        lambda sort_key: F.sum(column),
        _sum_partition,
        lambda carry, window: coalesce(carry, _sum_partition(col(column), window)),
    )


def lag_value(column: str) -> SlicedWindowFunction:
    """Get the previous row's value of a non-null column, or null for the group's first row."""
    return SlicedWindowFunction(
        lambda sort_key: max_by(column, sort_key),
        lambda summary, slices: lag(summary).over(slices),
        lambda carry, window: coalesce(lag(column).over(window), carry),
    )


def lead_value(column: str) -> SlicedWindowFunction:
    """Get the next row's value of a non-null column, or null for the group's last row."""
    return SlicedWindowFunction(
        lambda sort_key: min_by(column, sort_key),
        lambda summary, slices: lead(summary).over(slices),
        lambda carry, window: coalesce(lead(column).over(window), carry),
    )


@dataclass(frozen=True)
class SlicedRows:
    """Rows grouped by `keys`, in ascending `order` within each group, and tagged with a slice ID."""

    marked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slices: int | None = None,
        keep: Materializer = materialize,
    ) -> "SlicedRows":
        """Range-partition `df` and materialize it, because slice boundaries are sampled and must stay fixed."""
        partition_args = [*([slices] if slices else []), *keys, *order]
        partitioned = df.repartitionByRange(*partition_args).withColumn(
            "_slice", spark_partition_id()
        )
        return cls(keep(partitioned), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.marked.drop("_slice")

    def where(self, condition: Column | str) -> "SlicedRows":
        return replace(self, marked=self.marked.where(condition))

    def _at_borders(self) -> DataFrame:
        """Return the rows in each slice's first and last groups, the only groups that can span slices."""
        if not self.keys:
            return self.marked
        group_key = struct(*self.keys)
        bounds = self.marked.groupBy("_slice").agg(
            F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
        )
        is_boundary_group = (group_key == col("_first")) | (group_key == col("_last"))
        return self.marked.join(broadcast(bounds), "_slice").where(is_boundary_group)

    def with_columns(self, **functions: SlicedWindowFunction) -> "SlicedRows":
        """Add one column per window function.

        Only the partial aggregates, at most two per slice, go through the cross-slice window and are broadcast. With
        no keys, Spark warns that this window has a single partition, which is harmless at this size.
        """
        partition_cols = [*self.keys, "_slice"]
        across_slices = Window.partitionBy(*self.keys).orderBy("_slice")
        within_slice = Window.partitionBy(*partition_cols).orderBy(*self.order)
        summary_exprs = []
        carry_exprs = {}
        result_exprs = {}
        for name, function in functions.items():
            carry_col = f"_carry_{name}"
            summary_exprs.append(function.summary(struct(*self.order)).alias(carry_col))
            carry_exprs[carry_col] = function.carry(col(carry_col), across_slices)
            result_exprs[name] = function.finish(col(carry_col), within_slice)
        carry_df = (
            self._at_borders()
            .groupBy(*partition_cols)
            .agg(*summary_exprs)
            .withColumns(carry_exprs)
        )
        result_df = join_null_safe(
            self.marked, broadcast(carry_df), partition_cols
        ).withColumns(result_exprs)
        return replace(self, marked=result_df.drop(*carry_exprs))
