"""Key, not-null and size constraints, validated as Spark jobs.

Keys are always counted with aggregations rather than window functions, so hot keys are partially aggregated
in each task before the shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starmart.operators.combine import any_of, join_skewed, union_all
from starmart.operators.conform import overflow_flag
from starmart.sources.spec import TableSpec

Rules = dict[tuple[str, str], Column]
"""Maps (problem, column) to a condition that is true for rows that violate the rule."""


def _has_null(columns: Sequence[str]) -> Column:
    return any_of(isnull(column) for column in columns)


def find_primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return primary key values that are duplicated or contain a null, with their `row_count`."""
    key_counts = df.groupBy(*key).agg(count("*").alias("row_count"))
    return key_counts.where((col("row_count") > 1) | _has_null(key))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values of several columns in one pass, returning `column_name`, string `value` and `row_count`."""
    grouped_column = coalesce(
        *(when(grouping(column) == 0, column) for column in columns)
    )
    counts = df.groupingSets([[column] for column in columns], *columns).agg(
        grouped_column.alias("column_name"), count("*").alias("row_count")
    )
    value = coalesce(*(col(column).cast("string") for column in columns))
    return counts.select("column_name", value.alias("value"), "row_count")


def key_values(parents: Mapping[str, DataFrame]) -> DataFrame:
    """Union the parent tables' key columns into `column_name`, string `value` and `found` (always true)."""
    return union_all(
        df.selectExpr(
            f"'{key}' as column_name", f"string({key}) as value", "true as found"
        )
        for key, df in parents.items()
    )


def find_dependency_violations(df: DataFrame, key: str, attribute: str) -> DataFrame:
    """Return non-null keys that violate the dependency `key -> attribute`, with `value_count` and `row_count`."""
    pair_counts = df.where(isnotnull(key)).groupBy(key, attribute).count()
    key_counts = pair_counts.groupBy(key).agg(
        count("*").alias("value_count"), F.sum("count").alias("row_count")
    )
    return key_counts.where("value_count > 1")


def not_null_rules(spec: TableSpec) -> Rules:
    return {("null", column): isnull(column) for column in spec.required}


def overflow_rules(spec: TableSpec) -> Rules:
    """Build string length and numeric overflow rules for rows already processed by `conform`."""
    rules = {}
    for field in spec.fields:
        if field.max_length:
            rules["too_long", field.name] = expr(
                f"(length({field.name}) > {field.max_length}) is true"
            )
        elif field.can_overflow:
            rules["overflow", field.name] = col(overflow_flag(field.name))
    return rules


def count_by_rule(df: DataFrame, rules: Rules) -> DataFrame:
    """Count violations per rule in one pass, returning `problem`, `column_name`, `row_count` and `bad_rows`."""
    counts = [
        struct(
            lit(problem).alias("problem"),
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(is_violated).alias("bad_rows"),
        )
        for (problem, column), is_violated in rules.items()
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def find_orphan_keys(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return the distinct non-null foreign key values that are missing from the parent table."""
    return (
        df.select(column)
        .dropna()
        .distinct()
        .join(parent.select(column).distinct(), column, "left_anti")
    )


@dataclass(frozen=True)
class Screening:
    """A DataFrame paired with its row-level validation rules.

    Adding a key rule joins the rows to a key table, which Spark broadcasts if its estimated size is small. The
    rules remain valid after further joins.
    """

    rows: DataFrame
    rules: Rules

    def _marked(self, keys: DataFrame, rule_name: str) -> tuple[DataFrame, Column]:
        """Left-join the rows to `keys`, which must be distinct, and return the result and a match condition."""
        flag_col = f"_listed_{rule_name}"
        return join_skewed(
            self.rows, keys.withColumn(flag_col, lit(True)), keys.columns
        ), isnotnull(flag_col)

    def with_broken_keys(self, keys: DataFrame) -> "Screening":
        """Add a 'broken_key' rule that flags rows whose primary key is in `keys` or contains a null."""
        df, is_match = self._marked(keys, "primary")
        return Screening(
            df,
            self.rules
            | {("broken_key", "primary"): is_match | _has_null(keys.columns)},
        )

    def with_missing_keys(self, keys: DataFrame) -> "Screening":
        """Add an 'orphan' rule that flags rows whose foreign key is in `keys`."""
        df, is_match = self._marked(keys, keys.columns[0])
        return Screening(df, self.rules | {("orphan", keys.columns[0]): is_match})

    def with_parent_keys(self, keys: DataFrame) -> "Screening":
        """Add an 'orphan' rule that flags rows whose foreign key is non-null and not in `keys`."""
        (column,), (df, is_match) = keys.columns, self._marked(keys, keys.columns[0])
        return Screening(
            df, self.rules | {("orphan", column): isnotnull(column) & ~is_match}
        )

    def has(self, *problems: str) -> Column:
        """Return whether a row has any of `problems` in any column. With no arguments, check all rules."""
        return any_of(
            is_violated
            for (name, _), is_violated in self.rules.items()
            if name in problems or not problems
        )

    def first_problem(self) -> Column:
        """Return the label of the first violated rule, such as 'too_long.name', or null for a valid row."""
        return coalesce(
            *(
                when(is_violated, ".".join(rule))
                for rule, is_violated in self.rules.items()
            )
        )
