"""Row-level diffs between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnotnull, isnull, struct, when


def diff_rows(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per unique key that was added, removed or changed, using null-safe value comparison.

    The result has `change_kind`, comma-separated `changed_columns` from `compared` (default: all non-key columns),
    and both row versions as the structs `old` and `new`, each null if that version is absent.
    """
    value_cols = [column for column in old.columns if column not in keys]
    joined = old.select(*keys, struct(*value_cols).alias("old")).join(
        new.select(*keys, struct(*value_cols).alias("new")), list(keys), "full"
    )
    changed_cols = concat_ws(
        ",",
        *(
            when(expr(f"not old.{name} <=> new.{name}"), name)
            for name in compared or value_cols
        ),
    )
    change_kind = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(changed_cols != "", "changed")
    )
    changes = joined.withColumn("change_kind", change_kind).where(
        isnotnull("change_kind")
    )
    return changes.withColumn(
        "changed_columns", when(col("change_kind") == "changed", changed_cols)
    )
