"""Atomic bulk appends with constraint validation."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from starmart.operators.conform import conform
from starmart.operators.constraints import (
    Screening,
    find_primary_key_violations,
    overflow_rules,
    find_orphan_keys,
    not_null_rules,
)
from starmart.sources.spec import TableSpec
from starmart.sources.store import TableStore
from starmart.warehouse.schema import TABLES


@dataclass(frozen=True)
class AppendOutcome:
    rows_offered: int
    rows_violating: int

    @property
    def accepted(self) -> bool:
        return self.rows_violating == 0


def append_checked(
    store: TableStore,
    spec: TableSpec,
    batch: DataFrame,
    parents: Mapping[str, DataFrame] | None = None,
) -> AppendOutcome:
    """Append a batch to a stored table unless any row violates a constraint or duplicates an existing key.

    Foreign keys are validated against the store's dimensions or, if provided, only against `parents`, which maps
    key columns to parent tables. The batch is staged once, validated as written, and published only if it passes,
    so existing files are never modified.
    """
    if parents is None:
        parents = {
            key: store.read(TABLES[name]) for key, name in spec.foreign_keys.items()
        }
    row_screening = Screening(
        conform(batch, spec), not_null_rules(spec) | overflow_rules(spec)
    )
    staged_folders = store.write(
        spec,
        row_screening.rows.withColumn("invalid", row_screening.has()),
        split_by="invalid",
    )

    staged_df = store.read_folders(spec, staged_folders, split_by="invalid")
    screening = Screening(staged_df, {})
    if key := list(spec.primary_key):
        existing_keys = (
            store.read(spec)
            .select(key)
            .join(staged_df.select(key).distinct(), key, "left_semi")
        )
        screening = screening.with_broken_keys(
            find_primary_key_violations(
                staged_df.select(key).union(existing_keys), key
            ).select(key)
        )
    for column, parent in parents.items():
        screening = screening.with_missing_keys(
            find_orphan_keys(staged_df, column, parent)
        )
    has_violation = screening.has() | (col("invalid") == "true")
    outcome = AppendOutcome(
        *screening.rows.agg(count("*"), count_if(has_violation)).first()
    )
    if outcome.accepted:
        store.publish({spec: store.folders(spec) + staged_folders})
    return outcome
