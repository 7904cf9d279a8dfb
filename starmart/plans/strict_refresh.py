"""Atomic write-audit-publish refresh: stage all twelve tables and publish them only if every audit passes."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from starmart.errors import LoadRefused
from starmart.operators import constraints
from starmart.operators.combine import any_of
from starmart.operators.conform import inline_rows
from starmart.operators.constraints import (
    Screening,
    find_primary_key_violations,
    find_orphan_keys,
    not_null_rules,
)
from starmart.plans.create import create_tables, table_totals
from starmart.plans.refresh import publish_warehouse
from starmart.session import run_concurrently
from starmart.sources.folders import Materializer, scratch_tables
from starmart.sources.spec import TableSpec
from starmart.sources.store import Folders, TableStore
from starmart.warehouse import schema
from starmart.warehouse.build import Source, WarehouseBuild

_GROWING_PARENTS = (schema.DIM_ORDER, schema.DIM_PRODUCT, schema.DIM_SELLER)
_VIOLATIONS = ("key_rows", "orphan_rows", "incomplete_rows", "misfit_rows")
_AUDIT = TableSpec.of(
    "audit",
    "table_name string, rows_built bigint, key_rows bigint, orphan_rows bigint, incomplete_rows bigint, "
    "misfit_rows bigint",
)


def _write_staging_table(
    build: WarehouseBuild, store: TableStore, spec: TableSpec
) -> Folders:
    """Stage a table partitioned by an overflow flag, since overflowed numbers are stored as ordinary nulls."""
    has_overflow = any_of(constraints.overflow_rules(spec).values())
    return store.write(
        spec, build.detail(spec).withColumn("misfit", has_overflow), split_by="misfit"
    )


def _audit_table(
    drafts: Mapping[TableSpec, DataFrame], spec: TableSpec, keep: Materializer
) -> dict[str, object]:
    """Count a staged table's rows, in total and per violation type."""
    df = drafts[spec]
    screening = Screening(df, not_null_rules(spec))
    if spec.primary_key:
        pk_violations = find_primary_key_violations(df, spec.primary_key).drop(
            "row_count"
        )
        screening = screening.with_broken_keys(
            keep(pk_violations) if spec in schema.ORDER_TABLES else pk_violations
        )
    for key, name in spec.foreign_keys.items():
        parent = schema.TABLES[name]
        if spec in schema.ORDER_TABLES and parent in _GROWING_PARENTS:
            screening = screening.with_missing_keys(
                keep(find_orphan_keys(df, key, drafts[parent]))
            )
        else:
            screening = screening.with_parent_keys(
                drafts[parent].select(key).distinct()
            )
    audit = screening.rows.agg(
        lit(spec.name).alias("table_name"),
        count("*").alias("rows_built"),
        count_if(screening.has("broken_key")).alias("key_rows"),
        count_if(screening.has("orphan")).alias("orphan_rows"),
        count_if(screening.has("null")).alias("incomplete_rows"),
        count_if(col("misfit") == "true").alias("misfit_rows"),
    )
    return audit.first().asDict()


def _audit_all(
    store: TableStore, staged: Mapping[TableSpec, Folders]
) -> list[dict[str, object]]:
    tables = {
        spec: store.read_folders(spec, folders, split_by="misfit")
        for spec, folders in staged.items()
    }
    with scratch_tables(store.spark) as keep:
        audits = run_concurrently(
            store.spark,
            {spec: partial(_audit_table, tables, spec, keep) for spec in tables},
        )
    return list(audits.values())


def refresh_all_or_nothing(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Replace the warehouse only if no row violates a constraint, and return the per-table audit report.

    Otherwise raises LoadRefused with the same report, leaving the warehouse unchanged (or empty, if new).
    """
    build = WarehouseBuild.of(spark, source)
    store = TableStore(spark, location)
    build.extracts.verify()
    if not store.table_names:
        create_tables(store)
    write_tasks = {
        spec: partial(_write_staging_table, build, store, spec)
        for spec in schema.TABLES.values()
    }
    staged = run_concurrently(spark, write_tasks)
    audits = _audit_all(store, staged)

    failed_tables = [
        audit["table_name"]
        for audit in audits
        if any(audit[name] for name in _VIOLATIONS)
    ]
    if not failed_tables:
        publish_warehouse(build, store, staged)
    stored_counts = table_totals(store).selectExpr(
        "table_name", "row_count as rows_stored"
    )
    report = inline_rows(spark, _AUDIT, audits).withColumn(
        "published", lit(not failed_tables)
    )
    report = report.join(stored_counts, "table_name")
    if failed_tables:
        raise LoadRefused(
            f"rows of {', '.join(failed_tables)} break the warehouse's rules", report
        )
    return report


def full_refresh_strict(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Attempt an atomic refresh and return its audit report, whether or not it was `published`."""
    try:
        return refresh_all_or_nothing(spark, source, location)
    except LoadRefused as error:
        return error.report
