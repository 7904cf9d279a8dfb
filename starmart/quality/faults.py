"""Root cause analysis: trace rejected fact rows to the invalid dimension members that block them."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, grouping, lit, when

from starmart.functions.money import exact_sum
from starmart.operators.combine import any_of, join_skewed, union_all
from starmart.operators.constraints import (
    Screening,
    find_primary_key_violations,
    overflow_rules,
    not_null_rules,
)
from starmart.operators.keys import mark_candidates
from starmart.operators.spread import repartition_by_size
from starmart.quality.checks import primary_keys
from starmart.session import run_concurrently
from starmart.sources.folders import Materializer, materialize, scratch_tables
from starmart.sources.spec import TableSpec
from starmart.warehouse import schema
from starmart.warehouse.build import Source, WarehouseBuild

_FAULT_ID_COLUMNS = ("table_name", "key_text")
# A fact row has the same seller and date as its order, so the order's own foreign keys need not be traversed.
_FACT_FOREIGN_KEYS = sorted({key for fact in schema.FACTS for key in fact.foreign_keys})


def find_invalid_keys(
    build: WarehouseBuild, spec: TableSpec, keep: Materializer = materialize
) -> DataFrame:
    """Return the keys of dimension rows that directly violate a constraint, regardless of their parents' validity."""
    df = build.detail(spec)
    key = list(spec.primary_key)
    screening = Screening(df, not_null_rules(spec) | overflow_rules(spec))
    pk_violations = find_primary_key_violations(primary_keys(build, spec), key).select(
        key
    )
    screening = screening.with_broken_keys(
        keep(pk_violations) if spec in schema.ORDER_TABLES else pk_violations
    )
    for column, parent in spec.foreign_keys.items():
        screening = screening.with_parent_keys(
            build.read(schema.TABLES[parent]).select(column).distinct()
        )
    return screening.rows.where(screening.has()).select(key).distinct()


def _get_blocking_faults(build: WarehouseBuild) -> DataFrame:
    """Return the distinct direct and inherited faults of each dimension member, keyed by `key_name` and `member`."""
    with scratch_tables(build.spark) as keep:
        tasks = {
            spec: partial(keep, find_invalid_keys(build, spec, keep))
            for spec in schema.DIMENSIONS
        }
        invalid_keys = run_concurrently(build.spark, tasks)

        @cache
        def resolve_faults(spec: TableSpec) -> DataFrame:
            (key,) = spec.primary_key
            faults = [
                invalid_keys[spec].selectExpr(
                    key, f"'{spec.name}' as table_name", f"string({key}) as key_text"
                )
            ]
            for column, parent in (
                spec.foreign_keys.items() if spec is not schema.DIM_ORDER else ()
            ):
                links = build.read(spec).select(key, column).distinct()
                faults.append(
                    join_skewed(
                        links, resolve_faults(schema.TABLES[parent]), [column], "inner"
                    ).drop(column)
                )
            return union_all(faults).distinct()

        member_faults = (
            resolve_faults(spec).selectExpr(
                f"'{key}' as key_name", f"string({key}) as member", *_FAULT_ID_COLUMNS
            )
            for spec in schema.DIMENSIONS
            for key in spec.primary_key
        )
        return materialize(union_all(member_faults))


def _get_blocked_row_candidates(
    build: WarehouseBuild, spec: TableSpec, faults: DataFrame
) -> DataFrame:
    """Prefilter a fact to all blocked rows, with few false positives, to avoid aggregating valid members."""
    df, flag_cols = build.read(spec), []
    for field in (field for field in spec.fields if field.parent):
        member = col("member").try_cast(field.type).alias(field.name)
        flag_cols.append(f"_blocked_{field.name}")
        df = mark_candidates(
            df,
            faults.where(col("key_name") == field.name).select(member),
            flag_cols[-1],
        )
    return df.where(any_of(map(col, flag_cols))).drop(*flag_cols)


def _orders_with_fault_counts(build: WarehouseBuild, faults: DataFrame) -> DataFrame:
    orders = _get_blocked_row_candidates(build, schema.FACT_ORDERS, faults).withColumn(
        "faults", lit(0)
    )
    for field in (field for field in schema.FACT_ORDERS.fields if field.parent):
        member = col("member").try_cast(field.type).alias(field.name)
        counts = faults.where(col("key_name") == field.name).groupBy(member).count()
        orders = join_skewed(orders, counts, [field.name]).withColumn(
            "faults", expr("faults + zeroifnull(count)")
        )
        orders = orders.drop("count")
    return orders


def source_fault_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the fact rows that each invalid dimension key blocks from loading, to help prioritize fixes.

    A row counts once for each key that blocks it. `sole_orders` and `sole_order_value` measure what fixing only that
    key would unblock. Facts are pre-aggregated per member before the join to faults, so a hot seller key is one row.
    """
    build = WarehouseBuild.of(spark, source)
    faults = _get_blocking_faults(build)
    lines = build.extracts.read("order_line")
    build = build.replacing(
        order_line=repartition_by_size(lines, ["order_id"], lines.count())
    )
    facts = [
        _get_blocked_row_candidates(build, schema.FACT_PRICE_GAP, faults).withColumn(
            "is_gap", lit(True)
        ),
        _get_blocked_row_candidates(
            build, schema.FACT_CURRENCY_SALES, faults
        ).withColumn("is_sale", lit(True)),
        _orders_with_fault_counts(build, faults).withColumn(
            "is_order", col("order_id") >= 0
        ),
    ]
    measures = {
        "gap_lines": count_if("is_gap"),
        "total_gap": exact_sum("total_gap"),
        "currency_lines": count_if("is_sale"),
        "real_orders": count_if("is_order"),
        "order_value": exact_sum("order_total"),
        "sole_orders": count_if(expr("is_order and faults = 1")),
        "sole_order_value": exact_sum(expr("if(faults = 1, order_total, null)")),
    }
    by_member = union_all(facts).groupingSets(
        [[key] for key in _FACT_FOREIGN_KEYS], *_FACT_FOREIGN_KEYS
    )
    totals = by_member.agg(
        coalesce(*(when(grouping(key) == 0, key) for key in _FACT_FOREIGN_KEYS)).alias(
            "key_name"
        ),
        *(agg_expr.alias(name) for name, agg_expr in measures.items()),
    ).withColumn(
        "member", coalesce(*(col(key).cast("string") for key in _FACT_FOREIGN_KEYS))
    )
    by_fault = faults.join(totals, ["key_name", "member"], "left").groupBy(
        *_FAULT_ID_COLUMNS
    )
    impact = by_fault.agg(*(F.sum(name).alias(name) for name in measures))
    return impact.fillna(
        0, [name for name, dtype in impact.dtypes if dtype == "bigint"]
    )
