"""Incremental appends, partition reloads and restatements of the order line fact tables."""

from dataclasses import replace
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starmart.errors import LocationInUse
from starmart.functions.dates import (
    date_to_key,
    timestamp_literal,
    month_keys,
    month_of_key,
    year_of_key,
)
from starmart.functions.money import exact_sum
from starmart.incremental.arrivals import Arrivals
from starmart.incremental.checked import (
    rebuilt,
    stored,
    with_stored_orders,
    write_rejected,
    write_replaced,
)
from starmart.operators.combine import join_skewed, union_all
from starmart.operators.conform import conform
from starmart.operators.constraints import find_primary_key_violations
from starmart.operators.diff import diff_rows
from starmart.operators.keys import KeySet
from starmart.operators.latest import latest_per_key
from starmart.session import run_concurrently
from starmart.sources.database import Database
from starmart.sources.extracts import SOURCE_TABLES
from starmart.sources.folders import Materializer, materialize, scratch_tables
from starmart.sources.spec import Field, TableSpec
from starmart.sources.store import Folders, TableStore
from starmart.warehouse.build import Source, WarehouseBuild
from starmart.warehouse.facts import join_order_lines, get_headers_with_seller
from starmart.warehouse.schema import FACT_CURRENCY_SALES, FACT_PRICE_GAP

APPENDED_SALES = replace(
    FACT_CURRENCY_SALES,
    fields=(
        *FACT_CURRENCY_SALES.fields,
        Field("line_id", "bigint"),
        Field("load_run", "int"),
    ),
)
LINES_WITHOUT_HEADER = replace(SOURCE_TABLES["order_line"], name="lines_without_header")


def _deduplicate_lines(lines: DataFrame, materializer: Materializer) -> DataFrame:
    """Return the latest record for each line. Full rows are shuffled only for duplicates; otherwise just the ids are."""
    if not (
        duplicate_keys := KeySet.of(
            materializer(
                find_primary_key_violations(lines, ["line_id"]).select("line_id")
            )
        )
    ):
        return lines
    candidates = union_all(
        [duplicate_keys.matching(lines), lines.where("line_id is null")]
    )
    latest = materializer(latest_per_key(candidates, ["line_id"], ["recorded_at"]))
    return union_all(
        [duplicate_keys.others(lines.where("line_id is not null")), latest]
    )


def _write_new_lines(
    build: WarehouseBuild,
    store: TableStore,
    lines: DataFrame,
    run_number: int,
    materializer: Materializer,
) -> dict[TableSpec, Folders]:
    """Write the sales for line ids that are not loaded yet, and save the lines without a header for a later retry."""
    order_keys = KeySet.of(materializer(lines.select("order_id").distinct()))
    headers = build.extracts.read("order_header").select(
        "order_id", "order_date", "seller_id", "rate_id"
    )
    headers = materializer(order_keys.matching(headers))
    unmatched_keys = KeySet.of(
        materializer(order_keys.keys.join(headers, "order_id", "left_anti"))
    )
    orphan_lines = union_all(
        [unmatched_keys.matching(lines), lines.where("order_id is null")]
    )
    loaded_keys = KeySet.of(
        KeySet.of(lines.select("line_id")).near(
            store.read(APPENDED_SALES).select("line_id")
        )
    )
    incremental_build = build.replacing(
        order_line=loaded_keys.others_of_unique(lines), order_header=headers
    )
    sales = incremental_build.detail(FACT_CURRENCY_SALES).withColumn(
        "load_run", lit(run_number)
    )
    writes = {
        APPENDED_SALES: partial(store.write_compacted, APPENDED_SALES, sales),
        LINES_WITHOUT_HEADER: partial(store.write, LINES_WITHOUT_HEADER, orphan_lines),
    }
    return run_concurrently(store.spark, writes)


def append_new_lines(build: WarehouseBuild, store: TableStore) -> None:
    """Append the currency sales for lines that no earlier run loaded, tagged with the current run number.

    Only new files are read, and lines are deduplicated by id, so late arrivals and redeliveries are safe. A line
    that arrives before its header is retried on every run. Data and progress are published together, so an
    interrupted run can simply be rerun.
    """
    run_number = store.notes.get("append_runs", 0) + 1
    if (
        run_number == 1
        and store.has(APPENDED_SALES)
        and not store.read(APPENDED_SALES).isEmpty()
    ):
        raise LocationInUse(
            f"{store.location} holds sales from another kind of load, which this would repeat"
        )
    with scratch_tables(store.spark) as materializer:
        arrivals = Arrivals.find(
            store, build.extracts, "order_line", "append", materializer
        )
        build.extracts.verify(["order_header", "currency_rate"])
        store.create_missing([APPENDED_SALES, LINES_WITHOUT_HEADER])
        lines, log = store.read(LINES_WITHOUT_HEADER), {}
        if arrivals:
            # Snapshot a database source: the lines are read several times and may change between reads.
            incoming = (
                materializer(arrivals.rows)
                if isinstance(build.extracts.origin, Database)
                else arrivals.rows
            )
            lines = _deduplicate_lines(union_all([lines, incoming]), materializer)
            log = arrivals.write_log(store)
        store.publish(
            _write_new_lines(build, store, lines, run_number, materializer) | log,
            append_runs=run_number,
        )


def append_currency_sales(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the newly recorded lines, and return the line count and sales per load run and month."""
    store = TableStore(spark, location)
    append_new_lines(WarehouseBuild.of(spark, source), store)
    grouped_sales = store.read(APPENDED_SALES).groupBy(
        "load_run", month_of_key().alias("month_id")
    )
    return grouped_sales.agg(
        count("*").alias("line_count"), exact_sum("amount", 6).alias("currency_sales")
    )


def reload_year(
    spark: SparkSession, source: Source, location: str, year: int
) -> DataFrame:
    """Rebuild one year of the stored price gap fact, and compare each year's totals before and after.

    In a refreshed warehouse the rebuilt rows are validated, and the year's rejected rows are replaced too.
    """
    store = TableStore(spark, location)
    build = with_stored_orders(WarehouseBuild.of(spark, source), store)
    before = store.read(FACT_PRICE_GAP)
    in_year = col("order_date").between(date(year, 1, 1), date(year, 12, 31))
    build = build.replacing(
        order_header=build.extracts.read("order_header").where(in_year)
    )
    with scratch_tables(spark) as materializer:
        accepted, rejected = rebuilt(build, store, FACT_PRICE_GAP, materializer)
        in_other_year = ~year_of_key().eqNullSafe(year)
        tables = write_rejected(
            store, FACT_PRICE_GAP, lambda df: df.where(in_other_year), rejected
        )
        store.publish(
            tables
            | {
                FACT_PRICE_GAP: store.write_partitions(
                    FACT_PRICE_GAP, accepted, month_keys([year])
                )
            }
        )
    versions = union_all(
        fact.selectExpr("date_id", f"1 as rows_{suffix}", f"total_gap as gap_{suffix}")
        for suffix, fact in {
            "before": before,
            "after": store.read(FACT_PRICE_GAP),
        }.items()
    )
    return versions.groupBy(year_of_key().alias("year")).agg(
        *(count(name).alias(name) for name in ("rows_before", "rows_after")),
        *(exact_sum(name).alias(name) for name in ("gap_before", "gap_after")),
    )


def _with_stored_prices(build: WarehouseBuild, stored_gaps: DataFrame) -> DataFrame:
    """Join a build's lines to their stored list prices. Lines with the same order and product share one price."""
    prices = stored_gaps.select("order_id", "product_id", "list_price").distinct()
    lines = join_order_lines(get_headers_with_seller(build.extracts), build.extracts)
    return conform(
        join_skewed(lines, prices, ["order_id", "product_id"], "inner"), FACT_PRICE_GAP
    )


def restate_backdated_prices(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    closed_on: date = date(2014, 1, 1),
) -> DataFrame:
    """Restate the stored price gap of orders before `closed_on` using backdated prices recorded since that date.

    Returns the lines added, removed or repriced relative to the stored fact, so a second run returns none. Only
    products with a backdated price are repriced, and in a refreshed warehouse the corrected rows are validated. If
    the location has no price gap fact, it is first initialised with the closed orders, priced as of `closed_on`.
    """
    store = TableStore(spark, location)
    build = with_stored_orders(WarehouseBuild.of(spark, source), store)
    read = build.extracts.read
    recorded_before_close = col("recorded_at") < timestamp_literal(
        datetime.combine(closed_on, time())
    )
    closed_build = build.replacing(
        order_header=read("order_header").where(col("order_date") < closed_on)
    )
    if not store.has(FACT_PRICE_GAP):
        as_of_build = closed_build.replacing(
            price_history=read("price_history").where(recorded_before_close)
        )
        store.replace(FACT_PRICE_GAP, as_of_build.read(FACT_PRICE_GAP))

    backdated = read("price_history").where(
        ~recorded_before_close & (col("start_date") < closed_on)
    )
    products = KeySet.of(backdated.select("product_id"))
    gaps = products.matching(
        union_all(stored(store, FACT_PRICE_GAP)).where(
            col("date_id") < date_to_key(closed_on)
        )
    )
    with scratch_tables(spark) as materializer:
        lines = materializer(products.matching(read("order_line")))
        affected_build = closed_build.replacing(order_line=lines)
        old, new = (
            df.select("line_id", *FACT_PRICE_GAP.columns)
            for df in (
                _with_stored_prices(affected_build, gaps),
                affected_build.detail(FACT_PRICE_GAP),
            )
        )
        corrections = materialize(
            diff_rows(old, new, ["line_id"], compared=["list_price"])
        )
        corrected = corrections.selectExpr("coalesce(old, new) as line")
        keys = KeySet.of(corrected.select("line.order_id", "line.product_id"))
        if keys:
            restated = rebuilt(
                closed_build.replacing(order_line=keys.matching(lines)),
                store,
                FACT_PRICE_GAP,
                materializer,
            )
            store.publish(write_replaced(store, FACT_PRICE_GAP, keys, restated))
    return corrections.selectExpr(
        "line_id",
        "if(change_kind = 'changed', 'repriced', change_kind) as change_kind",
        "old.list_price as old_list_price",
        "new.list_price as new_list_price",
        "old.total_gap as old_total_gap",
        "new.total_gap as new_total_gap",
    )
