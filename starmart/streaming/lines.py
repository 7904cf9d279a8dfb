"""Streaming jobs over incoming order lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmart.operators.combine import union_all
from starmart.operators.keys import KeySet
from starmart.session import run_concurrently
from starmart.sources.folders import scratch_tables
from starmart.sources.spec import TableSpec, partition_by_month
from starmart.sources.store import Folders, TableStore, get_partition_values
from starmart.streaming.running import AVAILABLE_NOW, Pace, publish_batches
from starmart.warehouse import facts
from starmart.warehouse.build import Source, WarehouseBuild
from starmart.warehouse.schema import FACT_CURRENCY_SALES

DAILY_CURRENCY_SALES = TableSpec.of(
    "daily_currency_sales",
    "date_id int, currency_id string, line_count bigint, units bigint, currency_sales decimal(38,6)",
)
PRICE_GAP_ALERTS = TableSpec.of(
    "price_gap_alerts",
    "line_id bigint, order_id bigint, product_id bigint, seller_id bigint, list_price decimal(10,2), "
    "net_price decimal(10,2), total_gap decimal(22,2)",
)
ARRIVED_HEADERS = TableSpec.of(
    "arrived_headers",
    "order_id bigint, seller_id bigint, order_date date, recorded_at timestamp_ntz",
    partition_by_month("recorded_at"),
)
EARLY_LINES = TableSpec.of(
    "early_lines",
    "line_id bigint, order_id bigint, product_id bigint, recorded_at timestamp_ntz",
    partition_by_month("recorded_at"),
)
MATCHED_LINES = TableSpec.of(
    "matched_lines",
    "line_id bigint, order_id bigint, product_id bigint, seller_id bigint, order_date date, "
    "delay_seconds bigint",
)

_MATCH_WITHIN = "interval 24 hours"


def _restrict_build_to_batch(
    build: WarehouseBuild, lines_df: DataFrame
) -> WarehouseBuild:
    """Restrict the build to a batch of lines and their headers, to avoid shuffling unrelated headers."""
    headers_df = KeySet.of(lines_df.select("order_id")).matching(
        build.extracts.read("order_header")
    )
    return build.replacing(order_line=lines_df, order_header=headers_df)


def stream_currency_sales(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append incoming lines to the currency sales fact, and maintain its totals per order date and currency."""
    build = WarehouseBuild.of(spark, source)
    store = TableStore(spark, location)

    def write_batch(lines_df: DataFrame) -> dict[TableSpec, Folders]:
        new_folders = store.write(
            FACT_CURRENCY_SALES,
            _restrict_build_to_batch(build, lines_df).read(FACT_CURRENCY_SALES),
        )
        sales_df = store.read_folders(FACT_CURRENCY_SALES, new_folders).selectExpr(
            "date_id",
            "currency_id",
            "1 as line_count",
            "quantity as units",
            "amount as currency_sales",
        )
        by_date_and_currency = union_all(
            [store.read(DAILY_CURRENCY_SALES), sales_df]
        ).groupBy("date_id", "currency_id")
        totals_df = by_date_and_currency.agg(
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "units", "currency_sales")
            )
        )
        return {
            FACT_CURRENCY_SALES: store.compacted(FACT_CURRENCY_SALES) + new_folders,
            DAILY_CURRENCY_SALES: store.write(DAILY_CURRENCY_SALES, totals_df),
        }

    empty_tables = {FACT_CURRENCY_SALES: [], DAILY_CURRENCY_SALES: []}
    publish_batches(
        build.extracts,
        ["order_line"],
        store,
        "currency_sales_stream",
        lambda: empty_tables,
        write_batch,
        pace,
    )
    return store.read(DAILY_CURRENCY_SALES)


def stream_price_gap_alerts(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Store an alert for each incoming line that sells at half its list price or less.

    List price periods are computed once when the stream starts, then filtered to the products in each batch.
    """
    build = WarehouseBuild.of(spark, source)
    store = TableStore(spark, location)

    def write_batch(
        price_periods_df: DataFrame, lines_df: DataFrame
    ) -> dict[TableSpec, Folders]:
        extracts = _restrict_build_to_batch(build, lines_df).extracts
        prices_df = KeySet.of(lines_df.select("product_id")).matching(price_periods_df)
        gaps_df = facts.with_price_gap(
            facts.join_order_lines(facts.get_headers_with_seller(extracts), extracts),
            prices_df,
            build.settings,
        )
        alerts_df = gaps_df.where("list_price > 0 and net_price * 2 <= list_price")
        return {PRICE_GAP_ALERTS: store.write_compacted(PRICE_GAP_ALERTS, alerts_df)}

    with scratch_tables(spark) as materialize:
        batch_writer = partial(
            write_batch, materialize(facts.build_list_price_periods(build.extracts))
        )
        empty_tables = {PRICE_GAP_ALERTS: []}
        publish_batches(
            build.extracts,
            ["order_line"],
            store,
            "alert_stream",
            lambda: empty_tables,
            batch_writer,
            pace,
        )
    return store.read(PRICE_GAP_ALERTS)


def _match_lines_to_headers(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    joined_df = lines_df.join(
        headers_df.withColumnRenamed("recorded_at", "header_at"), "order_id"
    )
    within_window_df = joined_df.where(
        f"abs(recorded_at - header_at) <= {_MATCH_WITHIN}"
    )
    return within_window_df.withColumn(
        "delay_seconds", expr("bigint(recorded_at - header_at)")
    )


def write_matches(store: TableStore, arrivals: DataFrame) -> dict[TableSpec, Folders]:
    """Join a batch's lines and headers to each other and to stored records within the match window.

    An order has one header, so a line's outcome is final once that header is found. Only lines still
    missing their header are buffered.
    """
    headers_df = arrivals.where("line_id is null").select(ARRIVED_HEADERS.columns)
    lines_df = arrivals.where("line_id is not null").select(EARLY_LINES.columns)
    window_bounds_expr = f"explode(array(recorded_at - {_MATCH_WITHIN}, recorded_at + {_MATCH_WITHIN})) as recorded_at"
    months = get_partition_values(
        arrivals.selectExpr(window_bounds_expr), ARRIVED_HEADERS
    )
    order_keys = KeySet.of(arrivals.select("order_id"))
    known_headers_df = order_keys.matching(
        store.read(ARRIVED_HEADERS, months)
    ).unionByName(headers_df)
    matched_df = _match_lines_to_headers(lines_df, known_headers_df).unionByName(
        _match_lines_to_headers(
            order_keys.matching(store.read(EARLY_LINES, months)), headers_df
        )
    )
    writes = {
        MATCHED_LINES: partial(store.write_compacted, MATCHED_LINES, matched_df),
        ARRIVED_HEADERS: partial(store.write_compacted, ARRIVED_HEADERS, headers_df),
        EARLY_LINES: partial(
            store.write_compacted,
            EARLY_LINES,
            lines_df.join(known_headers_df, "order_id", "left_anti"),
        ),
    }
    return run_concurrently(store.spark, writes)


def stream_order_line_match(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join each line to its header if they were recorded at most 24 hours apart, regardless of arrival order."""
    extracts = WarehouseBuild.of(spark, source).extracts
    store = TableStore(spark, location)
    empty_tables = {MATCHED_LINES: [], ARRIVED_HEADERS: [], EARLY_LINES: []}
    source_tables = ["order_header", "order_line"]
    publish_batches(
        extracts,
        source_tables,
        store,
        "line_match_stream",
        lambda: empty_tables,
        partial(write_matches, store),
        pace,
    )
    return store.read(MATCHED_LINES)
