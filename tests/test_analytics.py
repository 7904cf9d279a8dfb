"""Test approximate aggregates against exact results and evaluate models on held-out data."""

from collections import Counter, defaultdict
from itertools import combinations
from math import ceil, isfinite, log, sqrt
from random import Random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import expr

from starmart.analytics.baskets import frequent_product_sets
from starmart.analytics.demand import territory_order_forecast
from starmart.analytics.estimates import (
    SALES_SAMPLE,
    approx_distinct_rollup,
    approx_gap_quantiles,
    approx_heavy_products,
    sampled_sales_estimate,
)
from starmart.analytics.gap_change import REMAINDER, price_gap_drivers
from starmart.analytics.risk import order_failure_risk
from starmart.analytics.segments import (
    SELLER_SEGMENTS,
    segment_sellers,
    seller_pricing_segments,
)
from starmart.sources.extracts import Extracts
from starmart.sources.store import TableStore
from starmart.warehouse.build import WarehouseBuild
from tests import made_up
from tests.comparing import assert_same_rows, query_reference_rows, collect_rows
from tests.made_up import create_df


@pytest.fixture(params=["large", "odd", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    exact = query_reference_rows(
        tables,
        "described_gaps",
        """SELECT 2 - bit_count(grouping(year, color)), year, color, count(*), count(DISTINCT order_id),
            count(DISTINCT product_id), count(DISTINCT seller_id)
        FROM {} GROUP BY ROLLUP (year, color) HAVING count(*) > 0""",
    )
    estimated = {
        row[:4]: row[4:] for row in collect_rows(approx_distinct_rollup(spark, tables))
    }
    assert estimated.keys() == {row[:4] for row in exact}
    for row in exact:
        assert estimated[row[:4]] == pytest.approx(row[4:], rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_tolerance(spark, tables):
    exact = query_reference_rows(
        tables,
        "described_gaps",
        "SELECT production_type, year, list(unit_gap) FROM {} WHERE unit_gap IS NOT NULL GROUP BY ALL",
    )
    estimated = {
        row[:2]: row[2:] for row in collect_rows(approx_gap_quantiles(spark, tables))
    }
    assert len(estimated) == len(exact)
    for *group_key, gaps in exact:
        count, *quantiles = estimated[tuple(group_key)]
        assert count == len(gaps) and quantiles == sorted(quantiles)
        for q, value in zip([0.1, 0.5, 0.9, 0.99], quantiles, strict=True):
            min_rank = sum(gap < value for gap in gaps) + 1
            max_rank = sum(gap <= value for gap in gaps)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * count <= max_rank + tolerance
            )


def assert_heavy_products(rows, counts):
    total = counts.total()
    estimates = {product: estimate for product, estimate, _ in rows}
    assert len(estimates) == len(rows) and all(row[2] == total for row in rows)
    assert {
        product for product, count in counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for product, estimate in estimates.items():
        assert (
            counts[product] >= 0.004 * total
            and abs(estimate - counts[product]) <= 0.001 * total
        )


def test_finds_all_heavy_hitters(spark, tables):
    lines = collect_rows(
        Extracts(spark, tables).read("order_line").select("product_id")
    )
    assert_heavy_products(
        collect_rows(approx_heavy_products(spark, tables)),
        Counter(line[0] for line in lines),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, empty):
    product_expr = "case when id % 200 = 0 then -1 when id % 260 = 1 then -2 else id end as product_id"
    lines_df = spark.range(260_000, numPartitions=3).selectExpr(product_expr)
    result_df = approx_heavy_products(
        spark, WarehouseBuild.of(spark, empty).replacing(order_line=lines_df)
    )
    assert_heavy_products(
        collect_rows(result_df), Counter(line[0] for line in collect_rows(lines_df))
    )


def test_sales_sample_meets_size_and_error_bounds(spark, tables, location):
    exact = query_reference_rows(
        tables,
        "fact_currency_sales",
        "SELECT currency_id, count(*), sum(amount), stddev(amount) FROM {} WHERE amount IS NOT NULL GROUP BY ALL",
    )
    estimated = {
        row[0]: row[1:]
        for row in collect_rows(sampled_sales_estimate(spark, tables, location))
    }
    assert len(estimated) == len(exact)
    for currency, n, total, stddev in exact:
        sample_size = min(n, max(1000, ceil(n / 10)))
        tolerance = 6 * n * (stddev or 0) * sqrt((1 - sample_size / n) / sample_size)
        assert estimated[currency] == (
            n,
            sample_size,
            pytest.approx(float(total), rel=1e-12, abs=tolerance),
        )
    weights_df = (
        TableStore(spark, location)
        .read(SALES_SAMPLE)
        .groupBy("currency_id")
        .sum("weight")
    )
    assert_same_rows(weights_df, [(currency, float(n)) for currency, n, *_ in exact])


def test_frequent_itemsets_match_brute_force_counts(spark, tmp_path):
    rng = Random(4)
    baskets = [
        rng.choices([1, 1, 2, 2, 3, 10, 2**40, 100 + order], k=rng.randint(1, 8))
        for order in range(300)
    ]
    lines = [
        {"order_id": order, "product_id": item}
        for order, basket in enumerate(baskets)
        for item in basket
    ]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, 7)
        for subset in combinations(sorted(set(basket)), size)
    )
    expected = [
        (",".join(map(str, ids)), len(ids), n, n / 300)
        for ids, n in counts.items()
        if n >= 20
    ]
    assert max(row[1] for row in expected) >= 4
    assert_same_rows(
        frequent_product_sets(spark, made_up.write_tables(tmp_path, order_line=lines)),
        expected,
    )


def test_risk_model_beats_base_rate_without_label_leakage(spark, medium):
    build = WarehouseBuild.of(spark, medium)
    headers_df = build.extracts.read("order_header")
    train_df = headers_df.where("order_date < '2014-01-01' and status in (4, 5, 6)")
    base_rate = train_df.selectExpr("avg(int(status != 5))").first()[0]
    scored = collect_rows(order_failure_risk(spark, medium))
    labeled = [(failed, risk) for _, failed, risk in scored if failed is not None]

    def log_loss(predictions):
        return -mean(log(risk if failed else 1 - risk) for failed, risk in predictions)

    assert log_loss(labeled) < 0.97 * log_loss(
        (failed, base_rate) for failed, _ in labeled
    )
    masked_df = headers_df.withColumn(
        "status", expr("if(order_date < '2014-01-01', status, 6)")
    )
    rescored_df = order_failure_risk(
        spark, build.replacing(order_header=masked_df)
    ).drop("failed")
    assert dict(collect_rows(rescored_df)) == pytest.approx(
        {order: risk for order, _, risk in scored}, rel=1e-9
    )


@pytest.mark.parametrize("earlier_statuses", [[], [5] * 50, [6] * 50, [4, 5, None, 9]])
def test_risk_is_valid_probability_with_degenerate_training_data(
    spark, tmp_path, earlier_statuses
):
    headers = [
        (key, "2013-12-31", None, status)
        for key, status in enumerate(earlier_statuses, start=10)
    ]
    totals = [None, "-5", "99999999", "999999999999999"]
    headers += [
        (key, "2014-01-01", 1, 3 + key, True, 1, total)
        for key, total in enumerate(totals)
    ]
    scored = sorted(
        collect_rows(
            order_failure_risk(
                spark, made_up.write_tables(tmp_path, order_header=headers)
            )
        )
    )
    assert [row[:2] for row in scored] == [(0, None), (1, True), (2, False), (3, True)]
    assert all(0 < risk < 1 for *_, risk in scored)


def test_segments_are_compact_and_centroids_are_stored(spark, tables, location):
    segmented_df = seller_pricing_segments(spark, tables, location)
    features_sql = """SELECT seller_id, sum(unit_gap) / sum(list_price), avg(quantity)
        FROM {} WHERE list_price > 0 AND unit_gap IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        segmented_df.drop("segment"),
        query_reference_rows(tables, "fact_price_gap", features_sql),
    )
    stored_df = TableStore(spark, location).read(SELLER_SEGMENTS)
    if not (sellers := collect_rows(segmented_df)):
        assert stored_df.isEmpty()
        return
    points = np.array([row[1:3] for row in sellers])
    segments = np.array([row[3] for row in sellers])
    assert set(segments) == {1, 2, 3, 4}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    distances = (((points[:, None] - centroids) / points.std(axis=0)) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), segments - 1]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.5 * points.size
    expected = [
        (n + 1, (segments == n + 1).sum(), *centroids[n], *points.std(axis=0))
        for n in range(4)
    ]
    assert_same_rows(stored_df, expected)


@pytest.mark.parametrize(
    "ratios", [[0.5], [0.0, 1.0, 2.0], [0.0] * 500 + [1e-7, 1e-3, 1e3]]
)
def test_assigns_one_segment_per_distinct_feature_vector(spark, ratios):
    sellers_df = create_df(
        spark,
        "gap_ratio double, mean_quantity double",
        [(ratio, 2.0) for ratio in ratios],
    )
    result_df = segment_sellers(sellers_df, 4).select("segment", "gap_ratio").distinct()
    assert_same_rows(result_df, enumerate(sorted(set(ratios)), start=1))


@pytest.mark.parametrize("size", ["medium", "large"])
def test_forecast_beats_prior_year_baseline_without_leakage(spark, request, size):
    build = WarehouseBuild.of(spark, request.getfixturevalue(size))
    rows = collect_rows(territory_order_forecast(spark, build))
    forecast_error = sum(abs(forecast - actual) for *_, actual, _, forecast in rows)
    assert forecast_error < 0.8 * sum(
        abs(prior - actual) for *_, actual, prior, _ in rows
    )
    train_build = build.replacing(
        order_header=build.extracts.read("order_header").where(
            "order_date < '2014-01-01'"
        )
    )
    assert_same_rows(
        territory_order_forecast(spark, train_build),
        [(*row[:2], 0, *row[3:]) for row in rows],
    )


def test_forecast_tracks_level_shift_unless_spikes_are_clipped(spark, tmp_path):
    months = [
        f"{year}-{month:02d}-01"
        for year in (2011, 2012, 2013)
        for month in range(1, 13)
    ]

    def forecast_total(recent_monthly_orders, **options):
        order_dates = [
            day
            for day in months
            for _ in range(recent_monthly_orders if day >= "2013-09" else 10)
        ]
        headers = [(key, day, 1) for key, day in enumerate(order_dates)]
        source_dir = tmp_path / f"{recent_monthly_orders}-{len(options)}"
        source = made_up.write_tables(
            source_dir, **made_up.SAMPLE_TABLES | {"order_header": headers}
        )
        return sum(
            row[-1]
            for row in collect_rows(territory_order_forecast(spark, source, **options))
        )

    assert (
        60
        < forecast_total(30, spike_limit=1.25)
        < forecast_total(20)
        < forecast_total(30)
    )


def test_clipped_forecast_is_robust_to_single_day_spike(spark, medium):
    build = WarehouseBuild.of(spark, medium)
    skewed_date = expr("if(order_id % 3 = 0, date'2013-03-03', order_date)")
    spiked = build.replacing(
        order_header=build.extracts.read("order_header").withColumn(
            "order_date", skewed_date
        )
    )
    rows = collect_rows(territory_order_forecast(spark, spiked, spike_limit=1.25))
    assert sum(row[4] for row in rows) == pytest.approx(
        sum(row[2] for row in rows), rel=0.15
    )


def test_forecast_covers_territories_with_history_and_is_non_negative(spark, tmp_path):
    orders = [("2011-03-01", 1)] * 90 + [
        ("2013-02-01", 99),
        ("2014-02-01", 99),
        ("2014-02-02", 2),
    ]
    headers = [(key, day, seller) for key, (day, seller) in enumerate(orders)]
    source = made_up.write_tables(
        tmp_path, **made_up.SAMPLE_TABLES | {"order_header": headers}
    )
    forecast_df = territory_order_forecast(spark, source)
    counts = defaultdict(int, {(None, 201402): 1})
    cells = [
        (territory, month) for territory in (1, None) for month in range(201401, 201407)
    ]
    assert_same_rows(
        forecast_df.drop("forecast_orders"),
        [(*cell, counts[cell], counts[cell]) for cell in cells],
    )
    assert all(isfinite(row[-1]) and row[-1] >= 0 for row in collect_rows(forecast_df))


def test_injected_gap_driver_ranks_first(spark, tmp_path):
    """Sales are identical across sellers and years, except for one large discount in the second year."""
    headers = [
        (year * 10 + seller, f"{year}-05-01", seller, 5)
        for year in (2012, 2013)
        for seller in (1, 2)
    ]
    sales = [(order, product) for order, *_ in headers for product in (1, 2)] * 10
    lines = [
        (
            key,
            order,
            product,
            1,
            {1: "99", 2: "49"}[product],
            "0.5" if (order, product) == (20132, 1) else "0",
        )
        for key, (order, product) in enumerate(sales)
    ]
    tables = made_up.SAMPLE_TABLES | {
        "order_header": headers,
        "order_line": lines,
        "price_history": [],
    }
    source = made_up.write_tables(tmp_path, **tables)
    drivers_df = price_gap_drivers(
        spark, source, attributes=["color", "territory_name", "status"]
    )
    assert_same_rows(
        drivers_df.select(
            "place",
            "segment",
            "gap_change",
            "share_of_change",
            "share_of_lines",
            "pricing_effect",
        ),
        [
            (1, "color = Negro and territory_name = Francia", 495, 1.0, 0.25, 495.0),
            (2, REMAINDER, 0, 0.0, 0.75, 0.0),
        ],
    )


def test_reports_gap_driver_covering_under_one_percent_of_lines(spark, tmp_path):
    headers = [(year, f"{year}-05-01", 1, 5) for year in (2012, 2013)]
    lines = [(key, 2012 + key % 2, 1, 1, "99", "0") for key in range(400)] + [
        (400, 2013, 2, 100, "50", "0.9")
    ]
    tables = made_up.SAMPLE_TABLES | {
        "order_header": headers,
        "order_line": lines,
        "price_history": [],
    }
    source = made_up.write_tables(tmp_path, **tables)
    drivers_df = price_gap_drivers(spark, source, attributes=["color", "status"])
    assert_same_rows(
        drivers_df.select("segment", "gap_change"),
        [("color = Rojo", 4500), (REMAINDER, 0)],
    )


@pytest.mark.parametrize("tables", ["odd", "empty"], indirect=True)
def test_gap_drivers_and_remainder_sum_to_total_change(spark, tables):
    totals_sql = """SELECT count(*), coalesce(sum(if(year = 2013, total_gap, -total_gap)), 0)
        FROM {} WHERE year IN (2012, 2013)"""
    rows = price_gap_drivers(spark, tables).collect()
    assert [row.place for row in rows] == list(range(1, len(rows) + 1))
    totals = (
        sum(row.lines_before + row.lines_after for row in rows),
        sum(row.gap_change for row in rows),
    )
    assert [totals] == query_reference_rows(tables, "described_gaps", totals_sql)
