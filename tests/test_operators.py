"""Test the generic operators against brute-force Python implementations."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql.functions import ceil, lit

from starmart.functions.dates import Calendar
from starmart.operators import constraints, sliced
from starmart.operators.asof import join_asof
from starmart.operators.components import connected_components
from starmart.operators.conform import conform, inline_rows
from starmart.operators.constraints import Screening
from starmart.operators.diff import diff_rows
from starmart.operators.latest import latest_per_key
from starmart.operators.lookups import Lookup, flatten_snowflake
from starmart.operators.sampling import stratified_sample
from starmart.operators.totals import distinct_rollup, fill_gaps
from starmart.sources.spec import Field, TableSpec
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import create_df


@pytest.mark.parametrize("first_year", [2011, 1950])
def test_asof_join_matches_latest_version_regardless_of_calendar_range(
    spark, first_year
):
    rng = Random(5)

    def random_date():
        return rng.choice(
            [date(2010, 6, 1) + timedelta(rng.randrange(0, 1900, 61))] * 9 + [None]
        )

    history = [
        (rng.choice([1, 1, 1, 2, 3, None]), random_date(), rng.choice([1, 2, 3, None]))
        for _ in range(90)
    ]
    history += [
        (3, date(2011, 1, 1) + timedelta(days), days) for days in range(1, 1400, 4)
    ]
    history += [(5, date(1700, 1, 1), 7), (5, date(9999, 12, 31), 8)]
    events = [
        (event_id, rng.choice([1, 1, 2, 3, 4, 5, None]), random_date())
        for event_id in range(400)
    ]

    def get_version_as_of(key, at):
        versions = [
            (start, value)
            for k, start, value in history
            if key and k == key and at and start and start <= at
        ]
        return max(
            versions,
            key=lambda version: (version[0], version[1] or 0),
            default=(None, None),
        )

    joined_df = join_asof(
        create_df(spark, "number int, k int, at date", events),
        create_df(spark, "k int, start date, value int", history),
        keys=["k"],
        at="at",
        start="start",
        value="value",
        span=Calendar(date(first_year, 1, 1), date(first_year + 3, 12, 31)),
    )
    assert_same_rows(
        joined_df, [(*event, *get_version_as_of(*event[1:])) for event in events]
    )


def test_latest_per_key_ranks_nulls_last_and_deduplicates(spark):
    df = create_df(
        spark,
        "k int, t int, v int",
        [(1, 1, 9), (1, 2, None), (1, 2, 3), (1, 2, 3), (None, 1, None)],
    )
    assert_same_rows(
        latest_per_key(df, ["k"], ["t", "v"]), [(1, 2, 3), (None, 1, None)]
    )


@pytest.mark.parametrize("keys", [["k"], []])
def test_sliced_windows_match_unsliced_windows(spark, keys):
    rng = Random(3)
    rows = [
        (rng.choice([None, None, 5, 5, 5, rng.randint(1, 60)]), t, rng.randint(-9, 9))
        for t in range(500)
    ]
    groups = defaultdict(list)
    for row in rows:
        if row[1] % 100 < 40:
            groups[row[0] if keys else ()].append(row)
    expected = []
    for group in groups.values():
        values = [value for _, _, value in group]
        window_rows = zip(
            group,
            accumulate(values),
            [None, *values],
            [*values[1:], None],
            strict=False,
        )
        expected += [
            (*row, row_num, sum(values), *rest)
            for row_num, (row, *rest) in enumerate(window_rows, start=1)
        ]

    sliced_rows = sliced.SlicedRows.cut(
        create_df(spark, "k int, t int, v int", rows), keys, ["t"], slices=30
    )
    assert max(Counter(collect_rows(sliced_rows.marked.select("_slice"))).values()) < 50
    # The filter empties entire slices, so window state must carry over across them.
    windowed = sliced_rows.where("t % 100 < 40").with_columns(
        number=sliced.row_number(),
        total=sliced.total("v"),
        so_far=sliced.running_sum("v"),
        before=sliced.lag_value("v"),
        after=sliced.lead_value("v"),
    )
    assert_same_rows(windowed.rows, expected)


def test_sliced_rank_assigns_same_rank_to_ties(spark):
    values = [Random(seed).randint(1, 25) for seed in range(200)]
    sliced_rows = sliced.SlicedRows.cut(
        create_df(spark, "v int", [(value,) for value in values]), [], ["v"], slices=7
    )
    expected = [(value, 1 + sum(other < value for other in values)) for value in values]
    assert_same_rows(sliced_rows.with_columns(rank=sliced.rank()).rows, expected)


@pytest.mark.parametrize("edges_at_once", [40, 10**6])
def test_connected_components_handles_long_chains_and_star_graphs(
    spark, session_conf, edges_at_once
):
    session_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng = Random(2)
    chain = rng.sample(range(1000), 150)
    star = list(range(2000, 2100))
    cycle = [-(2**63), -5, 2**63 - 1]
    edges = [
        *pairwise(chain),
        *((star[50], leaf) for leaf in star),
        *pairwise(cycle + cycle),
        (5000, 5000),
        (None, 1),
    ]
    labels_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), "a", "b", edges_at_once
    )
    components = defaultdict(list)
    for node, component in collect_rows(labels_df):
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, cycle])
    )


def test_stratified_sample_is_exact_uniform_and_deterministic(spark):
    df = spark.range(300_003).selectExpr(
        "id", "case when id < 300000 then 'hot' end as stratum"
    )

    def draw_sample(source_df, seed):
        return collect_rows(
            stratified_sample(source_df, "stratum", "id", lambda n: ceil(n / 7), seed)
        )

    sample = draw_sample(df, seed=1)
    assert Counter(row[1:] for row in sample) == {
        ("hot", 300_000, 300_000 / 42_858): 42_858,
        (None, 3, 3.0): 1,
    }
    decile_counts = Counter(row[0] // 30_000 for row in sample if row[1])
    assert all(abs(count - 4286) < 300 for count in decile_counts.values())
    assert (
        set(draw_sample(df.repartition(3), seed=1))
        == set(sample)
        != set(draw_sample(df, seed=2))
    )


def test_diff_uses_null_safe_equality(spark):
    old_df = create_df(
        spark, "k int, a int, b int", [(1, None, 1), (2, None, 1), (3, None, None)]
    )
    new_df = create_df(
        spark, "k int, a int, b int", [(1, None, 1), (2, 5, None), (4, None, None)]
    )
    diff_df = diff_rows(old_df, new_df, ["k"]).select(
        "k", "change_kind", "changed_columns"
    )
    assert_same_rows(
        diff_df, [(2, "changed", "a,b"), (3, "removed", None), (4, "added", None)]
    )


def test_distinct_rollup_distinguishes_null_keys_from_totals(spark):
    df = create_df(
        spark,
        "y int, q int, a int, b int",
        [(1, 1, 7, 7), (1, 2, 7, 8), (None, None, 9, None)] * 2,
    )
    assert_same_rows(
        distinct_rollup(df, ["y", "q"], {"a_count": "a", "b_count": "b"}),
        [
            (0, None, None, 2, 2),
            (1, 1, None, 1, 2),
            (1, None, None, 1, 0),
            (2, 1, 1, 1, 1),
            (2, 1, 2, 1, 1),
            (2, None, None, 1, 0),
        ],
    )


def test_series_gaps_are_filled_with_zero(spark):
    df = create_df(
        spark, "k int, step int, v int", [(None, 1, 5), (None, 2, None), (7, 9, 5)]
    )
    assert_same_rows(
        fill_gaps(df, ["k"], "step", [1, 2, 3], "v"),
        [(None, 1, 5), (None, 2, 0), (None, 3, 0)],
    )


def test_flatten_snowflake_prunes_unused_lookups(spark):
    tables = {
        "city": create_df(spark, "id int, up int", [(1, 10)]),
        "state": create_df(spark, "id int, n string", [(10, "N")]),
    }
    lookups = [
        Lookup("unread", "k", "id", {"unwanted": "n"}),
        Lookup("city", "k", "id", {"state_id": "up"}),
        Lookup("state", "state_id", "id", {"state": "n"}, on_miss=lambda: lit("?")),
    ]
    flat_df = flatten_snowflake(
        create_df(spark, "k int", [(1,), (2,), (None,)]),
        lookups,
        tables.__getitem__,
        ["state"],
    )
    assert_same_rows(flat_df, [(1, 10, "N"), (2, None, "?"), (None, None, "?")])


PARCEL = TableSpec(
    "parcel",
    (
        Field("parcel_id", "bigint"),
        Field("depot_id", "bigint", parent="depot"),
        Field("label", "string", max_length=3, required=True),
        Field("fee", "decimal(4,2)"),
        Field("double_fee", "decimal(5,2)", formula="fee * 2"),
    ),
    primary_key=("parcel_id",),
)


def test_reports_first_constraint_violation_per_row(spark):
    cases = [
        ((1, 1, "𝒳𝒳𝒳", "99.994"), None),
        ((2, None, "", None), None),
        ((3, 1, None, "1"), "null.label"),
        ((4, 1, "abc ", "1"), "too_long.label"),
        ((5, 1, "a", "99.995"), "overflow.fee"),
        ((6, 1, "a", "1"), "broken_key.primary"),
        ((6, 2, "a", "1"), "broken_key.primary"),
        ((None, 1, "a", "1"), "broken_key.primary"),
        ((7, 2, "a", "1"), "orphan.depot_id"),
    ]
    df = create_df(
        spark,
        "parcel_id int, depot_id int, label string, fee decimal(19,4)",
        [row for row, _ in cases],
    )
    validation = (
        Screening(
            conform(df, PARCEL),
            constraints.not_null_rules(PARCEL) | constraints.overflow_rules(PARCEL),
        )
        .with_broken_keys(
            constraints.find_primary_key_violations(df, ["parcel_id"]).drop("row_count")
        )
        .with_parent_keys(create_df(spark, "depot_id bigint", [(1,)]))
    )
    result_df = validation.rows.select("parcel_id", validation.first_problem())
    assert_same_rows(result_df, [(row[0], violation) for row, violation in cases])


def test_computed_columns_use_rounded_values(spark):
    df = create_df(
        spark,
        "parcel_id int, depot_id int, label string, fee decimal(19,4)",
        [(1, 1, "a", "-1.005")],
    )
    assert_same_rows(
        conform(df, PARCEL).selectExpr("string(fee)", "string(double_fee)"),
        [("-1.01", "-2.02")],
    )


def test_inline_rows_defaults_to_null_and_preserves_special_characters(spark):
    df = inline_rows(
        spark, PARCEL, [{"parcel_id": 2**40, "label": "'\"\\ñ"}, {"fee": 0}]
    )
    assert_same_rows(
        df, [(2**40, None, "'\"\\ñ", None, None), (None, None, None, 0, None)]
    )


def test_dependency_check_counts_null_attribute_as_distinct_value(spark):
    df = create_df(
        spark,
        "k string, v int",
        [("a", 1), ("a", 1), ("a", None), ("b", 1), (None, 1), (None, 2)],
    )
    assert_same_rows(
        constraints.find_dependency_violations(df, "k", "v"), [("a", 2, 3)]
    )
