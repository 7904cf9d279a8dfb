from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql.functions import array

from starmart.errors import InvalidRequest
from starmart.functions import dates, formats, labels, money
from tests.made_up import create_df


def evaluate(spark, expression, schema, *rows):
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


def test_recode_ignores_only_trailing_spaces(spark):
    values = [("Red",), ("Red  ",), (" Red",), ("red",), ("Red\t",), (None,)]
    with_passthrough = evaluate(
        spark, labels.recode_or_keep("v", {"Red": "Rojo"}), "v string", *values
    )
    with_default = evaluate(
        spark, labels.recode_or_default("v", {"Red": "Rojo"}, "?"), "v string", *values
    )
    assert with_passthrough == ["Rojo", "Rojo", " Red", "red", "Red\t", None]
    assert with_default == ["Rojo", "Rojo", "?", "?", "?", "?"]


def test_recode_with_empty_mapping_preserves_values(spark):
    assert evaluate(
        spark, labels.recode_or_keep("v", {}), "v string", ("Red",), (None,)
    ) == ["Red", None]


def test_out_of_range_codes_use_default_label(spark):
    codes = [(1,), (2,), (0,), (3,), (-(2**31),), (None,)]
    assert evaluate(
        spark, labels.code_label("v", ["a", "b"], "?"), "v int", *codes
    ) == list("ab????")


def test_null_flag_is_treated_as_false(spark):
    assert evaluate(
        spark, labels.flag_label("v", "y", "n"), "v boolean", (True,), (False,), (None,)
    ) == list("ynn")


def test_default_if_blank_replaces_null_empty_and_space_only_values(spark):
    values = [(None,), ("",), ("  ",), ("\t",), ("L ",)]
    assert evaluate(spark, labels.default_if_blank("v", "?"), "v string", *values) == [
        "?",
        "?",
        "?",
        "\t",
        "L ",
    ]


def test_full_name_is_null_if_either_part_is_null(spark):
    names = [("Ada", "Pine"), (None, "Pine"), ("Ada", None)]
    assert evaluate(
        spark, labels.full_name("a", "b"), "a string, b string", *names
    ) == ["Ada Pine", None, None]


def test_net_price_rounds_half_up_to_four_decimals(spark):
    lines = [("1.0005", "0.5"), ("-1.0005", "0.5"), ("9", "1"), ("9", None)]
    actual = evaluate(
        spark, money.net_price("p", "d"), "p decimal(19,4), d decimal(10,4)", *lines
    )
    assert actual == [Decimal("0.5003"), Decimal("-0.5003"), 0, None]


def test_null_currency_is_neither_local_nor_foreign(spark):
    amounts = array(
        money.local_amount("a", "c", "USD"), money.foreign_amount("a", "c", "USD")
    )
    actual = evaluate(
        spark, amounts, "a int, c string", (1, "USD"), (2, "usd"), (3, None)
    )
    assert actual == [[1, None], [None, 2], [None, None]]


def test_ratio_is_null_for_zero_divisor_or_null_operand(spark):
    actual = evaluate(
        spark,
        money.ratio("a", "b"),
        "a int, b int",
        (1, 4),
        (1, 0),
        (1, None),
        (None, 4),
    )
    assert actual == [0.25, None, None, None]


@pytest.mark.parametrize("digits", [2, 4])
def test_rounded_quotient_matches_exact_arithmetic(spark, digits):
    rng = Random(digits)
    just_under_half = (Decimal(5 * 10 ** (11 - digits)) - Decimal("0.0001"), 10**12)
    pairs = [
        (Decimal(rng.randint(-(10**9), 10**9)) / 10**4, rng.choice([-3, 2, 8, 97]))
        for _ in range(300)
    ]
    pairs += [just_under_half, (Decimal(10**22), 3)]
    with localcontext(prec=60):
        expected = [
            (num / denom).quantize(Decimal(10) ** -digits, ROUND_HALF_UP)
            for num, denom in pairs
        ]
    quotient = money.rounded_quotient("a", "b", digits)
    assert evaluate(spark, quotient, "a decimal(38,4), b bigint", *pairs) == expected


@pytest.mark.parametrize(
    ("display", "expected"),
    [
        (formats.as_percent, ["123450.00%", "-75.00%", "0.00%", "12.50%", None, None]),
        (formats.as_rate, ["1234.5000", "-0.7500", "0.0000", "0.1250", None, None]),
        (formats.as_currency, ["$1,234.50", "-$0.75", "$0.00", "$0.13", None, None]),
    ],
)
def test_display_formats(spark, display, expected):
    operands = [(2469, 2), (-3, 4), (-1, 10**6), (1, 8), (1, 0), (None, 1)]
    assert (
        evaluate(spark, display("a", "b"), "a bigint, b bigint", *operands) == expected
    )


def test_builds_date_keys_and_extracts_date_parts(spark):
    assert evaluate(spark, dates.date_key("d"), "d date", ("2012-02-29",), (None,)) == [
        20120229,
        None,
    ]
    calendar = dates.Calendar(date(2011, 3, 1), date(2012, 2, 29))
    date_parts = array(dates.month_of_key(), dates.year_of_key(), calendar.year_of())
    actual = evaluate(spark, date_parts, "date_id int", (20120229,), (20120301,))
    assert actual == [[201202, 2012, 2012], [201203, 2012, None]]


def test_timestamp_ntz_is_preserved_in_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2014, 10, 19, 0, 30)
    timestamps = array(dates.hour_start("t"), dates.timestamp_literal(dst_gap_time))
    assert evaluate(spark, timestamps, "t timestamp_ntz", (dst_gap_time,)) == [
        [datetime(2014, 10, 19), dst_gap_time]
    ]


def test_calendar_rejects_end_before_start():
    with pytest.raises(InvalidRequest):
        dates.Calendar(date(2012, 1, 2), date(2012, 1, 1))
