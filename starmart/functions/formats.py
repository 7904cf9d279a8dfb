"""Locale-independent display formats for ratios. Each rounds the exact value only once."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, when

from starmart.functions.money import rounded_quotient


def as_percent(numerator: str, denominator: str) -> Column:
    """Format a ratio as a percentage, e.g. '7.50%'."""
    percent = (rounded_quotient(numerator, denominator, 4) * 100).cast("decimal(38,2)")
    return concat(percent.cast("string"), lit("%"))


def as_rate(numerator: str, denominator: str) -> Column:
    """Format a ratio with four decimal places, e.g. '1204.5000'."""
    return rounded_quotient(numerator, denominator, 4).cast("string")


def as_currency(numerator: str, denominator: str) -> Column:
    """Format a ratio as a dollar amount, e.g. '$1,234.50' or '-$0.75'."""
    amount = rounded_quotient(numerator, denominator, 2)
    return concat(
        when(amount < 0, "-$").otherwise("$"), format_number(F.abs(amount), 2)
    )
