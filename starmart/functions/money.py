"""Exact arithmetic on monetary amounts. Ties always round away from zero (HALF_UP)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, try_mod, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def net_price(price: str, discount: str) -> Column:
    """Apply a fractional discount to a price, rounding to the four decimal places used for money values."""
    return expr(f"cast({price} * (1 - {discount}) as decimal(28,4))")


def local_amount(amount: str, currency: str, base_currency: str) -> Column:
    """Return the amount if it is in the base currency, otherwise null."""
    return when(col(currency) == base_currency, col(amount))


def foreign_amount(amount: str, currency: str, base_currency: str) -> Column:
    """Return the amount if it is in a non-base currency, otherwise null.

    A null currency is neither local nor foreign.
    """
    return when(col(currency) != base_currency, col(amount))


def exact_sum(amount: Column | str, scale: int = 2) -> Column:
    """Sum at the maximum decimal precision to avoid overflow on large inputs."""
    return F.sum(_to_column(amount).cast(f"decimal(38,{scale})"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two exact totals as doubles, returning null if either is null or the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_quotient(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Divide two numbers with up to six decimal places, rounding the exact quotient once to `scale` places.

    Decimal division first rounds to its own result scale, so double rounding could push a value just below
    a tie upward. Subtracting the remainder before dividing keeps the division exact.
    """
    scaled_numerator, scaled_denominator = (
        (_to_column(operand).cast("decimal(30,6)") * 1_000_000).cast("decimal(30,0)")
        for operand in (numerator, denominator)
    )
    dividend = F.abs(scaled_numerator) * (2 * 10**scale) + F.abs(scaled_denominator)
    divisor = F.abs(scaled_denominator) * 2
    abs_quotient = try_divide(dividend - try_mod(dividend, divisor), divisor).cast(
        "decimal(28,0)"
    )
    signed_quotient = when(
        (scaled_numerator < 0) != (scaled_denominator < 0), -abs_quotient
    ).otherwise(abs_quotient)
    return (signed_quotient / 10**scale).cast(f"decimal(38,{scale})")
