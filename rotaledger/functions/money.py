"""Exact decimal arithmetic for shares, totals and interest."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    greatest,
    lit,
    nullif,
    rint,
    when,
    zeroifnull,
)

from rotaledger.functions import ColumnLike, as_column

DAYS_PER_YEAR = 365

# A conservative bound on the relative error of a few floating-point operations.
_FLOAT_TOLERANCE = 1e-13

Rate = Decimal | float | str


def parse_rate(rate: Rate) -> Decimal:
    """Parse and validate an annual rate given as a fraction: 0.24 means 24%."""
    parsed = Decimal(str(rate))
    if not (parsed.is_finite() and 0 <= parsed < 10 and parsed == round(parsed, 6)):
        raise ValueError(
            f"a rate is a fraction from 0 to below 10 with six decimals, not {rate}"
        )
    return parsed


def percent_to_fraction(percentage: ColumnLike) -> Column:
    """Convert a percentage to a fraction. Unlike division, multiplication keeps the scale small."""
    return (as_column(percentage) * expr("0.01")).cast("decimal(5,4)")


def total(amount: ColumnLike, condition: ColumnLike | None = None) -> Column:
    """Sum `amount` over rows matching `condition`, returning 0 if there are no non-null values."""
    value = as_column(amount)
    if condition is not None:
        value = when(as_column(condition), value)
    return coalesce(F.sum(value), lit(0))


def net_total(
    amount: ColumnLike, deduction: ColumnLike, condition: ColumnLike | None = None
) -> Column:
    """Sum `amount - deduction` over matching rows, treating a null on either side as 0."""
    return total(
        zeroifnull(as_column(amount)) - zeroifnull(as_column(deduction)), condition
    )


def clamp_zero(amount: ColumnLike) -> Column:
    """Replace negative and null amounts with 0."""
    return greatest(as_column(amount), lit(0))


def cap_at(value: ColumnLike, cap: ColumnLike) -> Column:
    """Limit `value` to at most `cap`. Unlike `least`, this preserves null values."""
    value, cap = as_column(value), as_column(cap)
    return when(value > cap, cap).otherwise(value)


def simple_interest(
    principal: ColumnLike, rate: ColumnLike, days: ColumnLike, parts: ColumnLike = "1"
) -> Column:
    """Compute Actual/365 simple interest on `principal / parts`, or null if `parts` is 0.

    The result is the exact value rounded half up to cents. A much cheaper floating-point path is
    used when its error cannot reach a half-cent boundary, with decimal arithmetic as the fallback.
    """
    principal = as_column(principal).cast("decimal(20,6)")
    rate = as_column(rate).cast("decimal(7,6)")
    days = as_column(days)
    divisor = nullif(as_column(parts).cast("bigint"), lit(0)) * DAYS_PER_YEAR

    cents = principal.cast("double") * rate.cast("double") * days * 100 / divisor
    rounded_cents = rint(cents)
    is_float_safe = F.abs(cents - rounded_cents) + F.abs(cents) * _FLOAT_TOLERANCE < 0.5
    fast_result = rounded_cents.cast("bigint") * expr("0.01")
    exact_result = _divide_to_cents(
        principal * rate * days.cast("decimal(9,0)"), divisor
    )
    return when(is_float_safe, fast_result).otherwise(exact_result)


def _divide_to_cents(amount: Column, integer_divisor: Column) -> Column:
    """Divide and round to cents, truncating to three decimals first to avoid double rounding.

    Spark's `/` already rounds, which could move the result across a half-cent boundary.
    """
    thousandth = expr("0.001")
    return F.round(
        call_function("div", amount, integer_divisor * thousandth) * thousandth, 2
    )


def round_to_whole_units(amount: ColumnLike) -> Column:
    """Round half up to cents and then to whole units, as fees are billed: 3.496 gives 4."""
    return F.round(F.round(as_column(amount), 2))
