"""Exact monetary arithmetic: revenue, rounding, shares and growth.

Amounts use decimal types throughout, so totals and ties never depend on row order.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    expr,
    lit,
    signum,
    try_divide,
    try_mod,
)

from tallyboard.functions.columns import ColumnOrName, as_column

MONEY = "decimal(28,2)"
AMOUNT_COLUMNS = ("quantity_ordered", "price_each")

_SPLIT_BITS = 24


def line_revenue(
    quantity: ColumnOrName = "quantity_ordered", price: ColumnOrName = "price_each"
) -> Column:
    """Multiply quantity by unit price, returning null if either is null."""
    return as_column(quantity) * as_column(price)


def has_positive_revenue() -> Column:
    """Test whether an order line has positive revenue, which excludes returns and free items."""
    quantity = col("quantity_ordered")
    price = col("price_each")
    return ((quantity > 0) & (price > 0)) | ((quantity < 0) & (price < 0))


def total_revenue(where: str | None = None) -> Column:
    """Return a faster equivalent of ``sum(line_revenue())`` for the declared column types.

    Spark stores a decimal sum of this precision as bytes and rebuilds a ``BigDecimal`` for every
    row. Summing integer cents is much cheaper, but one order line can need 71 bits, so the low 24
    bits and the high bits are summed as two longs and combined once per group. The result is
    exact for groups of up to 5e11 rows and 1e24 dollars.

    ``where`` names a boolean column that filters the rows to aggregate.
    """
    radix = 1 << _SPLIT_BITS
    cents = "cast(rint(cast(price_each as double) * 100) as bigint)"
    low = f"(quantity_ordered * ({cents} & {radix - 1}))"
    high = f"quantity_ordered * ({cents} >> {_SPLIT_BITS}) + ({low} >> {_SPLIT_BITS})"
    filter_clause = f" filter (where {where})" if where else ""
    total_cents = f"cast(sum({high}){filter_clause} as decimal(19)) * {radix} + sum({low} & {radix - 1}){filter_clause}"
    return expr(f"cast(({total_cents}) * 0.01 as {MONEY})")


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_columns(columns: Sequence[ColumnOrName]) -> Column:
    """Sum columns row-wise, treating null as 0."""
    return reduce(add, map(or_zero, columns))


def round_half_up(value: ColumnOrName, digits: int = 0) -> Column:
    """Round ties away from zero, as in report tables: 200.50 becomes 201."""
    return F.round(value, digits)


def round_half_even(value: ColumnOrName) -> Column:
    """Round to an integer with ties to even, as in KPI cards and shares: 200.50 becomes 200."""
    return bround(value)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent_of(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded percentage as a double, or null if ``denominator`` is 0."""
    return ratio(numerator, denominator) * 100


def whole_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the percentage as a long, rounded half to even.

    The result is null if ``denominator`` is 0 or the value overflows a long.
    """
    percent = _divide_for_rounding(as_column(numerator) * 100, as_column(denominator))
    return round_half_even(percent).try_cast("long")


def growth_pct(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change rounded half up to two decimals; 0 for a null or zero baseline."""
    current = as_column(current)
    previous = as_column(previous)
    basis_points = round_half_up(
        _divide_for_rounding((current - previous) * 10_000, previous)
    )
    return or_zero(basis_points * Decimal("0.01"))


def block_growth_pct(
    recent_cols: Sequence[ColumnOrName], prior_cols: Sequence[ColumnOrName]
) -> Column:
    """Return the percent change between the sums of two sets of monthly columns."""
    return growth_pct(sum_columns(recent_cols), sum_columns(prior_cols))


def _divide_for_rounding(numerator: Column, denominator: Column) -> Column:
    """Return a decimal with the same nearest integer as the exact quotient, in any rounding mode.

    Decimal division keeps six decimal places, which turns 12.4999996 into a false tie at 12.5.
    The remainder determines exactly whether the fractional part is below, at or above one half,
    so the fractional part is replaced with 0.25, 0.5 or 0.75.
    """
    remainder = try_mod(numerator, denominator)
    integer_part = try_divide(numerator - remainder, denominator)
    quarters = signum(F.abs(remainder) * 2 - F.abs(denominator)) + 2
    fractional_part = quarters / 4 * signum(numerator) * signum(denominator)
    return integer_part + fractional_part.cast("decimal(3,2)")
