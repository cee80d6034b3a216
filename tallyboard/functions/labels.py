"""Number formatting for KPI cards and tables. Nulls propagate, and zero never has a minus sign."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit, when

from tallyboard.functions.columns import ColumnOrName, as_column
from tallyboard.functions.money import round_half_even, round_half_up


def percent_label(value: ColumnOrName) -> Column:
    """Format a percentage with two decimal places: ``49.63%``, ``-96.00%``."""
    return concat(as_column(value).cast("decimal(38,2)").cast("string"), lit("%"))


def signed_percent_label(value: ColumnOrName) -> Column:
    """Format a signed integer percentage for a headline: ``"+ 12%"``, ``"+ 0%"`` or ``" -5%"``."""
    value = as_column(value)
    return concat(when(value >= 0, "+ ").otherwise(" "), value.cast("string"), lit("%"))


def thousands_label(value: ColumnOrName) -> Column:
    """Format as an integer with thousands separators, rounding half to even: ``1,234``."""
    return format_number(round_half_even(value), 0)


def currency_label(value: ColumnOrName, digits: int = 0) -> Column:
    """Format as dollars with thousands separators: ``$1,234``, ``$-1,234``.

    Ties round away from zero.
    """
    return concat(lit("$"), format_number(round_half_up(value, digits), digits))
