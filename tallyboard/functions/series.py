"""Statistics for monthly time series stored as arrays without nulls."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sort_array

from tallyboard.functions.columns import ColumnOrName, let
from tallyboard.functions.money import MONEY


def series_total(series: ColumnOrName, sql_type: str = MONEY) -> Column:
    """Sum the array elements as ``sql_type``."""
    zero = lit(0).cast(sql_type)
    return aggregate(series, zero, lambda acc, x: (acc + x).cast(sql_type))


def series_median(series: ColumnOrName, length: int) -> Column:
    """Return the median to four decimals, so a median of medians of cent amounts stays exact."""
    low_idx, high_idx = (length - 1) // 2, length // 2
    middle_sum = let(
        sort_array(series), lambda values: values[low_idx] + values[high_idx]
    )
    return (middle_sum * Decimal("0.5")).cast("decimal(32,4)")
