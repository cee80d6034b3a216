"""Column expressions for calendar months: truncation, keys, labels and offsets."""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    element_at,
    length,
    lit,
    month,
    repeat,
    split,
    to_date,
    trunc,
    try_to_date,
    unix_date,
    when,
)

from tallyboard.functions.columns import ColumnOrName, as_column

# Month labels look like Mar-2024.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
MONTH_LABEL_FORMAT = "MMM-yyyy"
MONTH_LABEL_PATTERN = rf"(?i)\A({'|'.join(MONTH_NAMES)})-[1-9][0-9]{{3}}\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def month_start(date: ColumnOrName = "order_date") -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date), "month")


def month_key(date: ColumnOrName) -> Column:
    """Return the month as a ``yyyymm`` integer."""
    return F.year(date).cast("long") * 100 + month(date)


def shift_months(date: ColumnOrName, months_back: int | Column) -> Column:
    """Subtract ``months_back`` months from a date, clamping to the last day of a shorter month."""
    return add_months(date, -months_back)


def months_apart(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Count the month boundaries from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + month(end) - month(start)


def is_in_dates(date: ColumnOrName, dates: Iterable[datetime.date]) -> Column:
    """Test membership in ``dates``. Unlike plain ``isin``, accepts mistyped years such as 0204."""
    return unix_date(date).isin(
        [(day - datetime.date(1970, 1, 1)).days for day in dates]
    )


def month_label(date: ColumnOrName) -> Column:
    """Format a date as an English month label, such as ``Mar-2024``."""
    # Avoid date_format, which casts each date to a timestamp in the session time zone.
    month_name = element_at(split(lit(" ".join(MONTH_NAMES)), " "), month(date))
    year = F.year(date).cast("string")
    return concat(month_name, lit("-"), repeat(lit("0"), 4 - length(year)), year)


def parse_month_label(label: ColumnOrName) -> Column:
    """Parse a case-insensitive label like ``Mar-2024`` to the month start, or null if invalid."""
    label = as_column(label)
    return try_to_date(
        when(label.rlike(MONTH_LABEL_PATTERN), label), MONTH_LABEL_FORMAT
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(ISO_DATE_PATTERN), text).try_cast("date")
