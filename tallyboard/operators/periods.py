"""Reporting periods, defined as month offsets from the latest order date, not the system date."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last_day, lit, to_date

from tallyboard.functions.columns import ColumnOrName
from tallyboard.functions.dates import month_start, months_apart, shift_months
from tallyboard.functions.money import total_revenue
from tallyboard.operators.joins import filter_by_scalar
from tallyboard.operators.totals import revenue_by
from tallyboard.session import materialize
from tallyboard.sources.schemas import PARTITION_COLUMN, is_month_partitioned

# Rankings exclude the two most recent months because of late-arriving data.
RANKING_LAG = 2


@dataclass(frozen=True)
class Span:
    """An inclusive range from ``newest`` to ``oldest`` months back, where 0 is the anchor month."""

    newest: int
    oldest: int | None = None

    @property
    def offsets(self) -> range:
        """The month offsets of a bounded span, oldest first."""
        return range(self.oldest, self.newest - 1, -1)

    def holds(self) -> Column:
        """Return whether a row's ``months_back`` is within the span."""
        months_back = col("months_back")
        if self.oldest is None:
            return months_back >= self.newest
        return months_back.between(self.newest, self.oldest)


ALL_MONTHS = Span(0)
HISTORY = Span(RANKING_LAG)
CURRENT = Span(0, 0)
PREVIOUS = Span(1, 1)
TRAILING = Span(0, 11)
COMPLETE_YEAR = Span(1, 12)
HALF_YEAR = Span(0, 5)
RECENT_BLOCK = Span(0, 2)
EARLIER_BLOCK = Span(3, 5)


@dataclass(frozen=True)
class Anchor:
    """The reference date for reporting periods. If ``day`` is None, every period is empty.

    Compute it from the full table before filtering. It is embedded in query plans as a literal, so
    period filters become plain date ranges that are pushed down to Parquet and JDBC sources.
    """

    day: date | None

    @classmethod
    def of(cls, df: DataFrame, column: str = "order_date") -> Anchor:
        """Create an anchor from the latest date in ``column``, scanning only that column."""
        return cls(anchor_date(df, column).first()["anchor_date"])

    def last_complete_month(self) -> Anchor:
        """Return an anchor at the latest month end on or before this date."""
        if (
            self.day is None
            or self.day.day == monthrange(self.day.year, self.day.month)[1]
        ):
            return self
        return Anchor(self.day - timedelta(days=self.day.day))

    def midnight_starting(self, offset: int) -> datetime:
        """Return the start timestamp of the month ``offset`` months before the anchor month."""
        year, month = divmod(self.day.year * 12 + self.day.month - 1 - offset, 12)
        return datetime(year, month + 1, 1)

    @property
    def day_column(self) -> Column:
        """The anchor date as a literal column."""
        return lit(self.day and self.day.isoformat()).cast("date")

    def month(self, offset: int | Column = 0) -> Column:
        """Return the first day of the month ``offset`` months before the anchor month."""
        return shift_months(month_start(self.day_column), offset)

    def months_back(self, date_col: ColumnOrName) -> Column:
        """Return the number of calendar months from ``date_col`` to the anchor."""
        return months_apart(self.day_column, date_col)

    def covers(self, span: Span, column: str = "order_date") -> Column:
        """Return whether a row's date is within ``span``."""
        date_col = col(column)
        not_after_end = date_col <= last_day(self.month(span.newest))
        return (
            not_after_end
            if span.oldest is None
            else not_after_end & (date_col >= self.month(span.oldest))
        )


def anchor_date(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Return a single row with the latest date in ``column`` as ``anchor_date``."""
    if column == "order_date" and is_month_partitioned(df):
        df = filter_by_scalar(df, PARTITION_COLUMN, df.agg(F.max(PARTITION_COLUMN)))
    return df.agg(to_date(F.max(column)).alias("anchor_date"))


def attach_anchor(df: DataFrame, anchor: DataFrame) -> DataFrame:
    """Add the ``anchor_date()`` result to every row via a lazy scalar subquery, without a join."""
    return df.withColumn("anchor_date", anchor.scalar())


def filter_span(
    sales: DataFrame, span: Span, anchor: Anchor | None = None
) -> DataFrame:
    """Filter to rows dated within ``span``. Pass ``anchor`` if ``sales`` is not the full table."""
    anchor = anchor or Anchor.of(sales)
    if is_month_partitioned(sales):
        sales = sales.filter(anchor.covers(span, PARTITION_COLUMN))
    return sales.filter(anchor.covers(span))


def filter_history(
    sales: DataFrame, lag: int = RANKING_LAG, anchor: Anchor | None = None
) -> DataFrame:
    """Filter to the rows used in rankings: at least ``lag`` months before the anchor month."""
    return filter_span(sales, Span(lag), anchor)


def filter_month(
    sales: DataFrame, offset: int = 0, anchor: Anchor | None = None
) -> DataFrame:
    """Filter to the single month ``offset`` months before the anchor month."""
    return filter_span(sales, Span(offset, offset), anchor)


def filter_trailing(
    sales: DataFrame, months: int = 12, anchor: Anchor | None = None
) -> DataFrame:
    """Filter to the trailing ``months`` months, including the anchor month."""
    return filter_span(sales, Span(0, months - 1), anchor)


def order_month() -> Column:
    """Return the grouping column ``month``: the order date truncated to the month."""
    return month_start("order_date").alias("month")


def monthly_revenue(
    sales: DataFrame,
    *keys: ColumnOrName,
    span: Span = ALL_MONTHS,
    anchor: Anchor | None = None,
) -> DataFrame:
    """Aggregate to ``keys, month, revenue, months_back`` for the non-empty months in ``span``."""
    anchor = anchor or Anchor.of(sales)
    monthly = revenue_by(filter_span(sales, span, anchor), *keys, order_month())
    return monthly.withColumn("months_back", anchor.months_back("month"))


def summarize_months(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate order lines to ``month, keys, row_count, last_order_date, revenue``."""
    return sales.groupBy(order_month(), *keys).agg(
        count("*").alias("row_count"),
        F.max("order_date").alias("last_order_date"),
        total_revenue().alias("revenue"),
    )


def materialize_monthly_revenue(sales: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Materialize ``monthly_revenue`` over all months, for plans that read it repeatedly.

    The source is scanned only once, because the anchor is derived from the aggregate.
    """
    dated_sales = sales.filter(col("order_date").isNotNull())
    monthly = materialize(revenue_by(dated_sales, *keys, order_month()))
    return monthly.withColumn(
        "months_back", Anchor.of(monthly, "month").months_back("month")
    )
