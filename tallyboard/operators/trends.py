"""Monthly trend pivots and the metrics derived from them.

Each window partition covers a single report, with one row per month or per slot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    expr,
    lag,
    map_from_entries,
    max_by,
    posexplode,
    row_number,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
)

from tallyboard.functions.columns import ColumnOrName, let
from tallyboard.functions.dates import month_label
from tallyboard.functions.money import (
    sum_columns,
    block_growth_pct,
    growth_pct,
    or_zero,
    whole_percent,
)
from tallyboard.operators.frames import fill_zero, drop_null_keys
from tallyboard.operators.periods import EARLIER_BLOCK, RECENT_BLOCK, Span
from tallyboard.operators.totals import revenue_where


def slot_columns(prefix: str, k: int) -> list[str]:
    """Return column names for ``k`` slots, e.g. ``p1, p2, p3``."""
    return [f"{prefix}{slot}" for slot in range(1, k + 1)]


def offset_columns(span: Span) -> list[str]:
    """Return column names for the months in ``span``, oldest first, e.g. ``pm2, pm1, cm``."""
    return [f"pm{offset}" if offset else "cm" for offset in span.offsets]


def pivot_by_slot(
    ranked_df: DataFrame, k: int, prefix: str, fill: bool = True, by: Sequence[str] = ()
) -> DataFrame:
    """Pivot to ``month, date_col`` and one revenue column per slot. Empty months are omitted."""
    columns = slot_columns(prefix, k)
    wide_df = ranked_df.groupBy(*by, "month").agg(
        *[
            F.sum(when(col("slot") == slot, col("revenue"))).alias(column)
            for slot, column in enumerate(columns, start=1)
        ]
    )
    wide_df = wide_df.select(
        *by, "month", month_label("month").alias("date_col"), *columns
    )
    return fill_zero(wide_df, columns) if fill else wide_df


def unpivot_slots(wide_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``slot`` and ``value`` rows, keeping all other columns."""
    long_df = wide_df.select("*", posexplode(array(*columns)).alias("slot", "value"))
    return long_df.withColumn("slot", (col("slot") + 1).cast("long")).drop(*columns)


def pivot_by_month_offset(
    monthly_df: DataFrame, keys: Sequence[str], months: int = 6
) -> DataFrame:
    """Pivot to ``keys`` and a zero-filled revenue column for each of the last ``months`` months."""
    span = Span(0, months - 1)
    return monthly_df.groupBy(*keys).agg(
        *[
            revenue_where(col("months_back") == offset).alias(column)
            for offset, column in zip(span.offsets, offset_columns(span))
        ]
    )


def six_month_scorecard(monthly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return revenue columns ``pm5`` to ``cm`` with month-over-month and three-month growth."""
    recent_cols = offset_columns(RECENT_BLOCK)
    earlier_cols = offset_columns(EARLIER_BLOCK)
    return pivot_by_month_offset(monthly_df, keys).withColumns(
        {
            "cm_vs_pm": growth_pct("cm", "pm1"),
            "c3m_vs_p3m": block_growth_pct(recent_cols, earlier_cols),
        }
    )


def span_array(
    value_col: str, span: Span, offsets: Sequence[int] | None = None
) -> Column:
    """Collect a group's monthly values over ``span`` into a zero-filled array, oldest first.

    Each group has at most one row per month, so the collected list is bounded by the span length.
    An open-ended span requires ``offsets``, the ``months_back`` values to include.
    """
    entries = collect_list(when(span.holds(), struct("months_back", value_col)))

    def to_dense_array(values_by_offset: Column) -> Column:
        months = expr(f"array({', '.join(map(str, offsets or span.offsets))})")
        return transform(
            months, lambda offset: or_zero(try_element_at(values_by_offset, offset))
        )

    return let(map_from_entries(entries), to_dense_array)


def monthly_series(monthly_df: DataFrame, keys: Sequence[str], span: Span) -> DataFrame:
    """Collect revenue per key into a ``series`` array using ``span_array``, dropping null keys."""
    filtered_df = drop_null_keys(monthly_df.filter(span.holds()), *keys)
    return filtered_df.groupBy(*keys).agg(span_array("revenue", span).alias("series"))


def add_row_total(wide_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``total``, the sum of the series columns in each row."""
    return wide_df.withColumn("total", sum_columns(columns))


def best_month(value_col: ColumnOrName = "revenue") -> Column:
    """Aggregate to the ``month`` with the highest value, choosing the earliest on a tie."""
    return max_by("month", struct(value_col, -unix_date("month")))


def peak_month(
    wide_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``slot, month, value`` for the peak month of each series column."""
    agg_exprs = best_month("value").alias("month"), F.max("value").alias("value")
    return unpivot_slots(wide_df, columns).groupBy(*by, "slot").agg(*agg_exprs)


def share_of_total(
    top_df: DataFrame, value_col: str = "sale", by: Sequence[str] = ()
) -> DataFrame:
    """Add ``share``, each row's whole percentage of its top-k total. Shares may not sum to 100."""
    return top_df.withColumn(
        "share",
        whole_percent(value_col, F.sum(value_col).over(Window.partitionBy(*by))),
    )


def latest_period(
    wide_df: DataFrame, offset: int = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row of a trend, or the row ``offset`` rows before it."""
    recency = row_number().over(Window.partitionBy(*by).orderBy(desc("month")))
    return (
        wide_df.withColumn("recency", recency)
        .filter(col("recency") == offset + 1)
        .drop("recency")
    )


def last_period_change(
    wide_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the whole-percent change in row total between a trend's last two rows.

    Months without sales have no row, so the result also includes the months being compared.
    ``percent`` is null if there is no previous row or its total is 0.
    """
    month_window = Window.partitionBy(*by).orderBy("month")
    lagged_df = add_row_total(wide_df, columns).withColumns(
        {
            "previous_month": lag("month").over(month_window),
            "previous_total": lag("total").over(month_window),
        }
    )
    return latest_period(lagged_df, by=by).select(
        *by,
        col("month").alias("current_month"),
        "previous_month",
        col("total").alias("current_total"),
        "previous_total",
        whole_percent(col("total") - col("previous_total"), "previous_total").alias(
            "percent"
        ),
    )


def sort_chronological(wide_df: DataFrame) -> DataFrame:
    """Sort a trend by date, since sorting by label would put April before January."""
    return wide_df.orderBy("month")


def sort_by_name(df: DataFrame) -> DataFrame:
    """Sort by ``product_line`` in byte order, nulls last."""
    return df.orderBy(asc_nulls_last("product_line"))
