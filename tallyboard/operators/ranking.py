"""Top-k rankings. A *slot* is a key's 1-based rank by revenue, with ties broken by key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    desc_nulls_last,
    inline,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from tallyboard.functions.columns import ColumnOrName
from tallyboard.operators.frames import drop_null_keys
from tallyboard.operators.joins import filter_by_scalar
from tallyboard.operators.periods import Span
from tallyboard.operators.totals import revenue_by


class Leaderboard(NamedTuple):
    """A top-k list and the monthly revenue of its entries."""

    slots: DataFrame
    """``slot, name, sale``"""
    months: DataFrame
    """``slot, name, month, months_back, revenue``"""


def ranking_order(
    key: str | Sequence[str], value: ColumnOrName = "sale"
) -> list[Column]:
    """Return the ranking sort order: ``value`` descending, ``key`` ascending, both nulls last."""
    keys = [key] if isinstance(key, str) else key
    return [desc_nulls_last(value), *map(asc_nulls_last, keys)]


def top_k(
    totals_df: DataFrame,
    key: str | Sequence[str],
    k: int | Column,
    by: Sequence[str] = (),
    value: ColumnOrName = "sale",
) -> DataFrame:
    """Return the top ``k`` rows with their ``slot``, overall or per ``by``. Ties never add rows.

    Each input partition is reduced to its local top ``k`` per group before the shuffle.
    With ``by``, ``k`` may be a column, which requires a full sort of each group.
    """
    sort_cols = ranking_order(key, value)
    slot = row_number().over(Window.partitionBy(*by).orderBy(*sort_cols))
    if by:
        top_df = totals_df.withColumn("slot", slot).filter(col("slot") <= k)
    else:
        top_df = totals_df.orderBy(*sort_cols).limit(k).withColumn("slot", slot)
    return top_df.withColumn("slot", col("slot").cast("long"))


def most_common(value_col: str, count_col: str = "row_count") -> Column:
    """Aggregate to the value with the highest ``count_col``, the first in byte order on a tie."""
    return min_by(value_col, struct(-col(count_col), value_col))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_cols`` values."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_cols)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*")


def filter_to_top_key(sales_df: DataFrame, key: str) -> DataFrame:
    """Filter to rows whose ``key`` value has the highest total revenue."""
    totals_df = revenue_by(sales_df, key, name="sale")
    return filter_by_scalar(sales_df, key, top_k(totals_df, key, 1).select(key))


def drill_down(
    sales_df: DataFrame, parent_key: str, child_key: str, k: int = 2
) -> DataFrame:
    """Return the top ``k`` ``child_key`` values by revenue within the top ``parent_key`` value."""
    return top_k(
        revenue_by(filter_to_top_key(sales_df, parent_key), child_key, name="sale"),
        child_key,
        k,
    )


def build_leaderboard(
    monthly_df: DataFrame,
    key: str,
    k: int,
    ranked: Span,
    shown: Span,
    by: Sequence[str] = (),
) -> Leaderboard:
    """Return the top ``k`` keys over the ``ranked`` span and their monthly revenue over ``shown``.

    ``monthly_df`` has one row per key and month. The ``shown`` months are collected per key before
    ranking, which avoids a second pass or a join for the trend. A null key keeps its slot but
    has no monthly rows.
    """
    month_struct = struct("month", "months_back", "revenue")
    totals_df = monthly_df.groupBy(*by, col(key).alias("name")).agg(
        bool_or(ranked.holds()).alias("competes"),
        F.sum(when(ranked.holds(), col("revenue"))).alias("sale"),
        collect_list(when(shown.holds(), month_struct)).alias("months"),
    )
    top_df = top_k(totals_df.filter("competes"), "name", k, by)
    slot_cols = [*by, "slot", "name"]
    months_df = drop_null_keys(top_df, "name").select(*slot_cols, inline("months"))
    return Leaderboard(top_df.select(*slot_cols, "sale"), months_df)
