"""Distributed rankings and running totals for groups too large to sort in one task.

A plain window sends a whole group to one task. Here the rows are range-partitioned into roughly
equal *slices*, each slice is ranked locally, and a summary with one row per slice and group supplies
its offset. The key is part of the range partitioning, so many tied totals do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallyboard.functions.money import or_zero
from tallyboard.operators.ranking import ranking_order
from tallyboard.session import materialize

_SLICE_KEYS = ["_group", "_slice"]


def rank_by_revenue(
    totals: DataFrame, key: str, by: Sequence[str] = (), name: str = "revenue_rank"
) -> DataFrame:
    """Rank rows by descending ``sale``. As with SQL ``RANK``, ties share a rank and leave a gap.

    Null sales tie for last place, and nulls in ``by`` form their own group.
    """
    slice_window = Window.partitionBy(*_SLICE_KEYS).orderBy(desc_nulls_last("sale"))
    locally_ranked = _slice(totals, key, by).withColumn(
        "_rank", F.rank().over(slice_window)
    )

    slice_stats = locally_ranked.groupBy(*_SLICE_KEYS).agg(
        count("*").alias("size"), F.max(struct("_rank", "sale")).alias("last")
    )
    slice_stats = slice_stats.withColumn("_before", _sum_preceding_slices("size"))
    # Ties can span slices, so use the rank from the slice where the tie begins.
    tie_rank = F.min(col("_before") + col("last._rank")).over(
        Window.partitionBy("_group", "last.sale")
    )
    slice_stats = slice_stats.withColumn(
        "tie", struct("last.sale", tie_rank.alias("rank"))
    )
    prev_tie = lag("tie").over(Window.partitionBy("_group").orderBy("_slice"))
    offsets = slice_stats.select(*_SLICE_KEYS, "_before", prev_tie.alias("_tie"))

    continues_tie = col("_tie").isNotNull() & col("_tie.sale").eqNullSafe(col("sale"))
    rank = when(continues_tie, col("_tie.rank")).otherwise(
        col("_before") + col("_rank")
    )
    return locally_ranked.join(offsets, _SLICE_KEYS).select(
        *totals.columns, rank.alias(name)
    )


def running_revenue(totals: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Number rows by descending ``sale`` and compute its running total.

    Adds ``slot``, ``running_sale`` (including the current row) and the group's ``total_sale``.
    """
    partitioned = _slice(totals, key, by)
    slice_stats = partitioned.groupBy(*_SLICE_KEYS).agg(
        count("*").alias("size"), F.sum("sale").alias("sale")
    )
    offsets = slice_stats.select(
        *_SLICE_KEYS,
        _sum_preceding_slices("size").alias("_rows_before"),
        _sum_preceding_slices("sale").alias("_sale_before"),
        F.sum("sale").over(Window.partitionBy("_group")).alias("total_sale"),
    )

    slice_window = Window.partitionBy(*_SLICE_KEYS).orderBy(*ranking_order(key))
    local_cumsum = F.sum("sale").over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(offsets, _SLICE_KEYS).select(
        *totals.columns,
        (col("_rows_before") + row_number().over(slice_window)).alias("slot"),
        (col("_sale_before") + or_zero(local_cumsum)).alias("running_sale"),
        "total_sale",
    )


def _slice(totals: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to give both reads the same slices.
    partitioned = totals.repartitionByRange(*by, *ranking_order(key))
    group_key = struct(*by) if by else lit(0)
    return materialize(
        partitioned.withColumns({"_group": group_key, "_slice": spark_partition_id()})
    )


def _sum_preceding_slices(column: str) -> Column:
    group_window = Window.partitionBy("_group").orderBy("_slice")
    return or_zero(
        F.sum(column).over(group_window.rowsBetween(Window.unboundedPreceding, -1))
    )
