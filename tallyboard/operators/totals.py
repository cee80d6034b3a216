"""Revenue aggregations.

A *sales* DataFrame contains either order lines, with ``quantity_ordered`` and ``price_each``, or
pre-aggregated rows with ``revenue``. These operators accept both and return the same totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyboard.functions.columns import ColumnOrName
from tallyboard.functions.money import (
    AMOUNT_COLUMNS,
    MONEY,
    line_revenue,
    or_zero,
    total_revenue,
)
from tallyboard.operators.frames import fill_zero, union_by_name
from tallyboard.sources.schemas import SALES


def revenue_sum(sales_df: DataFrame) -> Column:
    """Build the revenue sum for the input schema. Groups with only null amounts sum to null."""
    dtypes = dict(sales_df.dtypes)
    if "price_each" not in dtypes:
        return F.sum("revenue").cast(MONEY)
    if all(dtypes[name] == SALES[name] for name in AMOUNT_COLUMNS):
        return total_revenue()
    # Prices may include fractions of a cent, so only the total is rounded.
    return F.sum(line_revenue().try_cast("decimal(32,8)")).cast(MONEY)


def revenue_where(condition: Column) -> Column:
    """Sum pre-aggregated ``revenue`` over rows matching ``condition``, defaulting to 0."""
    return or_zero(F.sum(when(condition, col("revenue")))).cast(MONEY)


def revenue_by(
    sales_df: DataFrame, *keys: ColumnOrName, name: str = "revenue"
) -> DataFrame:
    """Sum revenue grouped by ``keys``. Null keys form their own group."""
    return sales_df.groupBy(*keys).agg(revenue_sum(sales_df).alias(name))


def rows_and_revenue_by(lines_df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Return ``row_count`` and ``revenue`` grouped by ``keys``."""
    agg_exprs = count("*").alias("row_count"), revenue_sum(lines_df).alias("revenue")
    return lines_df.groupBy(*keys).agg(*agg_exprs)


def compare_totals(keys: Sequence[ColumnOrName], **sources: DataFrame) -> DataFrame:
    """Return ``rows_<source>`` and ``revenue_<source>`` per key, 0 where a source has no rows."""
    totals_dfs = [
        rows_and_revenue_by(lines_df, *keys).withColumnsRenamed(
            {"row_count": f"rows_{source}", "revenue": f"revenue_{source}"}
        )
        for source, lines_df in sources.items()
    ]
    metric_cols = [
        f"{metric}_{source}" for metric in ("rows", "revenue") for source in sources
    ]
    return (
        union_by_name(totals_dfs)
        .groupBy(*totals_dfs[0].columns[: len(keys)])
        .agg(*[or_zero(F.sum(metric)).alias(metric) for metric in metric_cols])
    )


def revenue_by_product(sales_df: DataFrame) -> DataFrame:
    """Sum revenue per ``product_line`` as ``sale``."""
    return revenue_by(sales_df, "product_line", name="sale")


def revenue_by_region(sales_df: DataFrame, region_col: Column) -> DataFrame:
    """Sum revenue per ``region`` as ``sale``, deriving the region from ``region_col``."""
    return revenue_by(sales_df, region_col.alias("region"), name="sale")


def sale_by(sales_df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum revenue grouped by ``keys`` as ``sale``, treating null amounts as 0."""
    return fill_zero(revenue_by(sales_df, *keys, name="sale"), ["sale"])
