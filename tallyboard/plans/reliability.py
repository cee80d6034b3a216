"""Data quality checks for monthly revenue: late-arriving data, restatements and anomalies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, inline, rank, struct, transform, when

from tallyboard.functions.columns import let
from tallyboard.functions.dates import months_apart
from tallyboard.functions.money import or_zero, percent_of, ratio
from tallyboard.functions.series import series_median
from tallyboard.operators.frames import (
    fill_zero,
    cast_decimals_to_double,
    drop_null_keys,
)
from tallyboard.operators.periods import (
    COMPLETE_YEAR,
    RANKING_LAG,
    Anchor,
    Span,
    monthly_revenue,
    order_month,
)
from tallyboard.operators.totals import revenue_by, revenue_sum, revenue_where
from tallyboard.operators.trends import monthly_series
from tallyboard.sources.tables import read_order_lines, read_sales


def report_restatement(order_lines: DataFrame) -> DataFrame:
    """Return past months' product revenues and ranks restated by the latest month's loads."""
    last_refresh = Anchor.of(order_lines, "loaded_at").month()
    past_lines = drop_null_keys(order_lines, "product_line").filter(
        col("order_date") < last_refresh
    )
    loaded_before_refresh = (col("loaded_at") < last_refresh).alias("was_seen")
    monthly = (
        fill_zero(
            revenue_by(past_lines, order_month(), "product_line", loaded_before_refresh)
        )
        .groupBy("month", "product_line")
        .agg(
            F.sum(when(col("was_seen"), col("revenue"))).alias("old_revenue"),
            F.sum("revenue").alias("new_revenue"),
        )
    )

    def rank_within_month(revenue: Column) -> Column:
        rank_window = Window.partitionBy("month").orderBy(revenue.desc_nulls_last())
        return when(revenue.isNotNull(), rank().over(rank_window)).cast("long")

    old = col("old_revenue")
    new = col("new_revenue")
    compared = monthly.withColumns(
        {
            "difference": new - or_zero(old),
            "old_rank": rank_within_month(old),
            "new_rank": rank_within_month(new),
        }
    )
    return compared.filter(
        old.isNull() | (old != new) | (col("old_rank") != col("new_rank"))
    )


def month_completeness(order_lines: DataFrame, lag: int = RANKING_LAG) -> DataFrame:
    """Return the cumulative percentage of each month's revenue loaded 0 to ``lag`` months later."""
    months_late = months_apart("loaded_at", "order_date").alias("months_late")
    revenue_by_delay = (
        drop_null_keys(order_lines, "order_date")
        .groupBy(order_month(), "territory", months_late)
        .agg(
            revenue_sum(order_lines).alias("revenue"),
            F.max(datediff("loaded_at", "order_date")).alias("delay"),
        )
    )
    revenue = or_zero(F.sum("revenue"))
    completeness_columns = [
        percent_of(revenue_where(col("months_late") <= delay_months), revenue).alias(
            f"known_{delay_months}"
        )
        for delay_months in range(lag + 1)
    ]
    return revenue_by_delay.groupBy("month", "territory").agg(
        revenue.alias("revenue"),
        *completeness_columns,
        F.max("delay").cast("long").alias("longest_delay"),
    )


def revenue_anomalies(
    sales: DataFrame, mad_threshold: int = 5, lookback: int = 12
) -> DataFrame:
    """Detect revenue outliers per product line and territory in the last twelve complete months.

    ``usual`` is the median of the preceding ``lookback`` months and ``spread`` is their median
    absolute deviation (MAD). Using medians prevents one outlier from masking the next.
    """
    group_keys = ["product_line", "territory"]
    anchor = Anchor.of(sales)
    span = Span(COMPLETE_YEAR.newest, COMPLETE_YEAR.oldest + lookback)
    series = monthly_series(
        monthly_revenue(sales, *group_keys, span=span, anchor=anchor), group_keys, span
    )

    def compute_rolling_stats(revenue: Column, index: Column) -> Column:
        lookback_values = F.slice("series", index + 1, lookback)

        def build_stats_struct(median: Column) -> Column:
            mad = series_median(
                transform(lookback_values, lambda x: F.abs(x - median)), lookback
            )
            return struct(
                anchor.month(COMPLETE_YEAR.oldest - index).alias("month"),
                revenue.alias("revenue"),
                median.alias("usual"),
                mad.alias("spread"),
            )

        return let(series_median(lookback_values, lookback), build_stats_struct)

    last_year = F.slice("series", lookback + 1, len(COMPLETE_YEAR.offsets))
    monthly_stats = series.select(
        *group_keys, inline(transform(last_year, compute_rolling_stats))
    )
    deviation = col("revenue") - col("usual")
    mad = col("spread")
    is_outlier = (mad > 0) & (F.abs(deviation) > mad * mad_threshold)
    return monthly_stats.filter(is_outlier).withColumn("score", ratio(deviation, mad))


def report_restatement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restatements caused by late-arriving rows since the previous month's refresh."""
    return cast_decimals_to_double(
        report_restatement(read_order_lines(spark, data_dir))
    )


def month_completeness_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue completeness by load delay, to assess the two-month ranking lag."""
    return cast_decimals_to_double(
        month_completeness(read_order_lines(spark, data_dir))
    )


def revenue_anomalies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue outliers to review before publishing a report."""
    return cast_decimals_to_double(revenue_anomalies(read_sales(spark, data_dir)))
