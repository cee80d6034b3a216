"""Smoothing, trend fitting and forecasting of monthly revenue."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    element_at,
    get,
    lit,
    pandas_udf,
    posexplode,
    struct,
    try_divide,
    var_pop,
    when,
)

from tallyboard.functions.money import or_zero
from tallyboard.models.kernels import seasonal_forecast
from tallyboard.operators.frames import cast_decimals_to_double, drop_null_keys
from tallyboard.operators.periods import (
    COMPLETE_YEAR,
    Anchor,
    Span,
    filter_span,
    monthly_revenue,
    order_month,
)
from tallyboard.operators.totals import revenue_where, rows_and_revenue_by
from tallyboard.operators.trends import monthly_series, span_array
from tallyboard.session import materialize
from tallyboard.sources.tables import read_order_lines, read_sales


def smoothed_revenue_trend(
    sales: DataFrame, level_weight: float = 0.5, slope_weight: float = 0.25
) -> DataFrame:
    """Compute Holt's level and slope per product line and country over the last complete year.

    The preceding year is used as a warm-up period to reduce sensitivity to the initial state.
    """
    keys = ["product_line", "country"]
    anchor = Anchor.of(sales)
    span = Span(COMPLETE_YEAR.newest, COMPLETE_YEAR.oldest + 12)
    series = monthly_series(
        monthly_revenue(sales, *keys, span=span, anchor=anchor), keys, span
    )

    def build_state(revenue: Column, level: Column, slope: Column) -> Column:
        fields = revenue.alias("revenue"), level.alias("level"), slope.alias("slope")
        return array(struct(*fields))

    def append_next_state(states: Column, revenue: Column) -> Column:
        prev = element_at(states, -1)
        level = level_weight * revenue + (1 - level_weight) * (prev.level + prev.slope)
        slope = slope_weight * (level - prev.level) + (1 - slope_weight) * prev.slope
        return concat(states, build_state(revenue, level, slope))

    revenues = col("series").cast("array<double>")
    initial_state = build_state(revenues[0], revenues[0], lit(0.0))
    states = aggregate(
        F.slice(revenues, 2, len(span.offsets) - 1), initial_state, append_next_state
    )
    monthly = series.select(*keys, posexplode(states).alias("index", "state"))
    monthly = monthly.withColumn("months_back", span.oldest - col("index"))
    month = anchor.month(col("months_back")).alias("month")
    return monthly.where(COMPLETE_YEAR.holds()).select(*keys, month, "state.*")


def revenue_trend_fit(order_lines: DataFrame) -> DataFrame:
    """Fit a least-squares line to each account's revenue over the last twelve complete months.

    Missing months count as 0 and do not affect the sums, so no dense series is built.
    """
    monthly = drop_null_keys(
        monthly_revenue(order_lines, "account_id", span=COMPLETE_YEAR), "account_id"
    )
    num_months = len(COMPLETE_YEAR.offsets)
    x_mean = (num_months - 1) / 2
    sxx = num_months * (num_months**2 - 1) / 12
    # Doubling the centered month index makes it an integer, which keeps the xy sum exact.
    twice_centered_x = (
        COMPLETE_YEAR.newest + COMPLETE_YEAR.oldest - 2 * col("months_back")
    )
    # Compare min and max, as floating-point error gives even equal values a nonzero variance.
    revenue_varies = F.min("revenue") < F.max("revenue")
    account_stats = monthly.groupBy("account_id").agg(
        or_zero(F.sum("revenue")).cast("double").alias("total"),
        (or_zero(F.sum(twice_centered_x * col("revenue"))).cast("double") / 2).alias(
            "xy"
        ),
        count("revenue").alias("sold"),
        when(revenue_varies, var_pop("revenue")).otherwise(0).alias("variance"),
    )

    total, num_active = col("total"), col("sold")
    # Total sum of squares: within the months with sales, plus between those and the empty months.
    syy = num_active * col("variance") + try_divide(
        total**2 * (num_months - num_active), num_active * num_months
    )
    slope = col("xy") / sxx
    intercept = total / num_months - slope * x_mean
    return account_stats.select(
        "account_id",
        slope.alias("slope"),
        intercept.alias("intercept"),
        try_divide(slope * col("xy"), syy).alias("r_squared"),
        (intercept + slope * num_months).alias("next_revenue"),
    )


def revenue_forecast(
    sales: DataFrame, train_cutoff: int = 4, horizon: int = 3
) -> DataFrame:
    """Forecast revenue per product line for the months after ``train_cutoff`` months back.

    The defaults backtest on the last three complete months: ``actual`` is the observed revenue and
    ``baseline`` the average of the preceding twelve months. Use ``train_cutoff=1`` for a
    forward-looking forecast.

    Training uses all history up to the cutoff. A series covers the last year plus every older month
    with any sales, so an erroneous date in 1970 adds one month rather than six hundred.
    """
    anchor = Anchor.of(sales)
    train_span = Span(train_cutoff)
    forecast_span = Span(train_cutoff - horizon, train_cutoff - 1)
    last_year = Span(train_cutoff, train_cutoff + 11)

    sales_in_span = filter_span(
        drop_null_keys(sales, "product_line"), Span(forecast_span.newest), anchor
    )
    monthly = materialize(
        rows_and_revenue_by(sales_in_span, "product_line", order_month())
    )
    monthly = monthly.withColumn("months_back", anchor.months_back("month"))
    observed_offsets = (
        monthly.where(train_span.holds()).agg(collect_set("months_back")).first()[0]
    )
    train_offsets = sorted({*observed_offsets, *last_year.offsets}, reverse=True)
    product_lines = (
        monthly.groupBy("product_line")
        .agg(
            bool_or(last_year.holds()).alias("is_listed"),
            (revenue_where(last_year.holds()).cast("double") / 12).alias("baseline"),
            span_array("revenue", train_span, train_offsets)
            .cast("array<double>")
            .alias("revenue"),
            span_array("row_count", train_span, train_offsets).alias("lines"),
            span_array("revenue", forecast_span).alias("actual"),
        )
        .where("is_listed")
    )
    months_before_cutoff = np.array(train_offsets) - train_cutoff

    @pandas_udf("array<double>")
    def forecast(revenue: pd.Series, line_counts: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                seasonal_forecast(
                    np.stack(revenue),
                    np.stack(line_counts),
                    months_before_cutoff,
                    horizon,
                )
            )
        )

    forecasts = product_lines.withColumn(
        "forecast", forecast.asNondeterministic()("revenue", "lines")
    )
    return forecasts.select("*", posexplode("forecast").alias("step", "value")).select(
        "product_line",
        anchor.month(forecast_span.oldest - col("step")).alias("month"),
        get("actual", "step").alias("actual"),
        "baseline",
        F.round("value", 2).alias("forecast"),
    )


def smoothed_revenue_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed monthly trend for each product line and country."""
    return smoothed_revenue_trend(read_sales(spark, data_dir))


def revenue_trend_fit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a linear trend for each account, to identify steady growth or decline."""
    return revenue_trend_fit(read_order_lines(spark, data_dir))


def revenue_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a three-month forecast per product line, backtested on the last complete months."""
    return cast_decimals_to_double(revenue_forecast(read_sales(spark, data_dir)))
