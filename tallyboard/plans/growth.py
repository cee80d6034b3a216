"""Revenue growth decomposition, period-to-date comparisons and month-end projections."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, dayofmonth, last_day, trunc, when

from tallyboard.functions.dates import shift_months
from tallyboard.functions.money import (
    growth_pct,
    or_zero,
    percent_of,
    ratio,
    total_revenue,
)
from tallyboard.functions.regions import region_by_territory
from tallyboard.operators.frames import cast_decimals_to_double, drop_null_keys
from tallyboard.operators.periods import (
    COMPLETE_YEAR,
    CURRENT,
    EARLIER_BLOCK,
    HALF_YEAR,
    PREVIOUS,
    RECENT_BLOCK,
    Anchor,
    Span,
    filter_span,
    monthly_revenue,
)
from tallyboard.operators.ranking import top_k
from tallyboard.operators.totals import revenue_by, revenue_where
from tallyboard.session import materialize
from tallyboard.sources.tables import read_order_lines, read_sales

_HIGH_PRECISION_DECIMAL = "decimal(37,12)"


def period_to_date_change(sales: DataFrame) -> DataFrame:
    """Compare MTD and YTD revenue per product line with the equivalent prior periods."""
    latest_date = Anchor.of(sales).day_column

    def in_period_to_date(unit: str, months_ago: int) -> Column:
        end_date = shift_months(latest_date, months_ago)
        return col("order_date").between(trunc(end_date, unit), end_date)

    period_flags = {
        "mtd": in_period_to_date("month", 0),
        "previous_mtd": in_period_to_date("month", 1),
        "ytd": in_period_to_date("year", 0),
        "previous_ytd": in_period_to_date("year", 12),
    }
    flagged = sales.filter(reduce(or_, period_flags.values())).withColumns(period_flags)
    totals = flagged.groupBy("product_line").agg(
        *[_flagged_revenue(flag).alias(flag) for flag in period_flags]
    )
    return totals.select(
        "product_line",
        *("mtd", "previous_mtd", growth_pct("mtd", "previous_mtd").alias("mtd_growth")),
        *("ytd", "previous_ytd", growth_pct("ytd", "previous_ytd").alias("ytd_growth")),
    )


def month_end_projection(sales: DataFrame) -> DataFrame:
    """Project month-end revenue by dividing month-to-date revenue by ``pace``.

    ``pace`` is the fraction of the last twelve complete months' revenue that was earned by the
    same day of the month.
    """
    anchor = Anchor.of(sales)
    subtotals = revenue_by(
        filter_span(
            drop_null_keys(sales, "product_line"), Span(0, COMPLETE_YEAR.oldest), anchor
        ),
        "product_line",
        anchor.covers(CURRENT).alias("is_current"),
        (dayofmonth("order_date") <= dayofmonth(anchor.day_column)).alias("is_early"),
    )
    is_current = col("is_current")
    totals = subtotals.groupBy("product_line").agg(
        bool_or(is_current).alias("is_selling"),
        revenue_where(is_current).alias("month_to_date"),
        revenue_where(~is_current & col("is_early")).alias("past_early"),
        revenue_where(~is_current).alias("past_whole"),
    )
    has_history = (col("past_early") > 0) & (col("past_whole") > 0)
    is_month_end = anchor.day_column == last_day(anchor.day_column)
    pace = when(is_month_end, 1.0).when(has_history, ratio("past_early", "past_whole"))
    return totals.filter("is_selling").select(
        "product_line",
        "month_to_date",
        pace.alias("pace"),
        ratio("month_to_date", pace).alias("projected"),
    )


def growth_drivers(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the product and region pairs with the largest month-over-month gains and losses.

    ``points`` is a pair's contribution to total revenue growth, in percentage points.
    """
    group_keys = ["product_line", "region"]
    region = region_by_territory().alias("region")
    monthly = monthly_revenue(sales, "product_line", region, span=Span(0, 1))
    totals = materialize(
        monthly.groupBy(*group_keys).agg(
            revenue_where(PREVIOUS.holds()).alias("previous_revenue"),
            revenue_where(CURRENT.holds()).alias("current_revenue"),
        )
    )
    difference = col("current_revenue") - col("previous_revenue")
    changes = totals.filter(difference != 0).withColumns(
        {
            "difference": difference,
            "direction": when(difference > 0, "up").otherwise("down"),
        }
    )
    contribution = percent_of(
        "difference", totals.agg(F.sum("previous_revenue")).scalar()
    )
    return top_k(changes, group_keys, k, ["direction"], F.abs("difference")).select(
        "direction", "slot", *totals.columns, "difference", contribution.alias("points")
    )


def price_volume_bridge(order_lines: DataFrame) -> DataFrame:
    """Split three-month growth per product line into volume, price, new and dropped SKU effects."""
    sku_keys = ["product_line", "product_code"]
    anchor = Anchor.of(order_lines)
    valid_lines = drop_null_keys(
        order_lines.filter(col("quantity_ordered") > 0), *sku_keys, "price_each"
    )
    flagged = _with_period_flags(filter_span(valid_lines, HALF_YEAR, anchor), anchor)
    sku_totals = flagged.groupBy(*sku_keys).agg(
        F.sum(when(col("is_earlier"), col("quantity_ordered"))).alias("earlier_units"),
        F.sum(when(col("is_recent"), col("quantity_ordered"))).alias("recent_units"),
        _flagged_revenue("is_earlier").alias("earlier"),
        _flagged_revenue("is_recent").alias("recent"),
    )

    earlier_revenue = col("earlier")
    recent_revenue = col("recent")
    # Null unless the SKU sold in both periods, so other SKUs have no volume or price effect.
    revenue_at_prior_prices = _divide_high_precision(
        earlier_revenue * col("recent_units"), col("earlier_units")
    )
    effects = {
        "volume_effect": revenue_at_prior_prices
        - earlier_revenue.cast(_HIGH_PRECISION_DECIMAL),
        "price_effect": recent_revenue.cast(_HIGH_PRECISION_DECIMAL)
        - revenue_at_prior_prices,
        "new_effect": when(col("earlier_units").isNull(), recent_revenue),
        "dropped_effect": when(col("recent_units").isNull(), -earlier_revenue),
    }
    return sku_totals.groupBy("product_line").agg(
        F.sum(earlier_revenue).alias("earlier"),
        F.sum(recent_revenue).alias("recent"),
        *[
            F.round(or_zero(F.sum(effect)), 6).alias(name)
            for name, effect in effects.items()
        ],
    )


def account_revenue_bridge(order_lines: DataFrame) -> DataFrame:
    """Split three-month growth per product line by account movement category.

    An account is classified as ``new``, ``returned``, ``lost``, ``up``, ``down`` or ``flat``
    separately for each product line.
    """
    group_keys = ["product_line", "account_id"]
    anchor = Anchor.of(order_lines)
    flagged = _with_period_flags(
        drop_null_keys(order_lines, *group_keys, "order_date"), anchor
    )
    account_totals = flagged.groupBy(*group_keys).agg(
        bool_or(~anchor.covers(HALF_YEAR)).alias("has_before"),
        bool_or("is_earlier").alias("has_earlier"),
        bool_or("is_recent").alias("has_recent"),
        _flagged_revenue("is_earlier").alias("earlier"),
        _flagged_revenue("is_recent").alias("recent"),
    )
    movement = (
        when(~col("has_recent"), "lost")
        .when(~col("has_earlier") & col("has_before"), "returned")
        .when(~col("has_earlier"), "new")
        .when(col("recent") > col("earlier"), "up")
        .when(col("recent") < col("earlier"), "down")
        .otherwise("flat")
    )
    return (
        account_totals.filter(col("has_earlier") | col("has_recent"))
        .groupBy("product_line", movement.alias("movement"))
        .agg(
            count("*").alias("accounts"),
            F.sum("earlier").alias("earlier"),
            F.sum("recent").alias("recent"),
        )
    )


def _with_period_flags(order_lines: DataFrame, anchor: Anchor) -> DataFrame:
    period_flags = {
        "is_earlier": anchor.covers(EARLIER_BLOCK),
        "is_recent": anchor.covers(RECENT_BLOCK),
    }
    return order_lines.withColumns(period_flags)


def _flagged_revenue(flag: str) -> Column:
    return or_zero(total_revenue(where=flag))


def _divide_high_precision(amount: Column, units: Column) -> Column:
    """Divide to a scale-12 decimal that sums exactly; plain decimal division would give scale 6."""
    remainder = amount % units
    integer_part = ((amount - remainder) / units).cast(_HIGH_PRECISION_DECIMAL)
    return (integer_part + ratio(remainder, units).cast(_HIGH_PRECISION_DECIMAL)).cast(
        _HIGH_PRECISION_DECIMAL
    )


def period_to_date_change_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare MTD and YTD revenue with the equivalent prior periods."""
    return cast_decimals_to_double(period_to_date_change(read_sales(spark, data_dir)))


def month_end_projection_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product line's projected revenue for the full current month."""
    return cast_decimals_to_double(month_end_projection(read_sales(spark, data_dir)))


def growth_drivers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest gains and ten largest losses in the latest month-over-month change."""
    return cast_decimals_to_double(growth_drivers(read_sales(spark, data_dir)))


def price_volume_bridge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price-volume breakdown of each product line's three-month growth."""
    return cast_decimals_to_double(
        price_volume_bridge(read_order_lines(spark, data_dir))
    )


def account_revenue_bridge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product line's three-month growth by account movement category."""
    return cast_decimals_to_double(
        account_revenue_bridge(read_order_lines(spark, data_dir))
    )
