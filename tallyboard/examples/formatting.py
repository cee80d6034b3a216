"""Example queries for dates, rounding, growth rates and display formatting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tallyboard.functions.dates import (
    month_key,
    month_label,
    parse_month_label,
    shift_months,
)
from tallyboard.functions.labels import (
    currency_label,
    percent_label,
    signed_percent_label,
    thousands_label,
)
from tallyboard.functions.money import (
    block_growth_pct,
    growth_pct,
    round_half_even,
    round_half_up,
    whole_percent,
)
from tallyboard.operators.frames import cast_decimals_to_double
from tallyboard.operators.periods import (
    EARLIER_BLOCK,
    HALF_YEAR,
    RECENT_BLOCK,
    monthly_revenue,
)
from tallyboard.operators.trends import offset_columns, pivot_by_month_offset
from tallyboard.sources.tables import read_order_lines, read_sales, read_table


def month_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct order date with its ``yyyymm`` month key."""
    return _derive_per_order_date(spark, data_dir, month_key=month_key("order_date"))


def shift_months_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct order date with its comparison date one month earlier."""
    return _derive_per_order_date(
        spark, data_dir, month_earlier=shift_months("order_date", 1)
    )


def month_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct order date with its month label."""
    return _derive_per_order_date(spark, data_dir, date_col=month_label("order_date"))


def parse_month_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct user-entered report month with its parsed date."""
    raw_months = (
        read_table(spark, data_dir, "report_requests").select("report_month").distinct()
    )
    return raw_months.withColumn("month", parse_month_label("report_month"))


def concat_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order line like ``12 x Kettles``; null if quantity or product line is null."""
    text = concat("quantity_ordered", lit(" x "), "product_line")
    return read_order_lines(spark, data_dir).select("line_id", text.alias("text"))


def round_half_up_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each product line's current-month revenue half up to whole dollars for tables."""
    return _derive_per_product(
        spark, data_dir, dollars=round_half_up("cm").cast("long")
    )


def round_half_even_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each product line's current-month revenue half even to whole dollars for KPI cards."""
    return _derive_per_product(
        spark, data_dir, dollars=round_half_even("cm").cast("long")
    )


def growth_pct_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product line's month-over-month growth."""
    return _derive_per_product(spark, data_dir, growth=growth_pct("cm", "pm1"))


def block_growth_pct_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product line's growth for the last three months versus the prior three."""
    growth = block_growth_pct(
        offset_columns(RECENT_BLOCK), offset_columns(EARLIER_BLOCK)
    )
    return _derive_per_product(spark, data_dir, growth=growth)


def percent_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each product line's month-over-month growth for a table."""
    return _derive_per_product(
        spark, data_dir, label=percent_label(growth_pct("cm", "pm1"))
    )


def signed_percent_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each product line's month-over-month growth as a signed percentage for a headline."""
    percent = whole_percent(col("cm") - col("pm1"), "pm1")
    return _derive_per_product(spark, data_dir, label=signed_percent_label(percent))


def thousands_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each product line's current-month revenue for a KPI card."""
    return _derive_per_product(spark, data_dir, label=thousands_label("cm"))


def currency_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each product line's month-over-month revenue change as currency for a table."""
    return _derive_per_product(
        spark, data_dir, label=currency_label(col("cm") - col("pm1"))
    )


def _derive_per_order_date(
    spark: SparkSession, data_dir: str, **derived_cols: Column
) -> DataFrame:
    return (
        read_sales(spark, data_dir)
        .select("order_date")
        .distinct()
        .withColumns(derived_cols)
    )


def _derive_per_product(
    spark: SparkSession, data_dir: str, **derived_cols: Column
) -> DataFrame:
    """Derive metrics from ``pm5`` through ``cm`` for product lines sold in the last six months."""
    monthly = monthly_revenue(
        read_sales(spark, data_dir), "product_line", span=HALF_YEAR
    )
    pivoted = pivot_by_month_offset(monthly, ["product_line"])
    return cast_decimals_to_double(
        pivoted.withColumns(derived_cols).select("product_line", *derived_cols)
    )
