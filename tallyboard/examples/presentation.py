"""Example queries that build charts, KPI cards, tables and snapshots from custom metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyboard.functions.labels import currency_label
from tallyboard.operators.frames import cast_decimals_to_double, drop_null_keys
from tallyboard.operators.periods import (
    Span,
    filter_month,
    monthly_revenue,
    order_month,
)
from tallyboard.operators.presentation import (
    chart_series,
    format_table,
    kpi_cards,
    attach_series_names,
)
from tallyboard.operators.ranking import top_k
from tallyboard.operators.totals import revenue_by, revenue_by_product
from tallyboard.operators.trends import pivot_by_month_offset
from tallyboard.plans.figures import TOP_PRODUCTS
from tallyboard.plans.reports import top_products
from tallyboard.session import scratch_folder
from tallyboard.sources.snapshots import write_snapshot
from tallyboard.sources.tables import read_sales


def chart_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build previous- and current-month bar series for the current month's top six territories."""
    top_territories = top_k(
        _pivot_territory_months(spark, data_dir), "territory", 6, value="cm"
    )
    series = {"Previous month": "pm1", "Current month": "cm"}
    return cast_decimals_to_double(
        chart_series(top_territories, "slot", "territory", series)
    )


def name_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the current month's top product lines to the historical top product lines by slot."""
    sales = read_sales(spark, data_dir)
    current_top = top_k(
        revenue_by_product(filter_month(sales)), "product_line", TOP_PRODUCTS
    )
    historical_top = top_products(sales).withColumnRenamed(
        "product_line", "history_leader"
    )
    return cast_decimals_to_double(attach_series_names(current_top, historical_top))


def kpi_cards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build KPI cards with the name and all-time revenue of the top three countries."""
    top_countries = top_k(
        revenue_by(read_sales(spark, data_dir), "country", name="sale"), "country", 3
    )
    return kpi_cards(
        top_countries, "market", ["country", "sale"], {"sale": currency_label}
    )


def format_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each territory's previous- and current-month revenue as currency."""
    return format_table(_pivot_territory_months(spark, data_dir))


def write_snapshot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly revenue per country as a CSV snapshot and read it back."""
    monthly = revenue_by(read_sales(spark, data_dir), order_month(), "country")
    snapshot = write_snapshot(
        {"markets": monthly}, scratch_folder(spark, "runs"), datetime.now(), "csv"
    )
    return cast_decimals_to_double(snapshot.read(spark, "markets"))


def _pivot_territory_months(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = monthly_revenue(read_sales(spark, data_dir), "territory", span=Span(0, 1))
    return pivot_by_month_offset(
        drop_null_keys(monthly, "territory"), ["territory"], months=2
    )
