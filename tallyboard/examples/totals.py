"""Example queries for aggregations, rankings and trends."""

from pyspark.sql import DataFrame, SparkSession

from tallyboard.functions.dates import month_label
from tallyboard.functions.regions import region_by_territory
from tallyboard.operators.frames import fill_zero, cast_decimals_to_double
from tallyboard.operators.ordering import rank_by_revenue
from tallyboard.operators.periods import (
    ALL_MONTHS,
    HALF_YEAR,
    HISTORY,
    anchor_date,
    materialize_monthly_revenue,
    filter_history,
    filter_month,
    monthly_revenue,
)
from tallyboard.operators.ranking import drill_down, build_leaderboard, top_k
from tallyboard.operators.totals import (
    revenue_by,
    revenue_by_product,
    revenue_by_region,
)
from tallyboard.operators.trends import (
    last_period_change,
    latest_period,
    peak_month,
    pivot_by_month_offset,
    pivot_by_slot,
    add_row_total,
    share_of_total,
    slot_columns,
    sort_by_name,
    sort_chronological,
)
from tallyboard.plans.figures import TOP_PRODUCTS
from tallyboard.plans.reports import product_trend
from tallyboard.sources.statements import run_sql
from tallyboard.sources.tables import read_order_lines, read_sales, read_table

_TREND_COLUMNS = slot_columns("p", TOP_PRODUCTS)

_ABOVE_AVERAGE_PRODUCTS = """
    WITH sales AS (SELECT product_line, quantity_ordered * price_each AS amount FROM sales),
    products AS (SELECT product_line, sum(amount) AS sale FROM sales GROUP BY product_line)
    SELECT product_line, sale FROM products WHERE sale > (SELECT avg(sale) FROM products)
"""

_SEGMENT_REVENUE = """
    SELECT segment, sum(revenue) AS revenue
    FROM (SELECT account_id, sum(quantity_ordered * price_each) AS revenue FROM lines GROUP BY ALL)
    LEFT JOIN accounts USING (account_id)
    GROUP BY segment
"""


def run_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per customer segment with a SQL query that joins two tables."""
    order_lines = read_order_lines(spark, data_dir)
    accounts = read_table(spark, data_dir, "buyer_accounts")
    return cast_decimals_to_double(
        run_sql(spark, _SEGMENT_REVENUE, lines=order_lines, accounts=accounts)
    )


def named_subquery_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select product lines with above-average revenue using chained SQL CTEs."""
    sales = read_sales(spark, data_dir)
    return cast_decimals_to_double(run_sql(spark, _ABOVE_AVERAGE_PRODUCTS, sales=sales))


def anchor_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order date, which anchors all reporting periods."""
    return anchor_date(read_sales(spark, data_dir))


def distinct_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product line values, including spelling variants."""
    return read_sales(spark, data_dir).select("product_line").distinct()


def revenue_by_product_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time revenue per product line."""
    return cast_decimals_to_double(revenue_by_product(read_sales(spark, data_dir)))


def revenue_by_region_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time revenue per region."""
    return cast_decimals_to_double(
        revenue_by_region(read_sales(spark, data_dir), region_by_territory())
    )


def fill_zero_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per product code, using 0 when all of its line amounts are null."""
    return cast_decimals_to_double(
        fill_zero(revenue_by(read_order_lines(spark, data_dir), "product_code"))
    )


def rank_by_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all product lines by historical revenue, with ties sharing a rank."""
    totals = revenue_by_product(filter_history(read_sales(spark, data_dir)))
    return cast_decimals_to_double(rank_by_revenue(totals, "product_line"))


def top_k_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product codes by all-time revenue."""
    totals = revenue_by(read_order_lines(spark, data_dir), "product_code", name="sale")
    return cast_decimals_to_double(top_k(totals, "product_code", 10))


def drill_down_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two product lines in the highest-revenue country."""
    return cast_decimals_to_double(
        drill_down(read_sales(spark, data_dir), "country", "product_line")
    )


def share_of_total_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six countries with whole-percent shares of their combined revenue."""
    totals = revenue_by(read_sales(spark, data_dir), "country", name="sale")
    return cast_decimals_to_double(share_of_total(top_k(totals, "country", 6)))


def sort_by_name_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current-month revenue per product line, sorted by name."""
    totals = revenue_by_product(filter_month(read_sales(spark, data_dir)))
    return sort_by_name(cast_decimals_to_double(totals))


def sort_chronological_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue in chronological order."""
    monthly = monthly_revenue(read_sales(spark, data_dir))
    labelled = monthly.select(
        "month", month_label("month").alias("date_col"), "revenue"
    )
    return sort_chronological(cast_decimals_to_double(labelled))


def pivot_by_slot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly revenue for the top three countries into one column per country."""
    monthly = materialize_monthly_revenue(read_sales(spark, data_dir), "country")
    leaderboard = build_leaderboard(
        monthly, "country", 3, ranked=HISTORY, shown=ALL_MONTHS
    )
    return cast_decimals_to_double(pivot_by_slot(leaderboard.months, 3, "c"))


def pivot_by_month_offset_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each product line's last six months of revenue into one column per month."""
    monthly = monthly_revenue(
        read_sales(spark, data_dir), "product_line", span=HALF_YEAR
    )
    return cast_decimals_to_double(pivot_by_month_offset(monthly, ["product_line"]))


def row_total_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the combined monthly revenue of the top three product lines."""
    trend = product_trend(read_sales(spark, data_dir))
    return cast_decimals_to_double(
        add_row_total(trend, _TREND_COLUMNS).select("month", "total")
    )


def peak_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak revenue month in the last twelve for each of the top three product lines."""
    return cast_decimals_to_double(
        peak_month(product_trend(read_sales(spark, data_dir)), _TREND_COLUMNS)
    )


def latest_period_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product line's latest month with sales and its revenue for that month."""
    monthly = monthly_revenue(read_sales(spark, data_dir), "product_line").drop(
        "months_back"
    )
    return cast_decimals_to_double(latest_period(monthly, by=["product_line"]))


def last_period_change_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's revenue change between its last two months with sales."""
    monthly = monthly_revenue(read_sales(spark, data_dir), "country")
    return cast_decimals_to_double(
        last_period_change(monthly, ["revenue"], by=["country"])
    )
