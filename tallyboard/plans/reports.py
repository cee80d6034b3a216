"""The seven standard reports.

Each takes a sales DataFrame: order lines from ``scan_sales``, or a stored monthly summary.
Strings are matched exactly. A null name can take a ranking slot but matches no rows in later joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyboard.functions.labels import percent_label
from tallyboard.functions.money import round_half_up
from tallyboard.functions.regions import region_by_country
from tallyboard.operators.frames import cast_decimals_to_double
from tallyboard.operators.periods import (
    HALF_YEAR,
    RANKING_LAG,
    materialize_monthly_revenue,
    filter_history,
    monthly_revenue,
)
from tallyboard.operators.ranking import drill_down, top_k
from tallyboard.operators.totals import revenue_by, revenue_by_product
from tallyboard.operators.trends import (
    offset_columns,
    pivot_by_slot,
    six_month_scorecard,
    sort_by_name,
    sort_chronological,
)
from tallyboard.plans.figures import (
    MIX_PRODUCTS,
    TOP_PRODUCTS,
    TOP_REGIONS,
    current_month_leaderboard,
    product_leaderboard,
    region_leaderboard,
    region_summary,
)
from tallyboard.session import materialize
from tallyboard.sources.tables import read_sales


def product_mix(
    sales: DataFrame, k: int = MIX_PRODUCTS, lag: int = RANKING_LAG
) -> DataFrame:
    """Return the top product lines and their historical revenue as ``slot, product_line, sale``."""
    ranked = top_k(revenue_by_product(filter_history(sales, lag)), "product_line", k)
    return ranked.select("slot", "product_line", "sale").orderBy("slot")


def top_products(
    sales: DataFrame, k: int = TOP_PRODUCTS, lag: int = RANKING_LAG
) -> DataFrame:
    """Return the top product lines by historical revenue as ``slot, product_line``."""
    return product_mix(sales, k, lag).drop("sale")


def product_trend(
    sales: DataFrame, k: int = TOP_PRODUCTS, lag: int = RANKING_LAG
) -> DataFrame:
    """Return twelve months of revenue for the top product lines.

    The columns are ``month, date_col, p1..pk``. Missing values are filled with 0.
    """
    leaderboard = product_leaderboard(
        materialize_monthly_revenue(sales, "product_line"), k, lag
    )
    return sort_chronological(pivot_by_slot(leaderboard.months, k, "p"))


def product_scorecard(sales: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return six monthly totals and two growth rates for the current month's top product lines.

    Rows are sorted by name.
    """
    leaderboard = current_month_leaderboard(
        monthly_revenue(sales, "product_line", span=HALF_YEAR), k
    )
    rounded_totals = {
        month: round_half_up(month).cast("long") for month in offset_columns(HALF_YEAR)
    }
    return sort_by_name(scorecard_rows(leaderboard.months).withColumns(rounded_totals))


def scorecard_rows(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a leaderboard's six unrounded monthly totals per product line, with growth as text."""
    scorecard = six_month_scorecard(monthly, [*by, "name"]).withColumnRenamed(
        "name", "product_line"
    )
    return scorecard.withColumns(
        {name: percent_label(name) for name in ("cm_vs_pm", "c3m_vs_p3m")}
    )


def region_trend(
    sales: DataFrame, k: int = TOP_REGIONS, lag: int = RANKING_LAG
) -> DataFrame:
    """Return twelve months of revenue for the top product line in its top regions.

    The columns are ``month, date_col, r1..rk``. Missing values remain null.
    """
    leaderboard = region_leaderboard(region_summary(sales, "region"), "region", k, lag)
    return sort_chronological(pivot_by_slot(leaderboard.months, k, "r", fill=False))


def top_regions(
    sales: DataFrame, k: int = TOP_REGIONS, lag: int = RANKING_LAG
) -> DataFrame:
    """Return the top product line's top regions as ``slot, region``, by country outside ``NA``."""
    region = region_by_country().alias("region")
    totals = materialize(revenue_by(filter_history(sales, lag), "product_line", region))
    return (
        drill_down(totals, "product_line", "region", k)
        .select("slot", "region")
        .orderBy("slot")
    )


def top_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three product lines by revenue, excluding the latest two months."""
    return top_products(read_sales(spark, data_dir))


def product_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for the top six product lines, excluding the latest two months."""
    return cast_decimals_to_double(product_mix(read_sales(spark, data_dir)))


def top_three_product_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve months of revenue for the top three product lines."""
    return cast_decimals_to_double(
        product_trend(read_sales(spark, data_dir), TOP_PRODUCTS)
    )


def top_six_product_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve months of revenue for the top six product lines."""
    return cast_decimals_to_double(
        product_trend(read_sales(spark, data_dir), MIX_PRODUCTS)
    )


def product_scorecard_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-month scorecard for the current month's top three product lines."""
    return product_scorecard(read_sales(spark, data_dir))


def region_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve months of revenue for the top product line in its top two regions."""
    return cast_decimals_to_double(region_trend(read_sales(spark, data_dir)))


def top_regions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two states or countries for the top product line."""
    return top_regions(read_sales(spark, data_dir))
