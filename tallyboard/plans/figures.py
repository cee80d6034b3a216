"""Report pack metrics: four rankings and the monthly revenue of their entries.

They are stored in one long-format DataFrame, ``report, slot, name, month, months_back, revenue``,
with at most 124 rows per pack. In ranking rows, ``month`` is null and ``revenue`` is the
historical total.

==============  ======================================================================
mix             the top six product lines by historical revenue
trend           those six product lines over the trailing twelve months
scorecard       the current month's top three product lines over six months
region_slots    the top two regions for the top product line
regions         that product line in those regions over the trailing twelve months
region_names    its top two regions when derived from country instead of territory
==============  ======================================================================
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyboard.functions.regions import region_by_country, region_by_territory
from tallyboard.operators.frames import union_by_name
from tallyboard.operators.periods import (
    CURRENT,
    HALF_YEAR,
    RANKING_LAG,
    TRAILING,
    Span,
    materialize_monthly_revenue,
)
from tallyboard.operators.ranking import Leaderboard, ranking_order, build_leaderboard
from tallyboard.operators.totals import revenue_by
from tallyboard.session import materialize

# Number of entries shown in each report.
TOP_PRODUCTS = 3
MIX_PRODUCTS = 6
TOP_REGIONS = 2


def with_regions(sales_df: DataFrame) -> DataFrame:
    """Add the territory-based ``region`` used by the bar chart, and ``country_region``."""
    region_cols = {
        "region": region_by_territory(),
        "country_region": region_by_country(),
    }
    return sales_df.withColumns(region_cols)


def product_leaderboard(
    monthly_df: DataFrame, k: int, lag: int = RANKING_LAG, by: Sequence[str] = ()
) -> Leaderboard:
    """Return the top product lines by historical revenue, with trailing twelve-month trends."""
    return build_leaderboard(monthly_df, "product_line", k, Span(lag), TRAILING, by)


def current_month_leaderboard(
    monthly_df: DataFrame, k: int = TOP_PRODUCTS
) -> Leaderboard:
    """Return the current month's top product lines, with trends for the last six months."""
    return build_leaderboard(monthly_df, "product_line", k, CURRENT, HALF_YEAR)


def region_leaderboard(
    summary_df: DataFrame,
    region_col: str = "region",
    k: int = TOP_REGIONS,
    lag: int = RANKING_LAG,
) -> Leaderboard:
    """Return the top product line's top regions by historical revenue, with twelve-month trends."""
    (leaderboard,) = region_leaderboards(summary_df, [region_col], k, lag)
    return leaderboard


def region_leaderboards(
    summary_df: DataFrame,
    region_cols: Sequence[str],
    k: int = TOP_REGIONS,
    lag: int = RANKING_LAG,
) -> list[Leaderboard]:
    """Build a ``region_leaderboard`` per region column, computing the top product line once."""
    totals_df = revenue_by(
        summary_df.filter(Span(lag).holds()), "product_line", name="sale"
    )
    top_rows = totals_df.orderBy(*ranking_order("product_line")).take(1)
    top_product_df = summary_df.filter(
        col("product_line").isin([row.product_line for row in top_rows])
    )
    return [
        build_leaderboard(
            revenue_by(top_product_df, column, "month", "months_back"),
            column,
            k,
            Span(lag),
            TRAILING,
        )
        for column in region_cols
    ]


def region_summary(sales_df: DataFrame, *region_cols: str) -> DataFrame:
    """Materialize monthly revenue by product line and the given ``with_regions`` columns."""
    return materialize_monthly_revenue(
        with_regions(sales_df), "product_line", *region_cols
    )


def report_figures(sales_df: DataFrame, lag: int = RANKING_LAG) -> DataFrame:
    """Compute all report pack metrics from one source scan, so they reflect the same snapshot."""
    summary_df = region_summary(sales_df, "region", "country_region")
    products_df = revenue_by(summary_df, "product_line", "month", "months_back")
    region_ranking, country_ranking = region_leaderboards(
        summary_df, ["region", "country_region"], lag=lag
    )
    metrics_df = combine_figures(
        product_leaderboard(products_df, MIX_PRODUCTS, lag),
        current_month_leaderboard(products_df.filter(HALF_YEAR.holds())),
        region_ranking,
        country_ranking.slots,
    )
    # A pack has at most 124 rows, so coalesce to one partition to avoid downstream shuffles.
    return materialize(metrics_df).coalesce(1)


def combine_figures(
    product_ranking: Leaderboard,
    current_month_ranking: Leaderboard,
    region_ranking: Leaderboard,
    countries_df: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Union a report pack's four rankings into a single metrics DataFrame."""
    reports = {
        "mix": product_ranking.slots,
        "trend": product_ranking.months,
        "scorecard": current_month_ranking.months,
        "region_slots": region_ranking.slots,
        "regions": region_ranking.months,
        "region_names": countries_df,
    }
    metrics_df = union_by_name(
        df.withColumnRenamed("sale", "revenue").withColumn("report", lit(report))
        for report, df in reports.items()
    )
    return metrics_df.select(
        *by, "report", "slot", "name", "month", "months_back", "revenue"
    )


def select_report_figures(metrics_df: DataFrame, report: str) -> DataFrame:
    """Return the metrics for a single report."""
    return metrics_df.filter(col("report") == report).drop("report")
