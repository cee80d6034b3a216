"""The report pack: ten chart, card and table datasets that populate the monthly sales deck.

The builders take the ``slots`` and ``months`` of a leaderboard. Pass grouping columns in ``by``
to build one pack per group.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyboard.functions.dates import month_label
from tallyboard.functions.labels import signed_percent_label, thousands_label
from tallyboard.functions.money import MONEY
from tallyboard.operators.frames import cast_decimals_to_double, union_by_name
from tallyboard.operators.periods import (
    HALF_YEAR,
    RANKING_LAG,
    materialize_monthly_revenue,
    monthly_revenue,
)
from tallyboard.operators.presentation import (
    chart_series,
    format_table,
    kpi_cards,
    attach_series_names,
    table_cells,
)
from tallyboard.operators.ranking import Leaderboard
from tallyboard.operators.trends import (
    last_period_change,
    latest_period,
    peak_month,
    pivot_by_slot,
    share_of_total,
    slot_columns,
)
from tallyboard.plans.figures import (
    MIX_PRODUCTS,
    TOP_PRODUCTS,
    TOP_REGIONS,
    current_month_leaderboard,
    product_leaderboard,
    region_leaderboard,
    region_leaderboards,
    region_summary,
    report_figures,
    select_report_figures,
)
from tallyboard.plans.reports import product_mix, scorecard_rows
from tallyboard.sources.tables import read_sales

# The name of the pie chart's only series.
MIX_SERIES = "products"

RegionLabels = Literal["territory", "country"]
_LABEL_COLUMNS = {"territory": "region", "country": "country_label"}


def trend_chart(leaderboard: Leaderboard, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Build line chart series ``P1`` to ``Pk`` with their product lines, including empty slots."""
    points = _slot_series(pivot_by_slot(leaderboard.months, k, "p", by=by), k, "p", by)
    labeled = attach_series_names(
        points, _select_slot_names(leaderboard.slots, "product_line", by), by
    )
    return labeled.select(
        *by, "position", "category", "slot", "series", "product_line", "value"
    )


def product_cards(
    leaderboard: Leaderboard, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Build KPI cards with each product line's name and sales in the trend's latest month."""
    latest_month = latest_period(
        pivot_by_slot(leaderboard.months, k, "p", by=by), by=by
    )
    sales = _slot_series(latest_month, k, "p", by).withColumnRenamed("value", "sales")
    cards = sales.join(_select_slot_names(leaderboard.slots, "name", by), [*by, "slot"])
    return kpi_cards(
        cards, "product", ["name", "sales"], {"sales": thousands_label}, by
    )


def headline(leaderboard: Leaderboard, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest monthly change in the product lines' combined revenue, with its label."""
    trend = pivot_by_slot(leaderboard.months, k, "p", by=by)
    change = last_period_change(trend, slot_columns("p", k), by)
    return change.withColumn("label", signed_percent_label("percent"))


def scorecard_table(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format the scorecard as table cells, with rows ordered by product line."""
    return table_cells(
        format_table(scorecard_rows(monthly, by), by), "product_line", by
    )


def region_chart(
    regions: Leaderboard, countries: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build a bar chart of the top regions, filling missing monthly values with 0.

    ``region`` is the region a bar aggregates. ``country_label`` is the name in the same slot of
    ``countries``, the ranking by country, and may refer to an unrelated location.
    """
    trend = pivot_by_slot(regions.months, TOP_REGIONS, "r", by=by)
    bars = _slot_series(trend, TOP_REGIONS, "r", by)
    labeled = bars.join(_region_names(regions, countries, by), [*by, "slot"])
    return labeled.select(
        *by, "position", "category", "slot", "region", "country_label", "value"
    )


def peak_cards(regions: Leaderboard, by: Sequence[str] = ()) -> DataFrame:
    """Build KPI cards with each region's peak month on the chart and that month's sales."""
    trend = pivot_by_slot(regions.months, TOP_REGIONS, "r", by=by)
    peaks = peak_month(trend, slot_columns("r", TOP_REGIONS), by)
    cards = peaks.join(regions.slots.select(*by, "slot"), [*by, "slot"]).withColumns(
        {"date": month_label("month"), "sales": col("value")}
    )
    return kpi_cards(
        cards, "best_month", ["date", "sales"], {"sales": thousands_label}, by
    )


def pack_datasets(
    figures: DataFrame,
    region_labels: RegionLabels = "territory",
    by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build the ten datasets, keyed by name, from a DataFrame in the ``report_figures`` schema.

    ``region_labels`` selects the bar labels: ``"territory"`` uses the aggregated regions, and
    ``"country"`` uses the top countries, matched to the bars by rank.
    """
    if region_labels not in _LABEL_COLUMNS:
        raise ValueError(f"region_labels must be one of {', '.join(_LABEL_COLUMNS)}")
    label = col(_LABEL_COLUMNS[region_labels])
    top_six = Leaderboard(
        select_report_figures(figures, "mix"), select_report_figures(figures, "trend")
    )
    top_three = Leaderboard(*(df.filter(col("slot") <= TOP_PRODUCTS) for df in top_six))
    shares = share_of_total(top_six.slots, "revenue", by).withColumnRenamed(
        "share", "percent"
    )
    regions = Leaderboard(
        select_report_figures(figures, "region_slots"),
        select_report_figures(figures, "regions"),
    )
    countries = select_report_figures(figures, "region_names")
    region_names = _region_names(regions, countries, by).withColumn("name", label)
    return {
        "top3_trend": trend_chart(top_three, TOP_PRODUCTS, by),
        "top3_cards": product_cards(top_three, TOP_PRODUCTS, by),
        "headline": headline(top_three, TOP_PRODUCTS, by),
        "scorecard": scorecard_table(select_report_figures(figures, "scorecard"), by),
        "mix_chart": chart_series(shares, "slot", "name", {MIX_SERIES: "percent"}, by),
        "mix_cards": kpi_cards(shares, "product", ["name", "percent"], by=by),
        "top6_trend": trend_chart(top_six, MIX_PRODUCTS, by),
        "region_chart": region_chart(regions, countries, by).withColumn(
            "series", label
        ),
        "peak_cards": peak_cards(regions, by),
        "region_labels": kpi_cards(region_names, "region", ["name"], by=by),
    }


def report_pack(
    sales: DataFrame, region_labels: RegionLabels = "territory", lag: int = RANKING_LAG
) -> dict[str, DataFrame]:
    """Build the deck's ten datasets from a single scan of ``sales``."""
    return pack_datasets(report_figures(sales, lag), region_labels)


def stack_datasets(datasets: dict[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Union a pack into one table: ``dataset, position, category, slot, field, value, text``.

    Chart points store their series in ``field`` and their product line or region in ``text``.
    Cards store their type in ``category``. Table cells store their row in ``position`` and their
    column in ``slot``. The headline is unpivoted to one row per field, and the bar chart gets an
    extra row per slot, with a null position, for its ``country_label``. No data is dropped.
    """
    column_mapping = {
        "row_no": "position",
        "card": "category",
        "col_no": "slot",
        "series": "field",
        "product_line": "text",
        "region": "text",
    }
    normalized = {
        name: df.withColumnsRenamed(column_mapping) for name, df in datasets.items()
    }
    normalized["headline"] = _unpivot_headline(normalized["headline"], by)
    normalized["region_chart"] = _unpivot_region_chart(normalized["region_chart"], by)
    stacked = union_by_name(
        df.withColumn("dataset", lit(name)) for name, df in normalized.items()
    )
    return stacked.select(
        *by, "dataset", "position", "category", "slot", "field", "value", "text"
    )


def _unpivot_headline(headline_df: DataFrame, by: Sequence[str]) -> DataFrame:
    numeric_columns = ("current_total", "previous_total", "percent")
    text_columns = ("current_month", "previous_month", "label")
    fields = [f"'{name}', cast({name} as {MONEY}), null" for name in numeric_columns]
    fields += [f"'{name}', null, string({name})" for name in text_columns]
    return headline_df.selectExpr(
        *by, f"stack({len(fields)}, {', '.join(fields)}) (field, value, text)"
    )


def _unpivot_region_chart(chart: DataFrame, by: Sequence[str]) -> DataFrame:
    stack_expr = """stack(2,
        position, category, field, value, text,
        null, null, if(position = 1, 'country_label', null), null, country_label
    ) (position, category, field, value, text)"""
    return chart.selectExpr(*by, "slot", stack_expr).filter(
        "position is not null or field is not null"
    )


def _select_slot_names(slots: DataFrame, alias: str, by: Sequence[str]) -> DataFrame:
    return slots.select(*by, "slot", col("name").alias(alias))


def _region_names(
    regions: Leaderboard, countries: DataFrame, by: Sequence[str]
) -> DataFrame:
    region_names = _select_slot_names(regions.slots, "region", by)
    return attach_series_names(
        region_names, _select_slot_names(countries, "country_label", by), by
    )


def _slot_series(trend: DataFrame, k: int, prefix: str, by: Sequence[str]) -> DataFrame:
    series = {column.upper(): column for column in slot_columns(prefix, k)}
    return chart_series(trend, "month", "date_col", series, by)


def _product_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_monthly_revenue(read_sales(spark, data_dir), "product_line")


def trend_chart_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six product lines' trend as ordered categories and named series."""
    leaderboard = product_leaderboard(_product_months(spark, data_dir), MIX_PRODUCTS)
    return cast_decimals_to_double(trend_chart(leaderboard, MIX_PRODUCTS))


def top_three_cards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and latest-month sales cards for the top three product lines."""
    leaderboard = product_leaderboard(_product_months(spark, data_dir), TOP_PRODUCTS)
    return product_cards(leaderboard, TOP_PRODUCTS)


def headline_change_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest monthly change in the top three product lines' combined revenue."""
    leaderboard = product_leaderboard(_product_months(spark, data_dir), TOP_PRODUCTS)
    return cast_decimals_to_double(headline(leaderboard, TOP_PRODUCTS))


def scorecard_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product scorecard as formatted table cells."""
    monthly = monthly_revenue(
        read_sales(spark, data_dir), "product_line", span=HALF_YEAR
    )
    return scorecard_table(current_month_leaderboard(monthly).months)


def mix_share_cards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six product lines' whole-percent shares for the pie chart and its cards."""
    return share_of_total(product_mix(read_sales(spark, data_dir))).select(
        "slot",
        "product_line",
        lit(MIX_SERIES).alias("series"),
        "share",
        col("share").cast("string").alias("percent_text"),
    )


def region_chart_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar chart of the top product line's top two regions, with both label types."""
    summary = region_summary(read_sales(spark, data_dir), "region", "country_region")
    regions, countries = region_leaderboards(summary, ["region", "country_region"])
    return cast_decimals_to_double(region_chart(regions, countries.slots))


def peak_cards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak-month cards for the top product line's top two regions."""
    return peak_cards(
        region_leaderboard(region_summary(read_sales(spark, data_dir), "region"))
    )


def report_pack_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ten of the deck's datasets, unioned into one table."""
    return cast_decimals_to_double(
        stack_datasets(report_pack(read_sales(spark, data_dir)))
    )
