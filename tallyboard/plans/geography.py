"""Revenue by location, and regional reports for every product line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_count,
    col,
    count,
    element_at,
    explode,
    get,
    greatest,
    grouping_id,
    lit,
    sequence,
    size,
    when,
)

from tallyboard.functions.dates import month_label
from tallyboard.functions.money import (
    AMOUNT_COLUMNS,
    block_growth_pct,
    growth_pct,
    or_zero,
    percent_of,
)
from tallyboard.functions.regions import (
    PLACE_COLUMNS,
    region_by_country,
    region_by_territory,
)
from tallyboard.functions.series import series_total
from tallyboard.operators.frames import cast_decimals_to_double, drop_null_keys
from tallyboard.operators.joins import keep_members
from tallyboard.operators.ordering import running_revenue
from tallyboard.operators.periods import (
    TRAILING,
    Anchor,
    Span,
    filter_history,
    filter_trailing,
    monthly_revenue,
    order_month,
)
from tallyboard.operators.ranking import most_common, top_k
from tallyboard.operators.totals import revenue_by, rows_and_revenue_by, sale_by
from tallyboard.operators.trends import monthly_series
from tallyboard.plans.figures import TOP_REGIONS
from tallyboard.session import materialize
from tallyboard.sources.tables import read_order_lines, read_sales

_SERIES_KEYS = ["product_line", "region"]


def geography_members(sales_df: DataFrame) -> DataFrame:
    """Return distinct locations, flagging those outside their country's most common territory."""
    locations_df = materialize(
        sales_df.groupBy(*PLACE_COLUMNS).agg(
            count("*").alias("row_count"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )
    main_territories_df = (
        drop_null_keys(locations_df, "country", "territory")
        .groupBy("country", "territory")
        .agg(F.sum("row_count").alias("row_count"))
        .groupBy("country")
        .agg(most_common("territory").alias("main_territory"))
    )
    main_territory = col("main_territory")
    is_mismatch = main_territory.isNotNull() & ~main_territory.eqNullSafe(
        col("territory")
    )
    return locations_df.join(main_territories_df, "country", "left").select(
        *locations_df.columns, main_territory, is_mismatch.alias("is_stray")
    )


def geography_rollup(sales_df: DataFrame) -> DataFrame:
    """Roll up twelve months of revenue: overall (``level`` 0), territory, country and state (3)."""
    states_df = rows_and_revenue_by(
        filter_trailing(sales_df), order_month(), *PLACE_COLUMNS
    )
    grouping_sets = [
        ["month", *PLACE_COLUMNS[:depth]] for depth in range(len(PLACE_COLUMNS) + 1)
    ]
    totals_df = states_df.groupingSets(grouping_sets, "month", *PLACE_COLUMNS).agg(
        (len(PLACE_COLUMNS) - bit_count(grouping_id())).cast("long").alias("level"),
        F.sum("row_count").alias("row_count"),
        or_zero(F.sum("revenue")).alias("revenue"),
    )

    level = col("level")
    parent_key = F.slice(array(*PLACE_COLUMNS), 1, greatest(level - 1, lit(0)))
    parent_revenue = F.sum("revenue").over(
        Window.partitionBy("month", level, parent_key)
    )
    share = when(level > 0, percent_of("revenue", parent_revenue)).alias("parent_share")
    return totals_df.select(
        "month", "level", *PLACE_COLUMNS, "row_count", "revenue", share
    )


def region_label_mismatch(sales_df: DataFrame, k: int = TOP_REGIONS) -> DataFrame:
    """Join each product line's top regions to its top country-based labels by slot.

    ``label_fits`` is false when the label refers to a location outside the paired region.
    """
    history_df = drop_null_keys(filter_history(sales_df), "product_line")
    region_cols = region_by_territory().alias("region"), region_by_country().alias(
        "label"
    )
    locations_df = materialize(revenue_by(history_df, "product_line", *region_cols))

    def get_top_k_by(key: str) -> DataFrame:
        ranked_df = top_k(
            sale_by(locations_df, "product_line", key), key, k, ["product_line"]
        )
        return ranked_df.withColumnRenamed("sale", f"{key}_revenue")

    paired_df = get_top_k_by("region").join(
        get_top_k_by("label"), ["product_line", "slot"], "full"
    )
    valid_pairs_df = locations_df.select(
        *_SERIES_KEYS, "label", lit(True).alias("label_fits")
    )
    flagged_df = paired_df.join(
        valid_pairs_df, [*_SERIES_KEYS, "label"], "left"
    ).fillna({"label_fits": False})
    return flagged_df.select(*paired_df.columns, "label_fits")


def three_level_drill_down(
    lines_df: DataFrame, max_regions: int = TOP_REGIONS, max_accounts: int = 3
) -> DataFrame:
    """Rank product lines, their top regions and each region's top accounts by historical revenue.

    Null keys are not ranked, but their rows still count toward parent-level totals.
    """
    history_df = drop_null_keys(filter_history(lines_df), "product_line")
    history_df = history_df.withColumn("region", region_by_territory())
    product_region_df = materialize(revenue_by(history_df, *_SERIES_KEYS))
    ranked_products_df = running_revenue(
        sale_by(product_region_df, "product_line"), "product_line"
    )
    region_totals_df = sale_by(
        drop_null_keys(product_region_df, "region"), *_SERIES_KEYS
    )
    top_regions_df = materialize(
        top_k(region_totals_df, "region", max_regions, ["product_line"])
    )
    account_lines_df = drop_null_keys(history_df, "account_id").select(
        *_SERIES_KEYS, "account_id", *AMOUNT_COLUMNS
    )
    account_totals_df = sale_by(
        keep_members(account_lines_df, top_regions_df, _SERIES_KEYS),
        *_SERIES_KEYS,
        "account_id",
    )
    top_accounts_df = top_k(account_totals_df, "account_id", max_accounts, _SERIES_KEYS)

    def rename_level_columns(ranked_df: DataFrame, prefix: str) -> DataFrame:
        return ranked_df.withColumnsRenamed(
            {"slot": f"{prefix}_slot", "sale": f"{prefix}_revenue"}
        )

    return (
        rename_level_columns(top_accounts_df, "account")
        .join(rename_level_columns(top_regions_df, "region"), _SERIES_KEYS)
        .join(rename_level_columns(ranked_products_df, "product"), "product_line")
        .select(
            *("product_slot", "product_line", "product_revenue"),
            *("region_slot", "region", "region_revenue"),
            *("account_slot", "account_id", "account_revenue"),
        )
    )


def product_region_peaks(sales_df: DataFrame) -> DataFrame:
    """Find the peak of the last twelve months per product line and region, treating gaps as 0."""
    anchor = Anchor.of(sales_df)
    peak = array_max("series")
    peak_month = anchor.month(size("series") - array_position("series", peak))
    return _product_region_series(sales_df, TRAILING, anchor).select(
        *_SERIES_KEYS,
        peak_month.alias("peak_month"),
        month_label(peak_month).alias("peak_label"),
        peak.alias("peak_revenue"),
        series_total("series").alias("total_revenue"),
        when(peak > 0, percent_of(element_at("series", -1), peak)).alias("current_pct"),
    )


def product_region_growth(sales_df: DataFrame) -> DataFrame:
    """Return twelve zero-filled months of revenue and growth rates per product line and region."""
    anchor = Anchor.of(sales_df)
    two_year_span = Span(0, TRAILING.oldest + 12)
    monthly_df = _product_region_series(sales_df, two_year_span, anchor).withColumn(
        "months_back", explode(sequence(lit(TRAILING.newest), lit(TRAILING.oldest)))
    )
    month_index = two_year_span.oldest - col("months_back")
    lagged = {
        offset: get("series", month_index - offset) for offset in (0, 1, 2, 3, 4, 5, 12)
    }
    return monthly_df.select(
        *_SERIES_KEYS,
        anchor.month(col("months_back")).alias("month"),
        lagged[0].alias("revenue"),
        growth_pct(lagged[0], lagged[1]).alias("month_growth"),
        block_growth_pct(
            [lagged[0], lagged[1], lagged[2]], [lagged[3], lagged[4], lagged[5]]
        ).alias("block_growth"),
        growth_pct(lagged[0], lagged[12]).alias("year_growth"),
    )


def _product_region_series(
    sales_df: DataFrame, span: Span, anchor: Anchor
) -> DataFrame:
    region_col = region_by_territory().alias("region")
    monthly_df = monthly_revenue(
        sales_df, "product_line", region_col, span=span, anchor=anchor
    )
    return monthly_series(monthly_df, _SERIES_KEYS, span)


def geography_members_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct locations, flagging those assigned to an unexpected territory."""
    return geography_members(read_sales(spark, data_dir))


def geography_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue at four geographic levels, with each row's share of its parent."""
    return cast_decimals_to_double(geography_rollup(read_sales(spark, data_dir)))


def region_label_mismatch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag country labels that do not match the territory bar in the same chart position."""
    return cast_decimals_to_double(region_label_mismatch(read_sales(spark, data_dir)))


def three_level_drill_down_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product line's top two regions and the top three accounts in each."""
    return cast_decimals_to_double(
        three_level_drill_down(read_order_lines(spark, data_dir))
    )


def product_region_peaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak month for each product line and region."""
    return cast_decimals_to_double(product_region_peaks(read_sales(spark, data_dir)))


def product_region_growth_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly, three-month and year-over-year growth for each product line and region."""
    return cast_decimals_to_double(product_region_growth(read_sales(spark, data_dir)))
