"""Full-catalog product analysis: name variants, SKU Pareto, shares, ranks and hierarchy rollups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lag,
    lit,
    map_from_entries,
    rank,
    row_number,
    struct,
    try_element_at,
    when,
)

from tallyboard.functions.dates import shift_months
from tallyboard.functions.money import or_zero, percent_of
from tallyboard.functions.text import normalize_spelling
from tallyboard.operators.frames import (
    fill_zero,
    cast_decimals_to_double,
    drop_null_keys,
)
from tallyboard.operators.hierarchy import ancestors
from tallyboard.operators.ordering import running_revenue
from tallyboard.operators.periods import (
    HISTORY,
    TRAILING,
    materialize_monthly_revenue,
    filter_history,
    monthly_revenue,
    order_month,
)
from tallyboard.operators.ranking import most_common, top_k
from tallyboard.operators.totals import revenue_by, rows_and_revenue_by, sale_by
from tallyboard.plans.figures import MIX_PRODUCTS, TOP_PRODUCTS
from tallyboard.session import materialize
from tallyboard.sources.tables import read_order_lines, read_sales, read_table


def product_ranking_any_case(sales: DataFrame) -> DataFrame:
    """Rank all product lines by historical revenue, merging case and accent variants of a name.

    Each product line is labeled with its most frequent spelling.
    """
    history = drop_null_keys(filter_history(sales), "product_line")
    spelling_totals = rows_and_revenue_by(history, "product_line")
    products = (
        spelling_totals.withColumn("folded", normalize_spelling("product_line"))
        .groupBy("folded")
        .agg(
            most_common("product_line").alias("product_line"),
            count("*").alias("spellings"),
            or_zero(F.sum("revenue")).alias("sale"),
        )
    )
    ranked = running_revenue(products, "product_line")
    return ranked.select("slot", "product_line", "spellings", "sale")


def product_code_pareto(order_lines: DataFrame, core_percent: int = 80) -> DataFrame:
    """Rank each product line's SKUs by historical revenue and compute their cumulative share.

    Core SKUs are the top sellers needed to reach ``core_percent`` of the product line's revenue.
    """
    sku_keys = ["product_line", "product_code"]
    sku_totals = sale_by(
        drop_null_keys(filter_history(order_lines), *sku_keys), *sku_keys
    ).filter(col("sale") > 0)
    previous_running_total = col("running_sale") - col("sale")
    return running_revenue(sku_totals, "product_code", ["product_line"]).select(
        *sku_keys,
        "sale",
        col("slot").alias("position"),
        percent_of("running_sale", "total_sale").alias("running_share"),
        (previous_running_total * 100 < col("total_sale") * core_percent).alias(
            "is_core"
        ),
    )


def monthly_mix_with_other(sales: DataFrame, k: int = MIX_PRODUCTS) -> DataFrame:
    """Return the top product lines' monthly revenue shares, with all others in slot ``k + 1``."""
    monthly = materialize_monthly_revenue(sales, "product_line")
    totals = sale_by(
        drop_null_keys(monthly.filter(HISTORY.holds()), "product_line"), "product_line"
    )
    top_products = materialize(
        top_k(totals, "product_line", k).select("slot", "product_line")
    )
    other_bucket = struct(
        lit(k + 1).cast("long").alias("slot"),
        lit(None).cast("string").alias("product_line"),
    )
    all_series = top_products.agg(
        array_append(collect_list(struct(*top_products.columns)), other_bucket)
    ).scalar()

    with_slot = monthly.filter(TRAILING.holds()).join(
        broadcast(top_products), "product_line", "left"
    )
    slot_totals = revenue_by(with_slot.fillna({"slot": k + 1}), "month", "slot")
    monthly_totals = slot_totals.groupBy("month").agg(
        map_from_entries(collect_list(struct("slot", "revenue"))).alias("by_slot"),
        F.sum("revenue").alias("total"),
    )
    grid = monthly_totals.withColumn("series", all_series).select("*", inline("series"))
    revenue = or_zero(try_element_at("by_slot", "slot"))
    share = percent_of(revenue, "total").alias("share")
    return grid.select("month", "slot", "product_line", revenue.alias("revenue"), share)


def monthly_rank_movement(sales: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Rank product lines per territory and month, and include the previous month's rank.

    ``leader_streak`` counts consecutive calendar months in the top ``k``, up to and including
    the row's month.
    """
    valid_sales = drop_null_keys(sales, "order_date", "territory", "product_line")
    monthly = fill_zero(
        revenue_by(valid_sales, "territory", order_month(), "product_line")
    )
    rank_window = Window.partitionBy("territory", "month").orderBy(desc("revenue"))
    ranked = monthly.withColumn("revenue_rank", rank().over(rank_window).cast("long"))

    history_window = Window.partitionBy("territory", "product_line").orderBy("month")
    is_consecutive = lag("month").over(history_window) == shift_months("month", 1)
    with_previous_rank = ranked.withColumns(
        {
            "previous_rank": when(
                is_consecutive, lag("revenue_rank").over(history_window)
            ),
            "step": row_number().over(history_window),
        }
    )
    was_in_top_k = coalesce(col("previous_rank") <= k, lit(False))
    streak_start = F.max(when(~was_in_top_k, col("step"))).over(history_window)
    streak = when(col("revenue_rank") <= k, col("step") - streak_start + 1)
    return with_previous_rank.withColumn(
        "leader_streak", or_zero(streak).cast("long")
    ).drop("step")


def product_tree_rollup(tree: DataFrame, sales: DataFrame) -> DataFrame:
    """Return twelve months of revenue for each hierarchy node, including its descendants."""
    ancestor_pairs = ancestors(tree, "node_name", "parent_name").toDF(
        "product_line", "node_name"
    )
    monthly = monthly_revenue(sales, "product_line", span=TRAILING)
    return (
        monthly.join(ancestor_pairs, "product_line")
        .groupBy("node_name", "month")
        .agg(
            count("*").alias("product_lines"),
            or_zero(F.sum("revenue")).alias("revenue"),
        )
    )


def product_ranking_any_case_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product ranking with case- and accent-insensitive name matching."""
    return cast_decimals_to_double(
        product_ranking_any_case(read_sales(spark, data_dir))
    )


def product_code_pareto_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto analysis of SKU revenue within each product line."""
    return cast_decimals_to_double(
        product_code_pareto(read_order_lines(spark, data_dir))
    )


def monthly_mix_with_other_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue shares for the top six product lines and all others combined."""
    return cast_decimals_to_double(monthly_mix_with_other(read_sales(spark, data_dir)))


def monthly_rank_movement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly product ranks per territory, with consecutive months in the top three."""
    return cast_decimals_to_double(monthly_rank_movement(read_sales(spark, data_dir)))


def product_tree_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve-month trend rolled up the product hierarchy."""
    tree = read_table(spark, data_dir, "product_tree")
    return cast_decimals_to_double(
        product_tree_rollup(tree, read_sales(spark, data_dir))
    )
