"""Standard reports for every buyer account. Output size grows with the number of accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.frames import (
    fill_zero,
    cast_decimals_to_double,
    drop_null_keys,
)
from tallyboard.operators.hierarchy import find_roots
from tallyboard.operators.joins import lookup_join
from tallyboard.operators.ordering import rank_by_revenue
from tallyboard.operators.periods import HALF_YEAR, filter_history, monthly_revenue
from tallyboard.operators.ranking import top_k
from tallyboard.operators.totals import revenue_by, sale_by
from tallyboard.operators.trends import share_of_total, six_month_scorecard
from tallyboard.plans.figures import MIX_PRODUCTS
from tallyboard.session import materialize
from tallyboard.sources.tables import read_order_lines, read_table


def account_revenue_rank(lines_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Rank buyer accounts by historical revenue, overall and within their home territory."""
    totals_df = revenue_by(
        drop_null_keys(filter_history(lines_df), "account_id"),
        "account_id",
        name="sale",
    )
    enriched_df = totals_df.join(
        accounts_df.select("account_id", "territory"), "account_id", "left"
    )
    ranked_df = rank_by_revenue(enriched_df, "account_id", name="overall_rank")
    ranked_df = rank_by_revenue(
        ranked_df, "account_id", ["territory"], name="territory_rank"
    )
    return ranked_df.select(
        "account_id", "territory", "sale", "overall_rank", "territory_rank"
    )


def account_scorecards(lines_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Build an unrounded six-month scorecard for each account with orders in that period."""
    monthly_df = drop_null_keys(
        monthly_revenue(lines_df, "account_id", span=HALF_YEAR), "account_id"
    )
    names_df = accounts_df.select("account_id", "account_name")
    return names_df.join(
        six_month_scorecard(monthly_df, ["account_id"]), "account_id", "right"
    )


def account_product_mix(lines_df: DataFrame, k: int = MIX_PRODUCTS) -> DataFrame:
    """Return each account's top product lines by historical revenue, with their top-k shares."""
    keys = ["account_id", "product_line"]
    totals_df = sale_by(drop_null_keys(filter_history(lines_df), *keys), *keys)
    top_df = share_of_total(
        top_k(totals_df, "product_line", k, ["account_id"]), by=["account_id"]
    )
    return top_df.select("account_id", "slot", "product_line", "sale", "share")


def account_group_revenue(accounts_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each account's ultimate parent, own revenue and total corporate group revenue.

    Accounts whose parent chain contains a cycle are not assigned to a group.
    """
    roots_df = find_roots(accounts_df, "account_id", "parent_account_id")
    account_totals_df = revenue_by(
        drop_null_keys(lines_df, "account_id"), "account_id", name="own_revenue"
    )
    members_df = roots_df.withColumnRenamed("root", "group_id").join(
        account_totals_df, "account_id", "left"
    )
    members_df = materialize(fill_zero(members_df, ["own_revenue"]))
    group_totals_df = members_df.groupBy("group_id").agg(
        F.sum("own_revenue").alias("group_revenue")
    )
    return lookup_join(members_df, group_totals_df, ["group_id"], "left").select(
        "account_id", "group_id", "depth", "own_revenue", "group_revenue"
    )


def account_revenue_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyer accounts by revenue, with ties sharing a rank."""
    accounts_df = read_table(spark, data_dir, "buyer_accounts")
    return cast_decimals_to_double(
        account_revenue_rank(read_order_lines(spark, data_dir), accounts_df)
    )


def account_scorecards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six monthly totals plus monthly and three-month growth for each buyer account."""
    accounts_df = read_table(spark, data_dir, "buyer_accounts")
    return cast_decimals_to_double(
        account_scorecards(read_order_lines(spark, data_dir), accounts_df)
    )


def account_product_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top six product lines and their revenue shares."""
    return cast_decimals_to_double(
        account_product_mix(read_order_lines(spark, data_dir))
    )


def account_group_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by account and by corporate group."""
    accounts_df = read_table(spark, data_dir, "buyer_accounts")
    return cast_decimals_to_double(
        account_group_revenue(accounts_df, read_order_lines(spark, data_dir))
    )
