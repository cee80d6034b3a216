"""Build the fact table used by the reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallyboard.functions.dates import month_start
from tallyboard.functions.regions import HOME_TERRITORY, region_by_territory
from tallyboard.operators.frames import cast_decimals_to_double
from tallyboard.operators.joins import HotKeys, lookup_join, salted_join
from tallyboard.operators.periods import order_month
from tallyboard.operators.totals import revenue_sum, rows_and_revenue_by
from tallyboard.session import scratch_folder
from tallyboard.sources.folders import publish_table
from tallyboard.sources.schemas import (
    PARTITION_COLUMN,
    LAYOUT_METADATA,
    SALES,
    mark_month_partitioned,
)
from tallyboard.sources.tables import scan_sales, table_path

STAR_TABLES = ("lineitem", "orders", "part", "customer", "nation", "region")

# The home territory's name in the normalised schema.
_HOME_REGION = "AMERICA"


def load_fact_table(
    spark: SparkSession,
    source: str | DataFrame,
    target: str,
    column_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the seven typed report columns partitioned by order month and read them back.

    Rows with a null date get their own partition. Each load overwrites the previous one. Parquet
    files that are roughly sorted by time are loaded without a shuffle.
    """
    sales = scan_sales(spark, source, column_map).withColumn(
        PARTITION_COLUMN, month_start()
    )
    is_scan = not isinstance(source, DataFrame)
    return mark_month_partitioned(
        publish_table(sales, target, PARTITION_COLUMN, LAYOUT_METADATA, is_scan)
    )


def compute_control_totals(facts: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciling a loaded table with its source."""
    # Pre-aggregate by product line so that the distinct count needs no second pass.
    product_totals = facts.groupBy(
        col(PARTITION_COLUMN).alias("month"), "product_line"
    ).agg(
        count("*").alias("row_count"),
        F.sum("quantity_ordered").alias("quantity"),
        count_if(col("territory") == HOME_TERRITORY).alias("na_rows"),
        revenue_sum(facts).alias("revenue"),
    )
    return product_totals.groupBy("month").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("quantity").alias("quantity"),
        count("product_line").alias("product_lines"),
        F.sum("na_rows").alias("na_rows"),
        F.sum("revenue").alias("revenue"),
    )


def flatten_orders(
    lineitem: DataFrame,
    orders: DataFrame,
    part: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    region: DataFrame,
) -> DataFrame:
    """Denormalise a TPC-H style schema into the seven report columns, one row per line item.

    Line items without a matching order, part or location are dropped, and numbers that do not fit
    their target type become null. The market segment is used as the state.
    """
    territory = when(col("r_name") == _HOME_REGION, HOME_TERRITORY).otherwise(
        col("r_name")
    )
    countries = nation.join(region, col("n_regionkey") == col("r_regionkey")).select(
        col("n_nationkey").alias("nation_key"),
        territory.alias("territory"),
        col("n_name").alias("country"),
    )
    buyers = customer.selectExpr(
        "c_custkey as buyer_key", "c_nationkey as nation_key", "c_mktsegment as state"
    )
    order_headers = orders.selectExpr(
        "o_orderkey as order_key",
        "o_custkey as buyer_key",
        "date(o_orderdate) as order_date",
    )
    products = part.select(
        col("p_partkey").alias("part_key"),
        col("p_brand").alias("product_line"),
        col("p_retailprice").try_cast(SALES["price_each"]).alias("price_each"),
    )
    items = lineitem.select(
        col("l_orderkey").alias("order_key"),
        col("l_partkey").alias("part_key"),
        col("l_quantity").try_cast(SALES["quantity_ordered"]).alias("quantity_ordered"),
    )

    # Order the joins so that hot key detection always runs on a plain scan, not a join result.
    enriched_orders = lookup_join(
        order_headers, lookup_join(buyers, countries, ["nation_key"]), ["buyer_key"]
    )
    item_hot_keys = HotKeys(items, ["part_key"], ["order_key"])
    enriched_items = lookup_join(items, products, ["part_key"], hot_keys=item_hot_keys)
    return salted_join(
        enriched_items, enriched_orders, ["order_key"], hot_keys=item_hot_keys
    ).select(*SALES)


def fact_table_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order lines into a month-partitioned table and return its control totals."""
    source = table_path(data_dir, "order_lines")
    target = scratch_folder(spark, "sales")
    return cast_decimals_to_double(
        compute_control_totals(load_fact_table(spark, source, target))
    )


def star_schema_fact_build_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the denormalised fact table and aggregate it by month, product line and region."""
    tables = {
        name: spark.read.parquet(table_path(data_dir, name)) for name in STAR_TABLES
    }
    facts = publish_table(flatten_orders(**tables), scratch_folder(spark, "sales"))
    region = region_by_territory().alias("region")
    return cast_decimals_to_double(
        rows_and_revenue_by(facts, order_month(), "product_line", region)
    )
