"""Example queries for projections, derived columns and filters on order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyboard.functions.money import line_revenue
from tallyboard.functions.regions import (
    HOME_TERRITORY,
    PLACE_COLUMNS,
    region_by_country,
    region_by_territory,
)
from tallyboard.operators.frames import cast_decimals_to_double
from tallyboard.operators.joins import attach_slot, filter_by_scalar, keep_members
from tallyboard.operators.periods import (
    TRAILING,
    Anchor,
    anchor_date,
    attach_anchor,
    filter_history,
    filter_month,
    filter_trailing,
)
from tallyboard.plans.reports import top_products
from tallyboard.session import materialize
from tallyboard.sources.tables import (
    read_order_lines,
    read_sales,
    scan_sales,
    table_path,
)


def scan_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the seven report columns for all order lines."""
    return cast_decimals_to_double(
        scan_sales(spark, table_path(data_dir, "order_lines"))
    )


def project_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all report columns, rename ``quantity_ordered`` to ``units`` and add the region."""
    renamed = read_sales(spark, data_dir).withColumnRenamed("quantity_ordered", "units")
    return cast_decimals_to_double(
        renamed.select("*", region_by_territory().alias("region"))
    )


def line_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue of each order line."""
    order_lines = read_order_lines(spark, data_dir)
    return cast_decimals_to_double(
        order_lines.select("line_id", line_revenue().alias("revenue"))
    )


def region_by_territory_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct location to the territory-based region used in bar charts."""
    locations = read_sales(spark, data_dir).select(*PLACE_COLUMNS).distinct()
    return locations.withColumn("region", region_by_territory())


def region_by_country_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct location to its country-based region."""
    locations = read_sales(spark, data_dir).select(*PLACE_COLUMNS).distinct()
    return locations.withColumn("region", region_by_country())


def filter_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter order lines to the historical period used for rankings."""
    return cast_decimals_to_double(filter_history(read_sales(spark, data_dir)))


def filter_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter order lines to the current month."""
    return cast_decimals_to_double(filter_month(read_sales(spark, data_dir)))


def filter_trailing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter order lines to the trailing twelve months."""
    return cast_decimals_to_double(filter_trailing(read_sales(spark, data_dir)))


def filter_all_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select home-territory returns in the last twelve months; a null predicate drops the row."""
    sales = read_sales(spark, data_dir)
    is_home_return = (col("territory") == HOME_TERRITORY) & (
        col("quantity_ordered") < 0
    )
    return cast_decimals_to_double(
        sales.filter(is_home_return & Anchor.of(sales).covers(TRAILING))
    )


def attach_anchor_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's date with the latest order date in the table."""
    order_lines = read_order_lines(spark, data_dir)
    return attach_anchor(
        order_lines.select("line_id", "order_date"), anchor_date(order_lines)
    )


def keep_members_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter order lines to the top three product lines."""
    sales = read_sales(spark, data_dir)
    return cast_decimals_to_double(
        keep_members(sales, materialize(top_products(sales)), ["product_line"])
    )


def filter_by_scalar_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter order lines to the top product line."""
    sales = read_sales(spark, data_dir)
    top_product = top_products(sales, k=1).select("product_line")
    return cast_decimals_to_double(filter_by_scalar(sales, "product_line", top_product))


def attach_slot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines for the top three product lines with each product's ranking slot."""
    order_lines = read_order_lines(spark, data_dir)
    return attach_slot(
        order_lines.select("product_line", "line_id"),
        top_products(order_lines),
        "product_line",
    )
