"""Drill-through queries: order lines enriched with reporting dimensions, and SQL reports."""

from importlib.resources import as_file, files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tallyboard.functions.dates import month_key, month_label, months_apart
from tallyboard.functions.money import line_revenue
from tallyboard.functions.regions import region_by_country, region_by_territory
from tallyboard.operators.frames import cast_decimals_to_double
from tallyboard.operators.periods import (
    CURRENT,
    HISTORY,
    TRAILING,
    anchor_date,
    attach_anchor,
)
from tallyboard.sources.statements import run_sql
from tallyboard.sources.tables import read_order_lines, read_sales

REGIONAL_REPORT = files("tallyboard.plans") / "statements" / "regional_revenue.sql"


def line_enrichment(lines_df: DataFrame) -> DataFrame:
    """Return the revenue, regions, month and reporting period flags for each order line."""
    periods = {"in_current": CURRENT, "in_trailing": TRAILING, "in_history": HISTORY}
    enriched_df = attach_anchor(lines_df, anchor_date(lines_df)).select(
        "line_id",
        line_revenue().alias("revenue"),
        region_by_territory().alias("region_by_territory"),
        region_by_country().alias("region_by_country"),
        month_key("order_date").alias("month_key"),
        month_label("order_date").alias("date_col"),
        months_apart("anchor_date", "order_date").cast("long").alias("months_back"),
    )
    return enriched_df.withColumns(
        {name: coalesce(span.holds(), lit(False)) for name, span in periods.items()}
    )


def line_enrichment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched order lines for drill-through from any report metric."""
    return cast_decimals_to_double(line_enrichment(read_order_lines(spark, data_dir)))


def sql_file_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bundled SQL file that reports twelve months of revenue by region."""
    with as_file(REGIONAL_REPORT) as sql_path:
        report_df = run_sql(
            spark, sql_path, path=True, order_lines=read_sales(spark, data_dir)
        )
    return cast_decimals_to_double(report_df)
