"""Run the monthly report refresh and archive point-in-time snapshots."""

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tallyboard.functions.money import MONEY
from tallyboard.operators.frames import cast_decimals_to_double
from tallyboard.operators.periods import (
    RANKING_LAG,
    TRAILING,
    Anchor,
    monthly_revenue,
    order_month,
)
from tallyboard.operators.totals import revenue_by
from tallyboard.plans.figures import report_figures
from tallyboard.plans.pack import RegionLabels, pack_datasets
from tallyboard.session import materialize, scratch_folder
from tallyboard.sources.snapshots import read_archive, write_snapshot
from tallyboard.sources.tables import read_order_lines, scan_sales, table_path

PRODUCT_REVENUE_SCHEMA = {"month": "date", "product_line": "string", "revenue": MONEY}


def refresh_reports(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    run_time: datetime,
    **options: Any
) -> DataFrame:
    """Validate the fact table at ``source`` and run ``publish_reports`` on it with ``options``."""
    return publish_reports(scan_sales(spark, source), output, run_time, **options)


def publish_reports(
    sales: DataFrame,
    output: str,
    run_time: datetime,
    region_labels: RegionLabels = "territory",
    lag: int = RANKING_LAG,
    format: str = "parquet",
) -> DataFrame:
    """Write the ten report datasets under ``<output>/<timestamp>`` and return their figures.

    Earlier snapshots are retained. Each snapshot is published atomically.
    """
    figures = report_figures(sales, lag)
    write_snapshot(pack_datasets(figures, region_labels), output, run_time, format)
    reported = figures.filter(col("report") != "region_slots")
    return reported.select("report", "slot", "name", "month", "revenue")


def archive_as_of(
    lines: DataFrame, root: str, run_times: Sequence[datetime]
) -> DataFrame:
    """Write a snapshot per run time from the rows loaded before it and return the full archive.

    A snapshot holds twelve months of revenue per product line. ``lines`` is scanned only once.
    """
    run_times = sorted(run_times)
    eligible_runs = [
        when(col("loaded_at") < lit(str(run_time)).cast("timestamp_ntz"), index)
        for index, run_time in enumerate(run_times)
    ]
    first_run = coalesce(*eligible_runs, lit(len(run_times))).alias("first_run")
    monthly = revenue_by(lines, first_run, "product_line", order_month())
    summary = materialize(monthly.withColumnRenamed("month", "order_date"))

    for index, run_time in enumerate(run_times):
        summary_as_of = summary.filter(col("first_run") <= index)
        revenue = monthly_revenue(summary_as_of, "product_line", span=TRAILING)
        write_snapshot(
            {"product_revenue": revenue.select(*PRODUCT_REVENUE_SCHEMA)}, root, run_time
        )
    return read_archive(
        lines.sparkSession, root, "product_revenue", PRODUCT_REVENUE_SCHEMA
    )


def report_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh now and return the figures used to build its datasets."""
    source = table_path(data_dir, "order_lines")
    output = scratch_folder(spark, "reports")
    return cast_decimals_to_double(
        refresh_reports(spark, source, output, datetime.now())
    )


def snapshot_publish_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive of three quarterly runs, the last just after the latest load month."""
    lines = read_order_lines(spark, data_dir)
    latest_load = Anchor.of(lines, "loaded_at")
    run_times = (
        [latest_load.midnight_starting(months_back) for months_back in (5, 2, -1)]
        if latest_load.day
        else []
    )
    return cast_decimals_to_double(
        archive_as_of(lines, scratch_folder(spark, "archive"), run_times)
    )
