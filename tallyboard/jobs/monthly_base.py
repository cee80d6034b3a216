"""Maintain the monthly summary that serves all standard reports without a fact table scan."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, to_date

from tallyboard.functions.dates import month_start
from tallyboard.functions.money import MONEY
from tallyboard.functions.regions import PLACE_COLUMNS
from tallyboard.jobs.refresh import publish_reports
from tallyboard.operators.frames import (
    cast_decimals_to_double,
    union_by_name,
    drop_null_keys,
)
from tallyboard.operators.periods import Anchor, summarize_months
from tallyboard.operators.totals import rows_and_revenue_by
from tallyboard.session import materialize, scratch_folder
from tallyboard.sources.folders import publish_table
from tallyboard.sources.incremental import MonthTable
from tallyboard.sources.schemas import SALES, conform_to_schema
from tallyboard.sources.tables import read_order_lines, read_sales

RUNNING_TOTALS_SCHEMA = {
    "row_count": "bigint",
    "revenue": MONEY,
    "first_load": "bigint",
    "last_load": "bigint",
}

# ``refresh_incrementally`` uses a load's exclusive end date as its load number.
_LOAD_NUMBER_FORMAT = "%Y%m%d"


def build_monthly_base(sales: DataFrame, target: str) -> DataFrame:
    """Write totals per product line and location, partitioned by month, excluding null dates."""
    base = summarize_months(
        drop_null_keys(sales, "order_date"), "product_line", *PLACE_COLUMNS
    )
    return publish_table(base, target, partition_by="month")


def base_as_sales(base: DataFrame) -> DataFrame:
    """Adapt a stored summary to the input schema of the standard reports and the report pack."""
    return base.withColumnRenamed("month", "order_date")


def running_summary(
    spark: SparkSession, root: str, location_columns: Sequence[str] = PLACE_COLUMNS
) -> MonthTable:
    """Return the table of monthly totals per product line and location for ``merge_loads``."""
    keys = {
        "month": "date",
        "product_line": "string",
        **dict.fromkeys(location_columns, "string"),
    }
    return MonthTable(spark, root, {**keys, **RUNNING_TOTALS_SCHEMA})


def merge_loads(summary: MonthTable, lines: DataFrame, load: Column) -> DataFrame:
    """Merge order lines into the summary in load number order and return the summary.

    ``load`` gives each row's load number, such as the ``month_key`` of ``loaded_at``. Loads that
    are already applied are skipped, so only merge complete loads. Late-arriving rows count in
    their order month, and only the affected month partitions are rewritten.
    """
    pending = drop_null_keys(lines, "order_date").filter(
        ~load.isin(summary.applied_batches())
    )
    with_month = pending.withColumn("month", month_start())
    totals = materialize(
        rows_and_revenue_by(with_month, load.alias("load"), *_keys(summary.schema))
    )
    updates = totals.withColumns({"first_load": col("load"), "last_load": col("load")})
    for load_number in sorted(totals.agg(collect_set("load")).first()[0]):
        summary.merge(
            updates.filter(col("load") == load_number), _merge_totals, batch=load_number
        )
    return summary.read()


def merge_timed_loads(
    summary: MonthTable, lines: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Run ``merge_loads`` by time: load 0 ends at the first cutoff and each cutoff starts a load.

    The scan starts at the first unapplied load, so older files are skipped.
    """
    first_unapplied = next(
        number for number in count() if not summary.has_applied(number)
    )
    if applied_cutoffs := cutoffs[:first_unapplied]:
        lines = lines.filter(_is_loaded_since(applied_cutoffs[-1]))
    load = sum((_is_loaded_since(cutoff).cast("int") for cutoff in cutoffs), lit(0))
    return merge_loads(summary, lines, load)


def refresh_incrementally(
    lines: DataFrame, summary_root: str, output: str, run_time: datetime, **options: Any
) -> DataFrame:
    """Run ``publish_reports`` from a persistent summary, reading only rows not yet merged.

    Results match a full refresh regardless of the time since the last run, provided the source is
    append-only and rows arrive in load day order. The latest load day may be incomplete, so its
    rows are included in the reports but only merged into the summary once a later day has begun.
    """
    summary = running_summary(lines.sparkSession, summary_root)
    unmerged = get_unmerged_lines(
        summary, conform_to_schema(lines, {**SALES, "loaded_at": "timestamp_ntz"})
    )
    latest_load = Anchor.of(unmerged, "loaded_at")
    is_closed = (
        (to_date("loaded_at") < latest_load.day_column)
        .eqNullSafe(True)
        .alias("is_closed")
    )
    with_month = drop_null_keys(unmerged, "order_date").withColumn(
        "month", month_start()
    )
    totals = materialize(
        rows_and_revenue_by(with_month, is_closed, *_keys(summary.schema))
    )
    if latest_load.day:
        load_number = int(latest_load.day.strftime(_LOAD_NUMBER_FORMAT))
        audit_columns = {"first_load": lit(load_number), "last_load": lit(load_number)}
        summary.merge(
            totals.filter("is_closed").withColumns(audit_columns),
            _merge_totals,
            batch=load_number,
        )
    sales = base_as_sales(
        union_by_name([summary.read(), totals.filter("not is_closed")])
    )
    return publish_reports(sales, output, run_time, **options)


def get_unmerged_lines(summary: MonthTable, lines: DataFrame) -> DataFrame:
    """Return the lines ``refresh_incrementally`` has not yet merged, using predicate pushdown."""
    if applied_loads := summary.applied_batches():
        watermark = datetime.strptime(str(applied_loads[-1]), _LOAD_NUMBER_FORMAT)
        lines = lines.filter(_is_loaded_since(watermark) | col("loaded_at").isNull())
    return lines


def _is_loaded_since(cutoff: datetime) -> Column:
    return col("loaded_at") >= lit(str(cutoff)).cast("timestamp_ntz")


def _keys(columns: Iterable[str]) -> list[str]:
    return [name for name in columns if name not in RUNNING_TOTALS_SCHEMA]


def _merge_totals(stored: DataFrame, load: DataFrame) -> DataFrame:
    return (
        stored.unionByName(load)
        .groupBy(*_keys(stored.columns))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("revenue").alias("revenue"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
    )


def monthly_base_build_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table into the stored monthly summary."""
    target = scratch_folder(spark, "monthly_base")
    return cast_decimals_to_double(
        build_monthly_base(read_sales(spark, data_dir), target)
    )


def monthly_base_incremental_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running summary after an initial load and the last three monthly loads."""
    summary = running_summary(
        spark, scratch_folder(spark, "running_summary"), ["territory"]
    )
    lines = read_order_lines(spark, data_dir)
    latest_load = Anchor.of(lines, "loaded_at")
    cutoffs = (
        [latest_load.midnight_starting(months_back) for months_back in (2, 1, 0)]
        if latest_load.day
        else []
    )
    return cast_decimals_to_double(merge_timed_loads(summary, lines, cutoffs))


def incremental_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first incremental refresh, which builds the summary that later runs extend."""
    paths = scratch_folder(spark, "running_summary"), scratch_folder(spark, "reports")
    lines = read_order_lines(spark, data_dir)
    return cast_decimals_to_double(refresh_incrementally(lines, *paths, datetime.now()))
