"""Generate reports in bulk for every past month, country or request."""

import math
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    explode,
    lit,
    lower,
    month,
    percentile_approx,
    regexp_replace,
    sha2,
    substring,
    year,
)

from tallyboard.functions.dates import is_in_dates
from tallyboard.functions.money import MONEY, or_zero
from tallyboard.operators.frames import (
    fill_zero,
    cast_decimals_to_double,
    union_by_name,
    drop_null_keys,
)
from tallyboard.operators.periods import (
    RANKING_LAG,
    Anchor,
    materialize_monthly_revenue,
    order_month,
)
from tallyboard.operators.ranking import top_k
from tallyboard.operators.totals import revenue_by
from tallyboard.operators.trends import pivot_by_slot, unpivot_slots, slot_columns
from tallyboard.plans.figures import MIX_PRODUCTS, TOP_PRODUCTS, product_leaderboard
from tallyboard.plans.requests import build_requested_packs
from tallyboard.session import materialize, scratch_folder
from tallyboard.sources.folders import publish_table
from tallyboard.sources.incremental import BatchTable, MonthTable
from tallyboard.sources.tables import read_order_lines, read_sales, read_table

BACKFILLED_RANKING_SCHEMA = {
    "anchor_month": "date",
    "slot": "bigint",
    "product_line": "string",
    "sale": MONEY,
    "month_revenue": MONEY,
}

DELIVERED_PACKS_SCHEMA = {
    "request_id": "bigint",
    "status": "string",
    "anchor_month": "date",
    "dataset": "string",
    "position": "bigint",
    "category": "string",
    "slot": "bigint",
    "field": "string",
    "value": MONEY,
    "text": "string",
}


def backfill_rankings(
    sales: DataFrame,
    root: str,
    k: int = MIX_PRODUCTS,
    lag: int = RANKING_LAG,
    months_per_commit: int = 36,
) -> DataFrame:
    """Write the product ranking as of every month with orders, partitioned by month.

    Months already under ``root`` are skipped, so an interrupted backfill can resume.
    """
    table = MonthTable(
        sales.sparkSession, root, BACKFILLED_RANKING_SCHEMA, "anchor_month"
    )
    monthly = revenue_by(
        drop_null_keys(sales, "order_date"), "product_line", order_month()
    )
    monthly = materialize(monthly.withColumnRenamed("month", "anchor_month"))
    rankings = materialize(_monthly_rankings(monthly, k, lag))
    pending = sorted(table.months_in(rankings) - table.months())
    for months in batched(pending, months_per_commit):
        table.append(rankings.filter(is_in_dates("anchor_month", months)))
    return table.read()


def country_trends(sales: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return each country's top product lines over the trailing twelve months, gaps zero-filled."""
    group_keys = ["country"]
    monthly = drop_null_keys(
        materialize_monthly_revenue(sales, "country", "product_line"),
        "country",
        "product_line",
    )
    leaderboard = product_leaderboard(fill_zero(monthly), k, by=group_keys)
    unpivoted = unpivot_slots(
        pivot_by_slot(leaderboard.months, k, "p", by=group_keys), slot_columns("p", k)
    )
    return unpivoted.join(leaderboard.slots, ["country", "slot"]).selectExpr(
        "country",
        "slot",
        "name as product_line",
        "month",
        "date_col",
        "value as revenue",
    )


def burst_by_country(sales: DataFrame, target: str, k: int = TOP_PRODUCTS) -> DataFrame:
    """Write the trends with one partition per country and read them back."""
    trends = country_trends(sales, k).withColumn(
        "folder", _safe_folder_name(col("country"))
    )
    return publish_table(trends, target, partition_by="folder").drop("folder")


def deliver_packs(
    requests: DataFrame,
    lines: DataFrame,
    root: str,
    requests_per_commit: int = 10_000_000,
) -> DataFrame:
    """Write the ten datasets of each pending request in long format and return all deliveries.

    A pack uses its request's account, territory, report month and lag; ``top_k`` is ignored.
    An invalid request, or one without data, produces a single status-only row. Large queues are
    processed in separately committed batches, so a rerun resumes with the requests that are
    still pending.
    """
    table = BatchTable(requests.sparkSession, root, DELIVERED_PACKS_SCHEMA)
    delivered = table.read().select("request_id").distinct()
    pending = materialize(requests.join(delivered, "request_id", "left_anti"))
    anchor = Anchor.of(lines)
    for batch in _batch_requests(pending, requests_per_commit):
        packs = build_requested_packs(batch, lines, anchor)
        # Sorted files enable data skipping when reading a single request.
        table.append(
            packs.sortWithinPartitions("request_id", "dataset", "position", "slot")
        )
    return table.read()


def _batch_requests(requests: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Yield all requests in batches of about ``batch_size``, lowest request IDs first."""
    num_batches = math.ceil(requests.count() / batch_size)
    if num_batches > 1:
        boundaries = percentile_approx(
            "request_id", [i / num_batches for i in range(1, num_batches)]
        )
        for last_id in requests.agg(boundaries).first()[0]:
            yield requests.filter(col("request_id") <= last_id)
            requests = requests.filter(col("request_id") > last_id)
    if num_batches:
        yield requests


def _monthly_rankings(monthly: DataFrame, k: int, lag: int) -> DataFrame:
    """Compute the rankings for all months at once from one running total per product line."""
    # A product line is ranked in an anchor month even if it had no sales that month.
    anchors = monthly.agg(collect_set("anchor_month")).scalar()
    products = monthly.select("product_line").distinct().withColumn("anchors", anchors)
    month_spine = products.select(
        "product_line", explode("anchors").alias("anchor_month")
    )
    dense_monthly = (
        union_by_name([monthly.withColumn("sold", lit(True)), month_spine])
        .groupBy("product_line", "anchor_month")
        .agg(F.sum("revenue").alias("revenue"), F.max("sold").alias("sold"))
    )
    month_number = year("anchor_month") * 12 + month("anchor_month")
    history_window = (
        Window.partitionBy("product_line")
        .orderBy(month_number)
        .rangeBetween(Window.unboundedPreceding, -lag)
    )
    running_totals = dense_monthly.withColumns(
        {
            "sale": F.sum("revenue").over(history_window),
            "competes": F.max("sold").over(history_window),
            "month_revenue": or_zero("revenue"),
        }
    )
    return top_k(running_totals.filter("competes"), "product_line", k, ["anchor_month"])


def _safe_folder_name(name: Column) -> Column:
    """Build a short, filesystem-safe ASCII slug with a hash suffix to avoid collisions."""
    slug = regexp_replace(lower(name), "[^a-z0-9]+", "-")
    return concat(substring(slug, 1, 40), lit("-"), substring(sha2(name, 256), 1, 16))


def top_products_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top-six product ranking as of every past month."""
    root = scratch_folder(spark, "rankings")
    return cast_decimals_to_double(backfill_rankings(read_sales(spark, data_dir), root))


def country_report_burst_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-three product trend for every country."""
    target = scratch_folder(spark, "countries")
    return cast_decimals_to_double(
        burst_by_country(read_sales(spark, data_dir), target)
    )


def requested_report_packs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart points, card texts and table cells delivered for every queued request."""
    requests = read_table(spark, data_dir, "report_requests")
    root = scratch_folder(spark, "packs")
    return cast_decimals_to_double(
        deliver_packs(requests, read_order_lines(spark, data_dir), root)
    )
