"""Streaming revenue aggregates and rankings over order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    collect_list,
    count,
    inline,
    lit,
    max_by,
    struct,
)

from tallyboard.functions.dates import month_start
from tallyboard.functions.money import AMOUNT_COLUMNS, MONEY, growth_pct
from tallyboard.functions.regions import region_by_territory
from tallyboard.operators.frames import (
    fill_zero,
    cast_decimals_to_double,
    drop_null_keys,
)
from tallyboard.operators.periods import (
    CURRENT,
    PREVIOUS,
    Span,
    anchor_date,
    attach_anchor,
    monthly_revenue,
    order_month,
)
from tallyboard.operators.ranking import top_k
from tallyboard.operators.totals import revenue_by, revenue_where, rows_and_revenue_by
from tallyboard.operators.trends import best_month, share_of_total
from tallyboard.plans.figures import TOP_PRODUCTS
from tallyboard.plans.reports import product_mix
from tallyboard.session import scratch_folder
from tallyboard.sources.incremental import BatchTable, KeyedTable, MonthTable
from tallyboard.streaming.runner import StreamJob, stream_table

MONTHLY_TOTALS = {
    "month": "date",
    "product_line": "string",
    "region": "string",
    "row_count": "bigint",
    "revenue": MONEY,
}
PRODUCT_MIX = {
    "slot": "bigint",
    "product_line": "string",
    "sale": MONEY,
    "share": "bigint",
    "anchor_month": "date",
}
TERRITORY_LEADERS = {
    "territory": "string",
    "slot": "bigint",
    "product_line": "string",
    "cm": MONEY,
    "pm1": MONEY,
    "cm_vs_pm": "decimal(38,2)",
}
ACCOUNT_PEAKS = {
    "account_id": "bigint",
    "active_months": "bigint",
    "peak_month": "date",
    "peak_revenue": MONEY,
    "latest_month": "date",
    "latest_revenue": MONEY,
}


class MonthlyRevenue(StreamJob):
    """Maintains row counts and revenue per order month, product line and region in ``totals``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.totals = MonthTable(spark, f"{folder}/totals", MONTHLY_TOTALS)

    def transform(self, lines: DataFrame) -> DataFrame:
        dated_lines = drop_null_keys(lines, "order_date")
        region = region_by_territory().alias("region")
        return rows_and_revenue_by(dated_lines, order_month(), "product_line", region)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.merge(batch_df, self._overwrite_changed, batch_id)

    @staticmethod
    def _overwrite_changed(existing: DataFrame, updates: DataFrame) -> DataFrame:
        join_condition = [
            existing[key].eqNullSafe(updates[key])
            for key in ("month", "product_line", "region")
        ]
        return (
            existing.join(updates, join_condition, "left_anti")
            .unionByName(updates)
            .repartition("month")
        )


class ProductMix(StreamJob):
    """Maintains the top six product lines by historical revenue, with shares, in ``ranking``.

    State is kept per month because a later order date moves whole months into the history window.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.ranking = BatchTable(spark, f"{folder}/ranking", PRODUCT_MIX)

    def transform(self, lines: DataFrame) -> DataFrame:
        return revenue_by(lines, "product_line", month_start().alias("order_date"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        mix = attach_anchor(
            share_of_total(product_mix(batch_df)), anchor_date(batch_df)
        )
        self.ranking.replace(
            mix.withColumnRenamed("anchor_date", "anchor_month"), batch_id
        )


class TerritoryLeaders(StreamJob):
    """Maintains the latest month's top product lines per territory, with growth, in ``board``."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.board = BatchTable(spark, f"{folder}/board", TERRITORY_LEADERS)

    def transform(self, lines: DataFrame) -> DataFrame:
        return revenue_by(
            lines, "territory", "product_line", month_start().alias("order_date")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        group_keys = ["territory", "product_line"]
        monthly_totals = drop_null_keys(
            monthly_revenue(batch_df, *group_keys, span=Span(0, 1)), *group_keys
        )
        product_totals = monthly_totals.groupBy(*group_keys).agg(
            bool_or(CURRENT.holds()).alias("is_selling"),
            revenue_where(CURRENT.holds()).alias("cm"),
            revenue_where(PREVIOUS.holds()).alias("pm1"),
        )
        leaders = top_k(
            product_totals.filter("is_selling"),
            "product_line",
            TOP_PRODUCTS,
            group_keys[:1],
            "cm",
        )
        self.board.replace(
            leaders.withColumn("cm_vs_pm", growth_pct("cm", "pm1")), batch_id
        )


class AccountPeaks(StreamJob):
    """Maintains each account's peak revenue month and latest month in ``accounts``.

    A product return can shift the peak to any other month, so each account's row also stores its
    monthly totals. Each batch is pre-aggregated by account and month, reads only the ``buckets``
    containing its accounts, and upserts only those accounts.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 32) -> None:
        super().__init__(folder)
        state_schema = {
            "months": f"array<struct<month: date, revenue: {MONEY}>>",
            "batch": "bigint",
        }
        root = f"{folder}/accounts"
        schema = {**ACCOUNT_PEAKS, **state_schema}
        self.accounts = KeyedTable(
            spark, root, schema, ["account_id"], ["batch"], buckets=buckets
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        valid_lines = drop_null_keys(lines, "account_id", "order_date")
        return valid_lines.select("account_id", order_month(), *AMOUNT_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_totals = self.accounts.read(keys=batch_df).select(
            "account_id", inline("months")
        )
        batch_totals = revenue_by(batch_df, "account_id", "month")
        monthly_totals = fill_zero(
            revenue_by(existing_totals.unionByName(batch_totals), "account_id", "month")
        )
        updates = monthly_totals.groupBy("account_id").agg(
            count("*").alias("active_months"),
            best_month().alias("peak_month"),
            F.max("revenue").alias("peak_revenue"),
            F.max("month").alias("latest_month"),
            max_by("revenue", "month").alias("latest_revenue"),
            collect_list(struct("month", "revenue")).alias("months"),
        )
        self.accounts.upsert(updates.withColumn("batch", lit(batch_id)), batch_id)


def stream_monthly_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by product line and region after processing all order lines."""
    job = MonthlyRevenue(spark, scratch_folder(spark, "monthly_revenue"))
    job.catch_up(stream_table(spark, data_dir, "order_lines"))
    return cast_decimals_to_double(job.totals.read())


def stream_product_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-six product mix after processing all order lines."""
    job = ProductMix(spark, scratch_folder(spark, "product_mix"))
    job.catch_up(stream_table(spark, data_dir, "order_lines"))
    return cast_decimals_to_double(job.ranking.read())


def stream_territory_leaders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each territory's top three product lines after processing all order lines."""
    job = TerritoryLeaders(spark, scratch_folder(spark, "territory_leaders"))
    job.catch_up(stream_table(spark, data_dir, "order_lines"))
    return cast_decimals_to_double(job.board.read())


def stream_account_peaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's peak and latest month after processing all order lines."""
    job = AccountPeaks(spark, scratch_folder(spark, "account_peaks"))
    job.catch_up(stream_table(spark, data_dir, "order_lines"))
    return cast_decimals_to_double(job.accounts.read().select(*ACCOUNT_PEAKS))
