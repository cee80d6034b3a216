"""Ingest web shop messages as fact rows and monitor daily loads."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, when

from tallyboard.functions.dates import months_apart
from tallyboard.functions.money import AMOUNT_COLUMNS, MONEY, or_zero, total_revenue
from tallyboard.functions.regions import PLACE_COLUMNS
from tallyboard.operators.frames import (
    cast_decimals_to_double,
    union_by_name,
    drop_null_keys,
)
from tallyboard.operators.joins import lookup_join
from tallyboard.operators.periods import RANKING_LAG
from tallyboard.session import cached, clone_session, scratch_folder
from tallyboard.sources.incremental import BatchTable
from tallyboard.sources.json_messages import (
    PARSER_SETTINGS,
    explode_message_lines,
    parse_messages,
)
from tallyboard.sources.schemas import SALES, TABLES
from tallyboard.sources.tables import read_table
from tallyboard.streaming.memory import DeduplicationStore
from tallyboard.streaming.runner import StreamJob, stream_table

# The web shop's prices are JSON numbers and are stored as sent, without rounding to cents.
WEB_ORDER_LINES = {
    "message_id": "bigint",
    "line_no": "bigint",
    "account_id": "bigint",
    **SALES,
    "price_each": "double",
}
MESSAGES = TABLES["order_messages"]
REJECTED_MESSAGES = {**MESSAGES, "problem": "string"}
DAILY_LOADS = {
    "load_date": "date",
    "row_count": "bigint",
    "line_count": "bigint",
    "late_rows": "bigint",
    "late_revenue": MONEY,
    "newest_order_date": "date",
}


class OrderIngestion(StreamJob):
    """Parses deduplicated JSON order messages into ``lines``; invalid ones go to ``quarantine``.

    ``load_accounts`` is called for every batch so that the lookup includes newly created accounts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, load_accounts: Callable[[], DataFrame]
    ) -> None:
        super().__init__(folder)
        spark = clone_session(spark, PARSER_SETTINGS)
        self.lines = BatchTable(spark, f"{folder}/lines", WEB_ORDER_LINES)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", REJECTED_MESSAGES)
        self._seen = DeduplicationStore(
            spark, f"{folder}/seen", MESSAGES, "sent_at", ["message_id"]
        )
        self._load_accounts = load_accounts

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        account_locations = self._load_accounts().select("account_id", *PLACE_COLUMNS)
        parsed = parse_messages(self._seen.admit(batch_df, batch_id))
        # Only the quarantine table needs payloads, so avoid caching them for valid messages.
        rejected_payload = when(col("problem").isNotNull(), col("payload"))
        with cached(parsed.withColumn("payload", rejected_payload)) as messages:
            enriched_lines = lookup_join(
                explode_message_lines(messages),
                account_locations,
                ["account_id"],
                "left",
            )
            self.lines.append(enriched_lines, batch_id)
            self.quarantine.append(drop_null_keys(messages, "problem"), batch_id)


class LoadMonitor(StreamJob):
    """Maintains counts of rows, distinct lines and late rows per load date in ``days``.

    A row is late if its order month was already included in the rankings when it was loaded.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.days = BatchTable(spark, f"{folder}/days", DAILY_LOADS)
        key_schema = {"load_date": "date", "line_id": "bigint"}
        self._seen = DeduplicationStore(
            spark, f"{folder}/seen", key_schema, "load_date", list(key_schema)
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        load_date = to_date("loaded_at").alias("load_date")
        is_late = (months_apart("loaded_at", "order_date") >= RANKING_LAG).alias(
            "is_late"
        )
        return lines.select(
            load_date, is_late, "line_id", "order_date", *AMOUNT_COLUMNS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_metrics = batch_df.groupBy("load_date").agg(
            count("*").alias("row_count"),
            count_if("is_late").alias("late_rows"),
            total_revenue(where="is_late").alias("late_revenue"),
            F.max("order_date").alias("newest_order_date"),
        )
        new_lines = self._seen.admit(batch_df, batch_id)
        line_counts = new_lines.groupBy("load_date").agg(count("*").alias("line_count"))
        sum_columns = ("row_count", "line_count", "late_rows", "late_revenue")
        daily_metrics = (
            union_by_name([self.days.read(), batch_metrics, line_counts])
            .groupBy("load_date")
            .agg(
                *[or_zero(F.sum(name)).alias(name) for name in sum_columns],
                F.max("newest_order_date").alias("newest_order_date"),
            )
        )
        self.days.replace(daily_metrics, batch_id)


def stream_order_intake_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows for all valid order messages, enriched with buyer locations."""
    folder = scratch_folder(spark, "order_intake")
    job = OrderIngestion(
        spark, folder, lambda: read_table(spark, data_dir, "buyer_accounts")
    )
    job.catch_up(stream_table(spark, data_dir, "order_messages"))
    return job.lines.read()


def stream_load_monitor_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, distinct line counts and late-arrival metrics per load date."""
    job = LoadMonitor(spark, scratch_folder(spark, "load_monitor"))
    job.catch_up(stream_table(spark, data_dir, "order_lines"))
    return cast_decimals_to_double(job.days.read())
