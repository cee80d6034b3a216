"""Process the order line change stream, which contains duplicate and out-of-order events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    floor,
    sequence,
    to_date,
    unix_date,
    when,
)

from tallyboard.functions.money import AMOUNT_COLUMNS, MONEY, line_revenue
from tallyboard.jobs.corrections import (
    CHANGE_ORDER,
    LINE_STATE_SCHEMA,
    get_latest_changes,
)
from tallyboard.operators.frames import (
    cast_decimals_to_double,
    union_by_name,
    drop_null_keys,
)
from tallyboard.operators.joins import lookup_join
from tallyboard.session import scratch_folder
from tallyboard.sources.incremental import BatchTable, KeyedTable
from tallyboard.sources.schemas import SALES
from tallyboard.streaming.memory import DeduplicationStore
from tallyboard.streaming.runner import StreamJob, stream_table

_AMOUNTS = {name: SALES[name] for name in AMOUNT_COLUMNS}
LOADED_LINES = {"line_id": "bigint", "loaded_at": "timestamp_ntz", **_AMOUNTS}
CORRECTIONS = {
    "line_id": "bigint",
    "change_id": "bigint",
    "change_type": "string",
    "changed_at": "timestamp_ntz",
    "new_revenue": MONEY,
}
MATCHES = {
    "line_id": "bigint",
    "change_id": "bigint",
    "change_type": "string",
    "loaded_at": "timestamp_ntz",
    "changed_at": "timestamp_ntz",
    "old_revenue": MONEY,
    "new_revenue": MONEY,
}


class ChangeApplier(StreamJob):
    """Upserts the latest change per order line into ``lines``, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.lines = KeyedTable(
            spark, f"{folder}/lines", LINE_STATE_SCHEMA, ["line_id"], CHANGE_ORDER
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lines.upsert(get_latest_changes(batch_df), batch_id)


class QuickCorrectionMatcher(StreamJob):
    """Appends order lines that are updated or cancelled soon after loading to ``matches``.

    Either side may arrive first, with any delay between them. A match is emitted in the batch that
    completes it: new lines are joined to all changes, and new changes to earlier lines.
    """

    def __init__(self, spark: SparkSession, folder: str, within_days: int = 7) -> None:
        super().__init__(folder)
        self.within_days = within_days
        self.matches = BatchTable(spark, f"{folder}/matches", MATCHES)
        self._lines = DeduplicationStore(
            spark, f"{folder}/lines", LOADED_LINES, "loaded_at"
        )
        self._changes = DeduplicationStore(
            spark, f"{folder}/changes", CORRECTIONS, "changed_at", key=["change_id"]
        )

    def transform(self, lines: DataFrame, changes: DataFrame) -> DataFrame:
        change_type = col("change_type")
        new_revenue = when(change_type == "D", 0).otherwise(line_revenue())
        corrections = changes.filter(change_type.isin("U", "D")).withColumn(
            "new_revenue", new_revenue
        )
        return union_by_name(
            [lines.select(*LOADED_LINES), corrections.select(*CORRECTIONS)]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = self._lines.admit(drop_null_keys(batch_df, "loaded_at"), batch_id)
        changes = self._changes.admit(drop_null_keys(batch_df, "changed_at"), batch_id)
        earlier_changes = self._changes.before(
            batch_id, self._reach(lines, "loaded_at", +1)
        )
        earlier_lines = self._lines.before(
            batch_id, self._reach(changes, "changed_at", -1)
        )
        matched_dfs = [
            self._match(lines, changes.unionByName(earlier_changes)),
            self._match(earlier_lines, changes),
        ]
        self.matches.append(
            union_by_name(matched_dfs).withColumn("old_revenue", line_revenue()),
            batch_id,
        )

    def _reach(self, df: DataFrame, time_column: str, direction: int) -> DataFrame:
        """Return the dates on the other side of the join that could match a row in ``df``."""
        dates = df.select(to_date(time_column).alias("day")).distinct()
        boundary_date = date_add("day", direction * self.within_days)
        return dates.select(explode(sequence("day", boundary_date)))

    def _match(self, lines: DataFrame, changes: DataFrame) -> DataFrame:
        # Add a time bucket to the join key to limit fan-out for frequently changed lines.
        def time_bucket(time_column: str) -> Column:
            return floor(unix_date(to_date(time_column)) / self.within_days)

        candidate_buckets = array(
            time_bucket("changed_at"), time_bucket("changed_at") - 1
        )
        pairs = lookup_join(
            lines.withColumn("stretch", time_bucket("loaded_at")),
            changes.withColumn("stretch", explode(candidate_buckets)),
            ["line_id", "stretch"],
        )
        window_end = col("loaded_at") + timedelta(days=self.within_days)
        return pairs.filter(col("changed_at").between(col("loaded_at"), window_end))


def stream_change_apply_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every order line in the change stream."""
    job = ChangeApplier(spark, scratch_folder(spark, "change_apply"))
    job.catch_up(stream_table(spark, data_dir, "order_changes"))
    return cast_decimals_to_double(job.lines.read())


def stream_quick_corrections_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that were corrected or cancelled within a week of loading."""
    job = QuickCorrectionMatcher(spark, scratch_folder(spark, "quick_corrections"))
    lines = stream_table(spark, data_dir, "order_lines")
    job.catch_up(lines, stream_table(spark, data_dir, "order_changes"))
    return cast_decimals_to_double(job.matches.read())
