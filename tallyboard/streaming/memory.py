"""Parquet-backed streaming state for deduplication and lookups by date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from tallyboard.functions.dates import is_in_dates, month_start
from tallyboard.sources.incremental import MonthTable
from tallyboard.sources.schemas import Schema


class DeduplicationStore:
    """Stores a stream's processed rows for lookup by the date in ``time_column``.

    Without a watermark, Spark's state store would retain every row indefinitely. Duplicates and
    join matches can only occur on certain dates, so each batch reads back only those dates.

    If ``key`` is given, rows are deduplicated on it. Duplicates must fall on the same date.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Schema,
        time_column: str,
        key: Sequence[str] = (),
    ) -> None:
        self._table = MonthTable(
            spark, root, {**schema, "batch": "bigint", "month": "date"}
        )
        self._columns = list(schema)
        self._time = time_column
        self._key = list(key)

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's new rows and read them back. A replayed batch returns the same rows."""
        if not self._table.has_applied(batch_id):
            new_df = self._unseen(batch_df.select(*self._columns), batch_id)
            metadata_columns = {
                "batch": lit(batch_id),
                "month": month_start(self._time),
            }
            self._table.append(new_df.withColumns(metadata_columns), batch_id)
        return self._table.read_batch(batch_id).select(*self._columns)

    def before(self, batch_id: int, dates_df: DataFrame) -> DataFrame:
        """Return rows from earlier batches for the dates in the single-column ``dates_df``."""
        if not self._table.has_applied(batch_id - 1):
            return self._table.read_months([]).select(*self._columns)
        # Safe to collect: the number of distinct dates is small regardless of row count.
        lookup_dates = [row[0] for row in dates_df.distinct().collect()]
        stored_df = self._table.read_months(
            {day.replace(day=1) for day in lookup_dates}
        )
        predicate = is_in_dates(to_date(self._time), lookup_dates) & (
            col("batch") < batch_id
        )
        return stored_df.filter(predicate).select(*self._columns)

    def _unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        if not self._key:
            return batch_df
        seen_df = self.before(batch_id, batch_df.select(to_date(self._time)))
        return batch_df.dropDuplicates(self._key).join(seen_df, self._key, "left_anti")
