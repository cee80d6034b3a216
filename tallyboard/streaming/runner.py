"""Streaming file sources and the base class for micro-batch jobs."""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyboard.session import cached, clone_session, shuffle_partitions
from tallyboard.sources.schemas import TABLES, to_ddl
from tallyboard.sources.tables import table_path

# The state store holds only monthly totals, but each partition commits a file in every batch.
# With a cluster's thousands of shuffle partitions, those commits would dominate batch duration.
STATE_PARTITIONS = 16


def stream_files(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema for ``table``."""
    reader = spark.readStream.schema(to_ddl(TABLES[table]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(str(path))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table in ``data_dir`` as a stream."""
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return stream_files(spark, table_path(data_dir, f"{{{table}}}"), table)


class StreamJob(ABC):
    """A streaming job whose checkpoint and output tables share one folder."""

    output_mode = "append"
    """Override with ``update`` or ``complete`` if ``transform`` aggregates."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming plan. By default, return the single input unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent: Spark may replay the last batch on restart."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job with a trigger interval such as ``"5 minutes"``, or else ``availableNow``.

        Aggregating jobs run in a separate session, so monitor them through the returned query.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        stream_df = self.transform(*streams)
        write_batch = self.store
        if self.output_mode != "append":
            stream_df = _with_state_partitions(stream_df)
            write_batch = self._store_aggregate
        return (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(*streams).awaitTermination()

    def _store_aggregate(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating an aggregate also commits its state. Materialize the batch so this happens
        # exactly once, regardless of how many times store() reads it.
        with cached(batch_df):
            batch_df.count()
            self.store(batch_df, batch_id)


def _with_state_partitions(stream_df: DataFrame) -> DataFrame:
    """Move the stream to a session with capped shuffle partitions, via a global temp view."""
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    num_partitions = min(shuffle_partitions(spark), STATE_PARTITIONS)
    session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )
    stream_df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
