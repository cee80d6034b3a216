"""Folder operations on any Hadoop-compatible file system, and all-or-nothing publishing.

This module never deletes data. Output is staged next to its target under ``_drafts``, and the
previous version is moved to ``_replaced``. Cleanup is left to the storage retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tallyboard.session import with_settings

# Maximum concurrent file writers per task. Each buffers at most one Parquet row group.
MAX_OPEN_FILES = 16
# Clustered data gets a higher limit, since most of its files receive only a few rows.
MAX_CLUSTERED_FILES = 4 * MAX_OPEN_FILES

# Each open file reserves a page, so use a quarter of the default page size to keep memory constant.
_CLUSTERED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_CLUSTERED_FILES),
    "parquet.page.size": str(256 << 10),
}

_OWNER_MARKER_FILE = "_tallyboard.json"
_RECEIPT_FILE = "_published.json"


class Folder:
    """A path, resolved with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        return Folder(
            self._spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def names(self, hidden: bool = False) -> list[str]:
        """List sorted entry names, skipping those prefixed ``_`` or ``.`` unless ``hidden``."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def move_to(self, target: Folder) -> None:
        """Rename to ``target``, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file in this folder."""
        with closing(self._files.open((self / name)._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file."""
        self.write_bytes(name, json.dumps(content, indent=1).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file."""
        temp_file = self / f"_{name}-{uuid.uuid4().hex}"
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(content)
        temp_file.move_to(self / name)


@contextmanager
def publishing(
    spark: SparkSession, target: str, receipt: Mapping[str, Any] | None = None
) -> Iterator[str]:
    """Yield a staging path to write to, and move it to ``target`` if the block succeeds.

    A failure inside the block leaves ``target`` unchanged. The receipt is written last, so it acts
    as a success marker even where renames are not atomic. Raises ``FileExistsError`` if the target
    is neither empty nor previously published output.
    """
    folder = Folder(spark, target)
    if folder.names(hidden=True) and not (folder / _OWNER_MARKER_FILE).exists():
        raise FileExistsError(
            f"{folder.path} holds other data; choose a new or empty folder"
        )
    attempt_id = f"{folder.name}-{uuid.uuid4().hex}"
    staging = folder.parent / f"_drafts/{attempt_id}"
    yield staging.path
    staging.write_json(_OWNER_MARKER_FILE, {"attempt": attempt_id})
    if folder.exists():
        folder.move_to(folder.parent / f"_replaced/{attempt_id}")
    staging.move_to(folder)
    folder.write_json(_RECEIPT_FILE, dict(receipt or {}))


def read_receipt(folder: Folder) -> dict[str, Any] | None:
    """Return a published folder's receipt, or ``None`` if the folder is missing or incomplete."""
    return (
        folder.read_json(_RECEIPT_FILE) if (folder / _RECEIPT_FILE).exists() else None
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None, is_scan: bool = False
) -> None:
    """Write a new Parquet folder, optionally partitioned by ``partition_by``.

    Rebalancing limits small files and splits skewed partitions across tasks. Set ``is_scan`` for a
    plain scan, whose partition column is cheap to read twice, to check for clustering first. Data
    that is already clustered is written without a shuffle or sort; outliers land in small files.
    """
    if partition_by is None:
        df.write.parquet(path)
    elif is_scan and _is_clustered(df, partition_by):
        with_settings(df, _CLUSTERED_WRITE_SETTINGS).write.parquet(
            path, partitionBy=partition_by
        )
    else:
        df.hint("rebalance", partition_by).write.parquet(path, partitionBy=partition_by)


def write_clustered(df: DataFrame, path: str, partition_by: str) -> None:
    """Write partitioned Parquet from data with few ``partition_by`` values per input partition.

    Rows are written without a shuffle. By default Spark first sorts all of a task's rows by the
    partition column; here it sorts only those remaining once ``MAX_OPEN_FILES`` files are open.
    """
    unsorted = with_settings(
        df, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    )
    unsorted.write.parquet(path, partitionBy=partition_by)


def publish_table(
    df: DataFrame,
    target: str,
    partition_by: str | None = None,
    receipt: Mapping[str, Any] | None = None,
    is_scan: bool = False,
) -> DataFrame:
    """Overwrite the Parquet table at ``target`` with ``df`` and return the published table."""
    spark = df.sparkSession
    with publishing(spark, target, receipt) as staging_path:
        write_parquet(df, staging_path, partition_by, is_scan)
    return spark.read.schema(df.schema).parquet(str(target)).select(*df.columns)


def _is_clustered(df: DataFrame, column: str) -> bool:
    """Return whether an unshuffled write would put most of each task's rows in a few large files.

    No partition may have enough distinct values to trigger a sort, and on average a row's value
    must account for at least ``1 / MAX_OPEN_FILES`` of the rows in its partition.
    """
    grouped = df.groupBy(spark_partition_id().alias("task"), col(column).alias("value"))
    task_stats = (
        grouped.count()
        .groupBy("task")
        .agg(
            count("*").alias("files"),
            F.sum("count").alias("rows"),
            F.sum(F.pow("count", 2)).alias("squares"),
        )
    )
    avg_share = F.sum(col("squares") / col("rows")) / F.sum("rows")
    is_clustered = (F.max("files") < MAX_CLUSTERED_FILES) & (
        avg_share * MAX_OPEN_FILES >= 1
    )
    return bool(task_stats.agg(is_clustered).first()[0])
