"""Incrementally updated Parquet tables with exactly-once batch semantics.

Overwriting Parquet folders in place loses rows if a job fails midway, and duplicates them if it is
replayed. Instead, each batch writes new folders and then a small commit file in ``_commits`` that
lists the applied batches and the active folders. Changes are not visible until that file exists.
A table supports one writer at a time.

Commit cost does not grow with table history: commits are numbered, so the latest is found without
a directory listing, and compaction of small folders keeps the commit file small.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyboard.operators.joins import keep_members
from tallyboard.operators.ranking import latest_per_key
from tallyboard.sources.folders import Folder, write_clustered, write_parquet
from tallyboard.sources.schemas import Schema, conform_to_schema, to_ddl, empty_frame

# Small writes are compacted into one once this many share a compaction level.
COMPACTION_FAN_IN = 16
_SMALL_BYTES = 256 << 20

# Hive-style partition naming lets Spark read the month folders of many commits as one table.
_COMMIT_PREFIX = "table_commit="
# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class BatchTable:
    """A table that supports appends and full overwrites.

    Every write takes an optional ``batch`` ID that makes it idempotent: if that ID has already
    been applied, the write is skipped without evaluating its DataFrame.
    """

    partition_by: str | None = None

    def __init__(self, spark: SparkSession, root: str, schema: Schema) -> None:
        self.spark = spark
        self.schema = schema
        self._root = Folder(spark, root)
        self._commits = self._root / "_commits"
        self._version = -1
        self._state = {"folders": [], "batch_runs": [], "folds": {}}

    def folders(self) -> list[str]:
        """Return the folders in the current snapshot, relative to the table root."""
        return self._latest()["folders"]

    def obsolete_folders(self) -> list[str]:
        """List the folders left by failed or superseded writes, for a retention job to delete.

        Call only when no writer is active, since in-progress writes are listed too.
        """
        in_use = set(map(_parse_write_id, self.folders()))
        written = (
            name for name in self._root.names() if name.startswith(_COMMIT_PREFIX)
        )
        return [name for name in written if name not in in_use]

    def applied_batches(self) -> list[int]:
        """Return the IDs of the applied batches, in commit order."""
        return [
            n
            for first, last in self._latest()["batch_runs"]
            for n in range(first, last + 1)
        ]

    def has_applied(self, batch: int | None) -> bool:
        """Return whether the batch with this ID has been committed."""
        ranges = self._latest()["batch_runs"]
        return batch is not None and any(
            first <= batch <= last for first, last in ranges
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read(self.folders())

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows written by an applied batch, searching the commit log newest first."""
        if not self.has_applied(batch):
            raise KeyError(f"Batch {batch} has not been applied")
        commits = (
            self._commits.read_json(_version_file_name(n))
            for n in range(self._version, -1, -1)
        )
        return self._read(
            next(commit["written"] for commit in commits if commit["batch"] == batch)
        )

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df`` to the table."""
        if not self.has_applied(batch):
            self._fold_small_writes()
            self._commit(df, self.folders(), batch)

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._commit(df, [], batch)

    def _latest(self) -> dict[str, Any]:
        """Return the latest commit, using exponential search from the last known version."""
        version, step = self._version, 1
        while step:
            if (self._commits / _version_file_name(version + step)).exists():
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version < 0 and self._commits.names():
            raise ValueError(f"{self._commits.path} lacks its first commit")
        if version > self._version:
            self._version, self._state = version, self._commits.read_json(
                _version_file_name(version)
            )
        return self._state

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self._root.path
        )
        paths = [f"{self._root.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(*self.schema)

    def _fold_small_writes(self) -> None:
        folders = self.folders()
        levels = self._latest()["folds"]
        for level, num_writes in Counter(levels.values()).most_common(1):
            if num_writes >= COMPACTION_FAN_IN:
                to_compact = [
                    folder
                    for folder in folders
                    if levels.get(_parse_write_id(folder)) == level
                ]
                retained = [folder for folder in folders if folder not in to_compact]
                df = self._read(to_compact).hint("rebalance")
                self._commit(df, retained, None, times_folded=level + 1)

    def _commit(
        self,
        df: DataFrame,
        retained: Sequence[str],
        batch: int | None,
        is_arranged: bool = False,
        times_folded: int = 0,
    ) -> None:
        if self.has_applied(batch):
            return
        previous, version = self._state, self._version + 1
        write_id = f"{_COMMIT_PREFIX}{version:010d}-{uuid.uuid4().hex[:8]}"
        folder = self._root / write_id
        df = conform_to_schema(df, self.schema)
        if is_arranged:
            write_clustered(df, folder.path, self.partition_by)
        else:
            write_parquet(df, folder.path, self.partition_by)
        written = (
            [f"{write_id}/{partition}" for partition in folder.names()]
            if self.partition_by
            else [write_id]
        )

        retained_writes = set(map(_parse_write_id, retained))
        levels = {
            write: level
            for write, level in previous["folds"].items()
            if write in retained_writes
        }
        if written and folder.size() < _SMALL_BYTES:
            levels[write_id] = times_folded
        commit = {
            "batch": batch,
            "written": written,
            "folders": [*retained, *written],
            "batch_runs": _add_batch_to_ranges(previous["batch_runs"], batch),
            "folds": levels,
        }
        self._commits.write_json(_version_file_name(version), commit)


class MonthTable(BatchTable):
    """A table partitioned by month, where updates rewrite only the affected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Schema,
        partition_by: str = "month",
    ) -> None:
        super().__init__(spark, root, schema)
        self.partition_by = partition_by

    def months(self) -> set[date | None]:
        """Return the months that have rows in the table."""
        return {_parse_month(folder) for folder in self.folders()}

    def months_in(self, df: DataFrame) -> set[date | None]:
        """Return the distinct months in ``df``. Low cardinality makes them safe to collect."""
        return {row[0] for row in df.select(self.partition_by).distinct().collect()}

    def read_months(self, months: Collection[date | None]) -> DataFrame:
        """Read the given months. Other partitions are pruned without being listed."""
        return self._read(
            [folder for folder in self.folders() if _parse_month(folder) in months]
        )

    def replace_months(
        self,
        months: Collection[date | None],
        df: DataFrame,
        batch: int | None = None,
        is_arranged: bool = False,
    ) -> None:
        """Overwrite the ``months`` partitions with ``df``, emptying any that receive no rows.

        Set ``is_arranged`` to skip the shuffle and sort when each input partition has few months.
        """
        retained = [
            folder for folder in self.folders() if _parse_month(folder) not in months
        ]
        self._commit(df, retained, batch, is_arranged)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Overwrite the months present in ``changes`` with ``merge_fn(existing rows, changes)``.

        ``changes`` is evaluated twice, so materialize it if it is expensive to compute.
        """
        if not self.has_applied(batch):
            changes = conform_to_schema(changes, self.schema)
            months = self.months_in(changes)
            self.replace_months(
                months, merge_fn(self.read_months(months), changes), batch
            )


class KeyedTable(BatchTable):
    """A merge-on-read table that keeps the row with the greatest ``order_by`` values per key.

    Updated keys are spread across the table, so copy-on-write would rewrite every file. Instead,
    an upsert writes only its own rows as a new layer, and readers deduplicate by key.
    Keys are hashed into ``buckets``, a count that must never change. Key lookups read only the
    matching buckets, and a bucket that reaches ``max_layers`` layers is compacted by the next
    upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Schema,
        key: Sequence[str],
        order_by: Sequence[str],
        max_layers: int = 32,
        buckets: int = 1,
    ) -> None:
        super().__init__(spark, root, {**schema, "bucket": "int"})
        self.partition_by = "bucket" if buckets > 1 else None
        self.key = key
        self.newest = order_by
        self.max_layers = max_layers
        self._bucket = pmod(
            xxhash64(*[col(k).cast(schema[k]) for k in key]), lit(buckets)
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the latest row for each key, optionally restricted to ``keys``."""
        layers = self.folders()
        if keys is not None and layers:
            bucket_ids = {
                row[0] for row in keys.select(self._bucket).distinct().collect()
            }
            layers = [layer for layer in layers if _parse_bucket(layer) in bucket_ids]
            df = keep_members(self._read(layers), keys, self.key)
        else:
            df = self._read(layers)
        needs_dedup = len(set(map(_parse_write_id, layers))) > 1
        return (self._resolve(df) if needs_dedup else df).drop("bucket")

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert ``df``, whose keys must be unique. Stale rows have no effect."""
        layers = self.folders()
        layer_counts = Counter(map(_parse_bucket, layers))
        to_compact = {
            layer
            for layer in layers
            if layer_counts[_parse_bucket(layer)] >= self.max_layers
        }
        df = conform_to_schema(df.withColumn("bucket", self._bucket), self.schema)
        if to_compact:
            df = self._resolve(self._read(sorted(to_compact)).unionByName(df))
        self._commit(df, [layer for layer in layers if layer not in to_compact], batch)

    def _resolve(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, self.newest).select(*self.schema)


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _add_batch_to_ranges(ranges: list[list[int]], batch: int | None) -> list[list[int]]:
    """Add ``batch`` to the ``[first, last]`` ranges. A stream's consecutive IDs share one range."""
    if batch is None:
        return ranges
    if ranges and ranges[-1][1] == batch - 1:
        return [*ranges[:-1], [ranges[-1][0], batch]]
    return [*ranges, [batch, batch]]


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_bucket(folder: str) -> int:
    return int(folder.partition("/bucket=")[2] or 0)


def _parse_month(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)
