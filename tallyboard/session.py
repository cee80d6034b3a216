"""Spark session helpers and shared storage for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These settings do not affect results; the library also works with an externally created session.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyboard")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create an isolated session with the config of ``spark``, overridden by ``settings``."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if defaults.get(name) != value:
            session.conf.set(name, value)
    return session


def with_settings(frame: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``frame`` to a cloned session with ``settings``, which derived DataFrames inherit."""
    spark = frame.sparkSession
    view = f"tallyboard_{uuid.uuid4().hex}"
    database = spark.conf.get("spark.sql.globalTempDatabase")
    # Dropping a view uncaches any equivalent plan, so add a no-op filter to make the plans differ.
    frame.filter(lit(True)).createGlobalTempView(view)
    try:
        return clone_session(spark, settings).table(f"{database}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyboard-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/tallyboard/{uuid.uuid4().hex}/{label}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder, so that it survives executor loss."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(frame.sparkSession))
    # A checkpoint keeps its source's attribute IDs, which can break joins between the two.
    # toDF assigns new IDs.
    return frame.toDF(*frame.columns).checkpoint()


def write_and_reread(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet, so that Spark has accurate size statistics.

    Prefer this to ``materialize`` in loops. A checkpoint inherits its source's size estimate, and
    each iteration's joins multiply it until the planner spends minutes on million-digit numbers.
    """
    path = scratch_folder(frame.sparkSession, "pass")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    _precompute_cache_key(frame)
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _precompute_cache_key(frame: DataFrame) -> None:
    """Force Spark to compute the cache key of ``frame`` under its own session's settings.

    Spark computes the key once, in whichever session needs it first, and it includes settings such
    as the JSON parser's. A key computed under another session's settings would always miss.
    """
    spark = frame.sparkSession
    session_class = getattr(spark._jvm, "org.apache.spark.sql.SparkSession")
    previous = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        frame.semanticHash()
    finally:
        session_class.setActiveSession(previous.get() if previous.isDefined() else None)
