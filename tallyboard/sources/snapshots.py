"""Report snapshots, archived as ``<root>/<stamp>/<dataset>`` with one folder per run."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    posexplode,
    regexp_replace,
    split,
)

from tallyboard.functions.columns import column_named
from tallyboard.operators.frames import union_by_name
from tallyboard.session import run_concurrently
from tallyboard.sources.folders import Folder, publishing, read_receipt
from tallyboard.sources.schemas import Schema, conform_to_schema, to_ddl, empty_frame

# Run folders are named by month, day, year, hour and minute, e.g. 010125_0000.
TIMESTAMP_FORMAT = "%m%d%y_%H%M"

# Preserve surrounding whitespace, quotes and line breaks, and distinguish nulls from empty strings.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Strings matching the null marker, or an escaped form of it, are written with an extra backslash.
_ESCAPE_NULL_MARKER = r"\A(\\+N)\z", r"\\$1"
_UNESCAPE_NULL_MARKER = r"\A\\(\\+N)\z", "$1"


class Run(NamedTuple):
    """A completed run in the archive."""

    run_time: datetime
    path: str
    format: str
    schemas: Mapping[str, Schema]

    @property
    def stamp(self) -> str:
        """The formatted timestamp used as the run's folder name."""
        return self.run_time.strftime(TIMESTAMP_FORMAT)

    def read(self, spark: SparkSession, dataset: str) -> DataFrame:
        """Read one of the run's datasets using the schema it was written with."""
        return _read_compatible_runs(spark, [self], dataset).drop("_stamp")


def write_snapshot(
    datasets: Mapping[str, DataFrame],
    root: str,
    run_time: datetime,
    format: str = "parquet",
) -> Run:
    """Write the datasets as one run, overwriting only a run with the same folder timestamp."""
    if not datasets:
        raise ValueError("A run needs at least one dataset")
    spark = next(iter(datasets.values())).sparkSession
    path = (Folder(spark, root) / run_time.strftime(TIMESTAMP_FORMAT)).path
    schemas = {name: dict(frame.dtypes) for name, frame in datasets.items()}
    receipt = {"run_time": run_time.isoformat(), "format": format, "schemas": schemas}
    with publishing(spark, path, receipt) as staging_path:
        write_tasks = [
            partial(_save, datasets[name], f"{staging_path}/{name}", format)
            for name in datasets
        ]
        run_concurrently(spark, write_tasks)
    return Run(run_time, path, format, schemas)


def list_runs(spark: SparkSession, root: str) -> list[Run]:
    """List completed runs, oldest first. Month-first folder names do not sort chronologically."""
    archive = Folder(spark, root)
    runs = []
    for folder in (archive / name for name in archive.names()):
        receipt = read_receipt(folder)
        if receipt and "run_time" in receipt:
            run_time = datetime.fromisoformat(receipt["run_time"])
            runs.append(
                Run(run_time, folder.path, receipt["format"], receipt["schemas"])
            )
    return sorted(runs, key=lambda run: run.run_time)


def read_archive(
    spark: SparkSession, root: str, dataset: str, schema: Schema
) -> DataFrame:
    """Read a dataset from every run that has it, adding ``stamp`` and a chronological ``run_no``.

    Runs that share a format and schema are read in a single scan.
    """
    runs = list_runs(spark, root)
    run_groups = defaultdict(list)
    for run in runs:
        if dataset in run.schemas:
            run_groups[run.format, to_ddl(run.schemas[dataset])].append(run)
    schema = {"stamp": "string", **schema}
    scans = [
        conform_to_schema(
            _read_compatible_runs(spark, group, dataset),
            schema,
            dataset,
            {"stamp": "_stamp"},
        )
        for group in run_groups.values()
    ]
    timestamps = split(lit(" ".join(run.stamp for run in runs)), " ")
    run_numbers = spark.range(1).select(posexplode(timestamps).alias("index", "stamp"))
    run_numbers = run_numbers.select(
        "stamp", (col("index") + 1).cast("long").alias("run_no")
    )
    archive_df = union_by_name([empty_frame(spark, schema), *scans])
    return archive_df.join(run_numbers, "stamp").select("run_no", *schema)


def _save(frame: DataFrame, path: str, format: str) -> None:
    if format == "csv":
        frame = _replace_in_string_columns(frame, *_ESCAPE_NULL_MARKER)
    frame.write.save(path, format, **_get_format_options(format))


def _read_compatible_runs(
    spark: SparkSession, runs: Sequence[Run], dataset: str
) -> DataFrame:
    format = runs[0].format
    schema = to_ddl(runs[0].schemas[dataset])
    paths = [f"{run.path}/{dataset}" for run in runs]
    timestamp = element_at(split("_metadata.file_path", "/"), -3 - dataset.count("/"))
    frame = spark.read.load(
        paths, format, schema, **_get_format_options(format)
    ).withColumn("_stamp", timestamp)
    return (
        _replace_in_string_columns(frame, *_UNESCAPE_NULL_MARKER)
        if format == "csv"
        else frame
    )


def _replace_in_string_columns(
    frame: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_columns = [name for name, sql_type in frame.dtypes if sql_type == "string"]
    return frame.withColumns(
        {
            name: regexp_replace(column_named(name), pattern, replacement)
            for name in string_columns
        }
    )


def _get_format_options(format: str) -> Mapping[str, str]:
    return _CSV_OPTIONS if format == "csv" else {}
