"""Helpers for collecting and comparing results, inspecting plans and injecting job failures."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter

from tallyboard.sources.folders import Folder

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class Result(NamedTuple):
    """A collected query result: (column name, Spark type) pairs and rows."""

    dtypes: list[tuple[str, str]]
    rows: list[tuple]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples without sorting, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def sort_records(records: Iterable[tuple]) -> list[tuple]:
    """Sort records with nulls last, using float values only as tiebreakers."""

    def sort_key(record: tuple) -> tuple:
        exact_key = [
            (v is None, 0 if v is None or isinstance(v, float) else v) for v in record
        ]
        return exact_key, [v for v in record if isinstance(v, float)]

    return sorted(records, key=sort_key)


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sort_records(rows(df, *columns))


def collect_result(df: DataFrame) -> Result:
    """Collect a DataFrame's column types and rows."""
    return Result(df.dtypes, rows(df))


def run_duckdb(sql: str, data_dir: str | Path) -> Result:
    """Run a query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            conn.sql(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        result = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return Result(list(zip(result.columns, types)), result.fetchall())


def assert_results_equal(actual: Result, expected: Result) -> None:
    """Assert that schemas and rows match, ignoring row order and with a tolerance for doubles."""
    assert actual.dtypes == expected.dtypes, f"{actual.dtypes} != {expected.dtypes}"
    assert len(actual.rows) == len(
        expected.rows
    ), f"{len(actual.rows)} != {len(expected.rows)}"
    for actual_row, expected_row in zip(
        sort_records(actual.rows), sort_records(expected.rows)
    ):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator[int]]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def partitioned_write_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every partitioned Parquet write in the ``with`` block."""
    original_write = DataFrameWriter.parquet
    plans = []

    def write_and_capture_plan(
        writer: DataFrameWriter, path: str, **options: str
    ) -> None:
        original_write(writer, path, **options)
        if options.get("partitionBy"):
            df, spark = writer._df, writer._df.sparkSession
            query = "EXPLAIN INSERT INTO {stored} BY NAME SELECT * FROM {frame}"
            plan_df = spark.sql(query, stored=spark.read.parquet(path), frame=df)
            plans.append(plan_df.first().plan)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
        yield plans


@contextmanager
def stopped_before_commit(folder_name: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between writing data and committing it, and expect the block to raise.

    The first ``after`` commit or receipt writes under ``folder_name`` succeed; the next one fails.
    """
    original_write_json = Folder.write_json
    allowed_writes = iter(range(after))

    def write_json_or_fail(folder: Folder, name: str, content: object) -> None:
        if (
            folder_name in Path(folder.path).parts
            and next(allowed_writes, None) is None
        ):
            raise OSError("stopped on purpose")
        original_write_json(folder, name, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Folder, "write_json", write_json_or_fail)
        yield


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-8)
    return got == wanted
