"""Helpers for running this package's NumPy and Arrow code in Spark tasks on bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from tallyboard.functions.columns import ColumnOrName, as_column, unique_column_name
from tallyboard.session import scratch_folder
from tallyboard.sources.folders import Folder

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 2048

_ROW_CONVERSION_BATCH_SIZE = 128
_PACKAGE_NAME = "tallyboard"
_CODE_ARCHIVE = "tallyboard-task-code.zip"
_SHIP_CODE_LOCK = Lock()


def ship_code(spark: SparkSession) -> None:
    """Distribute this package to the executors once, so they do not need it installed."""
    sc = spark.sparkContext
    with _SHIP_CODE_LOCK:
        if any(path.endswith(_CODE_ARCHIVE) for path in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(files(_PACKAGE_NAME), _PACKAGE_NAME):
                archive.writestr(name, source)
        folder = Folder(spark, scratch_folder(spark, "code"))
        folder.write_bytes(_CODE_ARCHIVE, buffer.getvalue())
        sc.addPyFile((folder / _CODE_ARCHIVE).path)


def apply_bytes_udf(
    spark: SparkSession,
    column: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to chunks of a column's ``text_bytes``; it must return one value per row."""
    ship_code(spark)

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return apply.asNondeterministic()(text_bytes(column))


def text_bytes(column: ColumnOrName) -> Column:
    """Cast a column to binary (UTF-8 for strings), replacing nulls with empty bytes."""
    return coalesce(as_column(column).cast("binary"), lit(b""))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name("_record", df.columns)
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def iter_rows(batches: Batches) -> Iterator[dict[str, Any]]:
    """Yield the rows of Arrow batches as dictionaries, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROW_CONVERSION_BATCH_SIZE):
            yield from batch.slice(start, _ROW_CONVERSION_BATCH_SIZE).to_pylist()


def iter_chunks(values: pa.BinaryArray) -> Iterator[pa.BinaryArray]:
    """Yield consecutive slices of bounded size. An oversized value gets its own slice."""
    values = values.cast(pa.binary())
    offsets, _ = to_byte_buffers(values)
    start = 0
    while start < len(values):
        byte_limit_stop = (
            int(np.searchsorted(offsets, int(offsets[start]) + CHUNK_BYTES, "right"))
            - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + CHUNK_ROWS)
        yield values[start:stop]
        start = stop


def decode_strings(texts: pa.BinaryArray) -> list[str]:
    """Decode texts as UTF-8, substituting replacement characters for invalid bytes."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def to_byte_buffers(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value offsets (including the final end offset) and the contiguous data buffer."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_byte_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without copying ``data``; the inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_ranges(parts: pa.BinaryArray, bounds: np.ndarray) -> pa.BinaryArray:
    """Concatenate ``parts[bounds[i]:bounds[i + 1]]`` into one value for each ``i``."""
    offsets, data = to_byte_buffers(parts)
    return from_byte_buffers(offsets[bounds], data)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
