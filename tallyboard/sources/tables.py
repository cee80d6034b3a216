"""Read the fact table and related input tables, enforcing their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyboard.sources.folders import Folder, read_receipt
from tallyboard.sources.schemas import (
    PARTITION_COLUMN,
    LAYOUT_METADATA,
    SALES,
    TABLES,
    conform_to_schema,
    is_month_partitioned,
    mark_month_partitioned,
)


def table_path(data_dir: str, name: str) -> str:
    """Return ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` and conform it to its declared schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLES[name], f"Table {name}"
    )


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table from ``data_dir`` with all its declared columns."""
    return read_table(spark, data_dir, "order_lines")


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table from ``data_dir``, requiring only the seven report columns."""
    return scan_sales(spark, table_path(data_dir, "order_lines"))


def scan_sales(
    spark: SparkSession,
    source: str | DataFrame,
    column_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast the seven report columns, raising ``ValueError`` if any are missing.

    ``source`` is a Parquet path or a DataFrame, such as ``spark.table(...)`` or ``read_jdbc(...)``.
    ``column_map`` maps report columns to source columns, e.g. ``{"state": "province"}``.
    Prices are rounded half up to cents. The month column is retained for partition pruning only
    if the table was written by ``load_fact_table``.
    """
    if isinstance(source, DataFrame):
        df = source
        is_partitioned = is_month_partitioned(source)
    else:
        df = spark.read.parquet(str(source))
        receipt = (
            read_receipt(Folder(spark, source))
            if PARTITION_COLUMN in df.columns
            else None
        )
        is_partitioned = receipt == LAYOUT_METADATA
    if is_partitioned and not column_map:
        return mark_month_partitioned(
            conform_to_schema(df, {**SALES, PARTITION_COLUMN: "date"}, "The fact table")
        )
    return conform_to_schema(df, SALES, "The fact table", column_map)
