"""Schema definitions and validation helpers for the input tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]
"""Ordered mapping of column names to SQL types."""

# The seven columns that every report reads. All are nullable.
SALES = {
    "order_date": "date",
    "product_line": "string",
    "quantity_ordered": "int",
    "price_each": "decimal(12,2)",
    "territory": "string",
    "country": "string",
    "state": "string",
}

# A fact table partitioned by month also has this date column. The layout metadata is stored
# both as the table's receipt and as metadata on the partition column.
PARTITION_COLUMN = "order_month"
LAYOUT_METADATA = {"month_of": "order_date"}

TABLES: Mapping[str, Schema] = {
    "order_lines": {
        "line_id": "bigint",
        "order_id": "bigint",
        "account_id": "bigint",
        **SALES,
        "product_code": "string",
        "remark": "string",
        "loaded_at": "timestamp_ntz",
    },
    "order_changes": {
        "change_id": "bigint",
        "line_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        **SALES,
    },
    "order_exports": {
        "record_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "received_at": "timestamp_ntz",
        "raw_text": "string",
    },
    "order_messages": {
        "message_id": "bigint",
        "account_id": "bigint",
        "sent_at": "timestamp_ntz",
        "payload": "string",
    },
    "buyer_accounts": {
        "account_id": "bigint",
        "parent_account_id": "bigint",
        "account_name": "string",
        "segment": "string",
        "territory": "string",
        "country": "string",
        "state": "string",
        "opened_on": "date",
    },
    "report_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "account_id": "bigint",
        "territory": "string",
        "report_month": "string",
        "top_k": "int",
        "lag_months": "int",
    },
    "product_tree": {"node_name": "string", "parent_name": "string"},
}


def mark_month_partitioned(sales: DataFrame) -> DataFrame:
    """Tag ``order_month`` as the month of ``order_date`` in every row, without validating it."""
    return sales.withMetadata(PARTITION_COLUMN, LAYOUT_METADATA)


def is_month_partitioned(sales: DataFrame) -> bool:
    """Return whether the month column is tagged for partition pruning; its name is not enough."""
    return (
        PARTITION_COLUMN in sales.columns
        and sales.schema[PARTITION_COLUMN].metadata == LAYOUT_METADATA
    )


def require_columns(df: DataFrame, expected: Iterable[str], table_label: str) -> None:
    """Raise ``ValueError`` listing any expected columns missing from ``df``."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in expected if name.lower() not in present]
    if missing:
        raise ValueError(f"{table_label} lacks {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame,
    schema: Schema,
    table_label: str = "The table",
    column_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast the columns in ``schema``, raising ``ValueError`` if any are missing.

    ``column_map`` maps schema column names to source column names.
    """
    source_columns = {name: (column_map or {}).get(name, name) for name in schema}
    require_columns(df, source_columns.values(), table_label)
    return df.selectExpr(
        *[
            f"cast({_quote(source_columns[name])} as {schema[name]}) as {_quote(name)}"
            for name in schema
        ]
    )


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{_quote(name)} {sql_type}" for name, sql_type in schema.items())


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = [
        f"cast(null as {sql_type}) as {_quote(name)}"
        for name, sql_type in schema.items()
    ]
    return spark.sql(f"select {', '.join(null_columns)} where false")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
