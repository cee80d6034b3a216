"""Builders for small synthetic test tables that follow the declared schemas."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyboard.sources.schemas import TABLES, to_ddl

Record = Mapping[str, Any]

LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}

SCHEMAS = {
    **TABLES,
    "lineitem": {"l_orderkey": "bigint", "l_partkey": "bigint", "l_quantity": "double"},
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderdate": "timestamp_ntz",
    },
    "part": {"p_partkey": "bigint", "p_brand": "string", "p_retailprice": "double"},
    "customer": {"c_custkey": "bigint", "c_nationkey": "int", "c_mktsegment": "string"},
    "nation": {"n_nationkey": "int", "n_name": "string", "n_regionkey": "int"},
    "region": {"r_regionkey": "int", "r_name": "string"},
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}
_FROM_TEXT = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(12,2)": Decimal,
}


def to_arrow(table_name: str, records: Iterable[Record]) -> pa.Table:
    """Build a typed Arrow table. Missing fields become null; dates and prices may be strings."""
    records, columns = list(records), {}
    for name, sql_type in SCHEMAS[table_name].items():
        parse = _FROM_TEXT.get(sql_type, str)
        values = [record.get(name) for record in records]
        values = [parse(value) if isinstance(value, str) else value for value in values]
        columns[name] = pa.array(values, _ARROW_TYPES[sql_type])
    return pa.table(columns)


def make_frame(
    spark: SparkSession, table_name: str, records: Iterable[Record]
) -> DataFrame:
    """Create a DataFrame from records using the named table's schema."""
    return spark.createDataFrame(
        to_arrow(table_name, records), to_ddl(SCHEMAS[table_name])
    )


def write_file(path: Path, table_name: str, records: Iterable[Record]) -> None:
    """Write records to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(table_name, records), path)


def write_data_dir(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write every table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_file(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def line(
    day: str | date | None, product: str | None, price: object, **fields: Any
) -> Record:
    """Build an order line for one unit sold in France; ``fields`` override the defaults."""
    return {
        "line_id": 1,
        "order_date": day,
        "product_line": product,
        "quantity_ordered": 1,
        "price_each": None if price is None else str(price),
        "territory": "EMEA",
        "country": "France",
        "loaded_at": str(day or "2024-01-01"),
        **fields,
    }


def month_number(number: int) -> date:
    """Return the first day of the month ``number`` months after January 2021."""
    return date(2021 + number // 12, number % 12 + 1, 1)
