"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from tallyboard.functions.money import or_zero


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows where any of ``keys`` is null. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(reduce(and_, (col(key).isNotNull() for key in keys)))


def fill_zero(df: DataFrame, columns: Sequence[str] = ("revenue",)) -> DataFrame:
    """Replace nulls with 0 in the given columns."""
    return df.withColumns({name: or_zero(name) for name in columns})


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, as the last step before output to a charting tool."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
