"""Reshape report metrics into the three formats used by slides and dashboards.

* chart: ``position, category, slot, series, value``
* card: ``card, slot, field, text``
* table: ``row_no, col_no, text``

Ordering is stored in columns, so it is preserved when the data is written and read back.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
)
from pyspark.sql.types import NumericType

from tallyboard.functions.labels import currency_label
from tallyboard.sources.schemas import require_columns


def chart_series(
    wide_df: DataFrame,
    order_col: str,
    category_col: str,
    series: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one chart point per row and series. ``series`` maps series names to columns."""
    points = [
        struct(
            lit(slot).cast("long").alias("slot"),
            lit(name).alias("series"),
            col(column).alias("value"),
        )
        for slot, (name, column) in enumerate(series.items(), start=1)
    ]
    return wide_df.withColumn("position", _row_number(order_col, by)).select(
        *by, "position", col(category_col).alias("category"), inline(array(*points))
    )


def attach_series_names(
    series_df: DataFrame, names_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join a top-k list on ``by`` and ``slot``. Unmatched slots get nulls."""
    return series_df.join(names_df, [*by, "slot"], "left").select(
        *series_df.columns,
        *[name for name in names_df.columns if name not in series_df.columns],
    )


def kpi_cards(
    metrics_df: DataFrame,
    card_name: str,
    fields: Sequence[str],
    formatters: Mapping[str, Callable[[Column], Column]] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one text value per slot and field, applying any matching ``formatters``.

    Raises an error if ``metrics_df`` is missing any of ``fields``.
    """
    require_columns(metrics_df, fields, f"Card {card_name!r}")
    formatted_df = metrics_df.withColumns(
        {
            field: formatter(col(field))
            for field, formatter in (formatters or {}).items()
            if field in fields
        }
    )
    text_cols = [col(field).cast("string") for field in fields]
    return formatted_df.select(
        *by, lit(card_name).alias("card"), "slot", *text_cols
    ).unpivot([*by, "card", "slot"], list(fields), "field", "text")


def format_table(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format all numeric columns as currency, except those in ``by``."""
    return df.withColumns(
        {
            field.name: currency_label(field.name)
            for field in df.schema
            if isinstance(field.dataType, NumericType) and field.name not in by
        }
    )


def table_cells(df: DataFrame, order_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per cell, numbering rows by ``order_col`` and columns from left to right."""
    text_cols = [col(name).cast("string") for name in df.columns if name not in by]
    cells_df = df.withColumn("row_no", _row_number(order_col, by)).select(
        *by, "row_no", posexplode(array(*text_cols)).alias("index", "text")
    )
    return cells_df.select(
        *by, "row_no", (col("index") + 1).cast("long").alias("col_no"), "text"
    )


def _row_number(order_col: str, by: Sequence[str]) -> Column:
    return row_number().over(Window.partitionBy(*by).orderBy(order_col)).cast("long")
