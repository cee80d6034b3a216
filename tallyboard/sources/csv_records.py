"""Strict parsing of reseller CSV records into the seven report columns.

Spark's CSV reader tolerates stray and unclosed quotes and parses dates and numbers leniently.
Malformed exports must be rejected instead, so records are validated against RFC 4180.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    when,
)

from tallyboard.functions.dates import parse_iso_date
from tallyboard.sources.schemas import SALES

HEADER = ",".join(SALES)
ACCEPTED = "ok"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_DATE_PATTERN = r"\A(.{10})(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
_QUANTITY_PATTERN = r"\A-?[0-9]{1,9}\z"
_PRICE_PATTERN = r"\A-?[0-9]{1,10}(?:\.[0-9]{1,2})?\z"


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the CSV record in ``raw_text``, adding a ``verdict`` and the typed report columns.

    Headers and empty lines are dropped. The verdict is the first failed check (``shape``,
    ``date``, ``quantity`` or ``price``), or ``ok``. Report columns are null for rejected records.
    Whitespace is not trimmed, empty fields become null, and ``NA`` is kept as a string.
    """
    raw = col("raw_text")
    tokenized = records.filter((raw != "") & (raw != HEADER)).withColumn(
        "fields", _split_fields(raw)
    )
    unquoted = tokenized.withColumns(
        {name: _unquote(get("fields", index)) for index, name in enumerate(SALES)}
    ).withColumn("day", parse_iso_date(regexp_extract("order_date", _DATE_PATTERN, 1)))

    verdict = (
        when(~size("fields").eqNullSafe(len(SALES)), "shape")
        .when(col("order_date").isNotNull() & col("day").isNull(), "date")
        .when(~col("quantity_ordered").rlike(_QUANTITY_PATTERN), "quantity")
        .when(~col("price_each").rlike(_PRICE_PATTERN), "price")
        .otherwise(ACCEPTED)
    )
    validated = unquoted.withColumns({"verdict": verdict, "order_date": col("day")})
    is_accepted = col("verdict") == ACCEPTED
    typed_cols = [
        when(is_accepted, col(name)).cast(SALES[name]).alias(name) for name in SALES
    ]
    return validated.select(*records.columns, "verdict", *typed_cols)


def _split_fields(raw: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if it is malformed."""
    is_plain = ~(raw.contains('"') | raw.contains("\r") | raw.contains("\n"))
    matched = regexp_extract_all(concat(raw, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(is_plain, split(raw, ",")).when(raw.rlike(_RECORD_PATTERN), matched)


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
