"""Strict parsing of the web shop's JSON order messages.

``from_json`` would silently coerce a number to a product name and null out a mistyped quantity.
Payloads are parsed as variants instead, and their types are validated against the schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    forall,
    format_string,
    is_variant_null,
    posexplode,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallyboard.functions.columns import let
from tallyboard.functions.dates import parse_iso_date

# Expected payload schema. Leaf fields remain variants until their JSON types are validated.
PAYLOAD_SCHEMA = """struct<
    order_date: variant,
    lines: array<struct<product_line: variant, quantity_ordered: variant, price_each: variant>>
>"""

# Maps each order line field to its target SQL type and the variant types accepted for it.
LINE_FIELDS = {
    "product_line": ("string", ["STRING"]),
    "quantity_ordered": ("int", ["BIGINT"]),
    "price_each": ("double", ["BIGINT", "DECIMAL", "DOUBLE"]),
}

# Without this setting, the parser rejects the whole message if any object has a duplicate key.
PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# The parser also rejects numbers over 1,000 characters, so truncate digits a double cannot hold.
_SIGNIFICANT_DIGITS_PATTERN = r"[0-9]{330}"
_STRING_OR_LONG_DIGITS_PATTERN = (
    rf'("(?:[^"\\]++|\\.)*+")|({_SIGNIFICANT_DIGITS_PATTERN})[0-9]++'
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode ``order_date`` and ``lines`` for valid messages, and set ``problem`` for the rest.

    The first failed check rejects the whole message: ``not_json_object``, ``no_lines``,
    ``bad_date``, ``bad_line``. Missing and null fields are allowed, and extra ones are ignored.
    Use a session with ``PARSER_SETTINGS``, so that duplicate keys resolve to their last value.
    """
    raw_date = col("order.order_date")
    lines = col("order.lines")
    order_date = parse_iso_date(raw_date.cast("string"))
    rejection_reason = (
        when(col("order").isNull(), "not_json_object")
        .when(lines.isNull(), "no_lines")
        .when(~_is_missing(raw_date) & order_date.isNull(), "bad_date")
        .when(~forall(lines, _is_valid_line), "bad_line")
    )
    validated = messages.withColumn("order", _parse_payload(col("payload"))).withColumn(
        "problem", rejection_reason
    )
    is_accepted = col("problem").isNull()
    return validated.select(
        *messages.columns,
        "problem",
        when(is_accepted, order_date).alias("order_date"),
        when(is_accepted, transform(lines, _decode_line)).alias("lines"),
    )


def explode_message_lines(parsed: DataFrame) -> DataFrame:
    """Explode accepted messages into one row per order line, with a 1-based ``line_no``."""
    lines = parsed.select("*", posexplode("lines").alias("index", "line"))
    line_no = (col("index") + 1).alias("line_no")
    return lines.select("message_id", line_no, "account_id", "order_date", "line.*")


def _parse_payload(payload: Column) -> Column:
    """Parse the payload as ``PAYLOAD_SCHEMA``, or return null if it is not exactly one JSON object.

    The parser ignores content after the first value. To detect it, the payload is wrapped in an
    array with its own hash as a sentinel second element, which must be parsed back unchanged.
    """
    sentinel = xxhash64(payload)
    truncated = regexp_replace(payload, _STRING_OR_LONG_DIGITS_PATTERN, "$1$2")
    payload = when(payload.rlike(_SIGNIFICANT_DIGITS_PATTERN), truncated).otherwise(
        payload
    )

    def extract_payload(pair: Column) -> Column:
        sentinel_matches = try_variant_get(pair, "$[1]", "bigint") == sentinel
        return when(sentinel_matches, try_variant_get(pair, "$[0]", PAYLOAD_SCHEMA))

    return let(
        try_parse_json(format_string("[%s,%d]", payload, sentinel)), extract_payload
    )


def _is_missing(value: Column) -> Column:
    return value.isNull() | is_variant_null(value)


def _is_valid_line(line: Column) -> Column:
    is_valid = line.isNotNull()
    for name, (sql_type, allowed_types) in LINE_FIELDS.items():
        json_type = substring_index(schema_of_variant(line[name]), "(", 1)
        is_castable = (
            json_type.isin(allowed_types) & line[name].try_cast(sql_type).isNotNull()
        )
        is_valid &= _is_missing(line[name]) | is_castable
    return is_valid


def _decode_line(line: Column) -> Column:
    fields = [
        line[name].cast(sql_type).alias(name)
        for name, (sql_type, _) in LINE_FIELDS.items()
    ]
    return struct(*fields)
