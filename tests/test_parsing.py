"""Test strict parsing of CSV records and JSON messages. The malformed input is synthetic."""

from datetime import date
from decimal import Decimal

from tallyboard.sources.csv_records import HEADER, parse_records
from tallyboard.sources.json_messages import explode_message_lines, parse_messages
from tallyboard.sources.schemas import SALES
from tests.support.results import rows
from tests.support.tables import make_frame

CSV_STATUS_CASES = {
    ",,,,,,": "ok",
    '"","","","","","",""': "ok",
    '"2024-02-29 00:00:00",A,"-999999999","9999999999.99",,,': "ok",
    ',"' + 'x""' * 50_000 + '",,,,,': "ok",
    ",,,,,": "shape",
    ",,,,,,,": "shape",
    " ": "shape",
    ',"A,,,,,': "shape",
    ',14" Pans,,,,,': "shape",
    ',"A"B,,,,,': "shape",
    ', "A",,,,,': "shape",
    ",A\nB,,,,,": "shape",
    "2023-02-29,,x,x,,,": "date",
    "2024-2-9,,,,,,": "date",
    "0000-01-01,,,,,,": "date",
    "2024-01-01 24:00:00,,,,,,": "date",
    "2024-01-01T10:00:00,,,,,,": "date",
    "2024-01-01 ,,,,,,": "date",
    ",,1.0,x,,,": "quantity",
    ",,+1,,,,": "quantity",
    ",,1000000000,,,,": "quantity",
    ",,١,,,,": "quantity",
    ',,"1\n",,,,': "quantity",
    ",,,1.,,,": "price",
    ",,,.5,,,": "price",
    ",,,1.005,,,": "price",
    ',,,"1,50",,,': "price",
}

MESSAGE_ERROR_CASES = {
    '{"lines": []}': None,
    ' {"order_date": null, "lines": [{}], "extra": {"lines": 1}}\n': None,
    '{"lines": [{"quantity_ordered": -2147483648, "price_each": 1e3}]}': None,
    None: "not_json_object",
    "": "not_json_object",
    "timed out": "not_json_object",
    '[{"lines": []}]': "not_json_object",
    '{"lines": [': "not_json_object",
    '{"lines": []} x': "not_json_object",
    '{"lines": []},1]': "not_json_object",
    '{"lines": []}{"lines": []}': "not_json_object",
    "{'lines': []}": "not_json_object",
    '{"lines": [{"price_each": NaN}]}': "not_json_object",
    '{"heartbeat": true}': "no_lines",
    '{"Lines": []}': "no_lines",
    '{"lines": "[]"}': "no_lines",
    '{"lines": {}}': "no_lines",
    '{"order_date": "2023-02-29", "lines": []}': "bad_date",
    '{"order_date": "2024-01-01 10:00:00", "lines": []}': "bad_date",
    '{"order_date": 20240101, "lines": []}': "bad_date",
    '{"order_date": "", "lines": []}': "bad_date",
    '{"lines": [{}, null]}': "bad_line",
    '{"lines": [[]]}': "bad_line",
    '{"lines": [{"product_line": 7}]}': "bad_line",
    '{"lines": [{"quantity_ordered": "3"}]}': "bad_line",
    '{"lines": [{"quantity_ordered": 3.0}]}': "bad_line",
    '{"lines": [{"quantity_ordered": true}]}': "bad_line",
    '{"lines": [{"quantity_ordered": 2147483648}]}': "bad_line",
    '{"lines": [{"price_each": "1.5"}]}': "bad_line",
}


def parse_csv_texts(spark, texts):
    return parse_records(
        make_frame(spark, "order_exports", [{"raw_text": t} for t in texts])
    )


def parse_json_payloads(spark, payloads):
    return parse_messages(
        make_frame(spark, "order_messages", [{"payload": p} for p in payloads])
    )


def test_csv_record_status_reports_first_failed_check(spark):
    parsed_df = parse_csv_texts(spark, [*CSV_STATUS_CASES, HEADER, "", None])
    assert dict(rows(parsed_df, "raw_text", "verdict")) == CSV_STATUS_CASES


def test_valid_records_preserve_values_and_rejected_records_are_null(spark):
    texts = [
        '2024-02-29 23:59:59," A,\n""B"" ",-007,0.5,NA,"",null',
        "2024-02-29,A,1,$1,NA,US,CA",
    ]
    assert rows(parse_csv_texts(spark, texts), *SALES) == [
        (date(2024, 2, 29), ' A,\n"B" ', -7, Decimal("0.50"), "NA", None, "null"),
        (None,) * 7,
    ]


def test_message_is_rejected_with_first_validation_error(spark):
    assert (
        dict(
            rows(parse_json_payloads(spark, MESSAGE_ERROR_CASES), "payload", "problem")
        )
        == MESSAGE_ERROR_CASES
    )


def test_message_lines_are_numbered_and_decoded(spark):
    first_line = (
        r'{"product_line": " Crème\n", "quantity_ordered": 2, "price_each": 0.125}'
    )
    payloads = [
        f'{{"order_date": "2024-02-29", "lines": [{first_line}, {last_line}]}}'
        for last_line in ("{}", "1")
    ]
    assert rows(
        explode_message_lines(parse_json_payloads(spark, payloads)).drop(
            "message_id", "account_id"
        )
    ) == [
        (1, date(2024, 2, 29), " Crème\n", 2, 0.125),
        (2, date(2024, 2, 29), None, None, None),
    ]
