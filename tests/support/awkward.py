"""Random tables sampled from a few edge-case values, so that ties, nulls and zeros are common.

All data is synthetic, and the malformed CSV and JSON records are intentional.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support.tables import SCHEMAS, Record

PRODUCTS = [
    "Cars",
    "cars",
    "Cärs",
    "Ca\u0308rs",
    " Cars",
    "Boats",
    'A/B, "C"',
    "紙",
    "",
    " ",
    None,
]
TERRITORIES = ["NA", "NA", "NA ", "na", "EMEA", "", None]
COUNTRIES = ["USA", "usa", "Côte/Sud", "a=b%2F", "", None]
STATES = ["CA", "NA", "", None]
OUTLIER_DATES = [date(1970, 1, 1), date(204, 3, 1), None]
QUANTITIES = [1, 1, 1, 2, 2, -1, -2, 0, None]
PRICES = ["0.50", "0.50", "1.00", "100.25", "0.00", "-1.00", None]
MONTH_LABELS = [
    "Mar-2024",
    "dec-2023",
    "JAN-2030",
    "Jan-1999",
    " Mar-2024",
    "2024-03",
    "",
    None,
]

CSV_RECORDS = [
    "2024-01-31,Cars,2,10.5,NA,USA,NA",
    '2024-02-29 23:59:59," A, ""B"" ",-1,-0.05,"",,',
    "2023-02-29,Cars,1,1,NA,USA,CA",
    "2024-01-31,Cars,1.5,1,NA,USA,CA",
    "2024-01-31,Cars,1,$1,NA,USA,CA",
    '2024-01-31,"Cars,1,1,NA,USA,CA',
    "order_date,product_line,quantity_ordered,price_each,territory,country,state",
    "",
    None,
]


def generate_edge_case_tables(seed: int, size: int = 600) -> dict[str, list[Record]]:
    """Generate records for every table, with about ``size`` order lines."""
    rng = random.Random(seed)
    end_date = rng.choice([date(2024, 3, 31), date(2024, 3, 30), date(2024, 1, 2)])
    lines = _generate_order_lines(rng, end_date, size)
    return {
        "order_lines": lines,
        "order_changes": _generate_order_changes(rng, end_date, lines),
        "order_exports": _generate_order_exports(rng),
        "order_messages": _generate_order_messages(rng),
        "buyer_accounts": _generate_buyer_accounts(rng),
        "report_requests": _generate_report_requests(rng),
        "product_tree": _generate_product_tree(rng),
        **_generate_normalised_orders(rng),
    }


def _with_duplicates(rng: random.Random, records: list[Record]) -> list[Record]:
    all_records = records + rng.choices(records, k=len(records) // 5)
    rng.shuffle(all_records)
    return all_records


def _generate_account_id(rng: random.Random) -> int | None:
    return rng.choice([None, *range(1, 15)])


def _generate_sale(rng: random.Random, end_date: date) -> Record:
    day = end_date - timedelta(days=rng.randrange(rng.choice([20, 200, 800])))
    return {
        "order_date": rng.choices([day, end_date, *OUTLIER_DATES], [30, 1, 1, 1, 2])[0],
        "product_line": rng.choice(
            PRODUCTS[: rng.choice([1, 3, len(PRODUCTS)])] + [None]
        ),
        "quantity_ordered": rng.choice(QUANTITIES),
        "price_each": rng.choice(PRICES),
        "territory": rng.choice(TERRITORIES),
        "country": rng.choice(COUNTRIES),
        "state": rng.choice(STATES),
    }


def _generate_order_lines(
    rng: random.Random, end_date: date, size: int
) -> list[Record]:
    lines = []
    for _ in range(size):
        ids = {
            "line_id": rng.randrange(size),
            "order_id": rng.choice([None, *range(40)]),
        }
        details = {"product_code": rng.choice(["a", "A", "b", None]), "remark": None}
        lines.append(
            {
                **ids,
                "account_id": _generate_account_id(rng),
                **_generate_sale(rng, end_date),
                **details,
            }
        )

    def with_loaded_at(line: Record) -> Record:
        day = max(line["order_date"] or end_date, date(2022, 1, 1))
        delay = timedelta(days=rng.choice([-3, 0, 0, 0, 1, 40, 70]))
        return {**line, "loaded_at": datetime(day.year, day.month, day.day) + delay}

    return [with_loaded_at(line) for line in _with_duplicates(rng, lines)]


def _generate_order_changes(
    rng: random.Random, end_date: date, lines: list[Record]
) -> list[Record]:
    microsecond = timedelta(microseconds=1)
    week = timedelta(hours=168)
    changes = [
        {
            "change_id": change_id,
            "line_id": rng.choice([line["line_id"]] * 5 + [-1]),
            "change_type": rng.choice("IUUDDd"),
            "changed_at": line["loaded_at"]
            + rng.choice(
                [-microsecond, timedelta(0), week / 2, week, week + microsecond]
            ),
            **_generate_sale(rng, end_date),
        }
        for change_id, line in enumerate(rng.choices(lines[:60], k=120))
    ]
    return _with_duplicates(rng, changes)


def _generate_order_exports(rng: random.Random) -> list[Record]:
    files = [CSV_RECORDS] + [rng.choices(CSV_RECORDS[-3:], k=3) for _ in range(20)]
    return [
        {
            "record_id": 100 * file_no + line_no,
            "file_name": f"inbox/{file_no}.csv",
            "line_no": line_no,
            "received_at": datetime(2024, 1, rng.randint(1, 3)),
            "raw_text": text,
        }
        for file_no, raw_lines in enumerate(files)
        for line_no, text in enumerate(raw_lines, start=1)
    ]


def _generate_order_messages(rng: random.Random) -> list[Record]:
    def generate_payload() -> str | None:
        lines = [
            {
                "product_line": rng.choice([*PRODUCTS, 7]),
                "quantity_ordered": rng.choice([*QUANTITIES * 2, "3", 1.0, 2**31]),
                "price_each": rng.choice([1, 0.125, 19.99, 1e20, None] * 2 + ["1"]),
            }
            for _ in range(rng.randrange(4))
        ]
        order_date = rng.choice(["2024-02-29"] * 6 + ["2023-02-29", "2024-2-9", None])
        text = json.dumps({"order_date": order_date, "lines": lines})
        return rng.choice(
            [text] * 12 + [text[:-1], text + "}", f"[{text}]", "{}", None]
        )

    messages = [
        {
            "message_id": message_id,
            "account_id": _generate_account_id(rng),
            "sent_at": datetime(2024, rng.randint(1, 3), rng.randint(1, 2)),
            "payload": generate_payload(),
        }
        for message_id in range(80)
    ]
    return _with_duplicates(rng, messages)


def _generate_buyer_accounts(rng: random.Random) -> list[Record]:
    return [
        {
            "account_id": account_id,
            "parent_account_id": rng.choice(
                [None, account_id - 1, _generate_account_id(rng), 99]
            ),
            "account_name": rng.choice(["Acme", "Bolt", None]),
            "segment": rng.choice(["retail", None]),
            "territory": rng.choice(TERRITORIES),
            "country": rng.choice(COUNTRIES),
            "state": rng.choice(STATES),
            "opened_on": rng.choice(["2020-01-01", "2030-01-01", None]),
        }
        for account_id in range(3, 30)
    ]


def _generate_report_requests(rng: random.Random) -> list[Record]:
    return [
        {
            "request_id": request_id,
            "requested_at": datetime(2024, 4, 1),
            "account_id": rng.choice([None, None, _generate_account_id(rng), 99]),
            "territory": rng.choice([None, None, *TERRITORIES]),
            "report_month": rng.choice(MONTH_LABELS + [None] * 3),
            "top_k": rng.choice([None, None, 0, 1, 2, 500]),
            "lag_months": rng.choice([None, None, None, -1, 0, 1, 2**31 - 1]),
        }
        for request_id in range(120)
    ]


def _generate_product_tree(rng: random.Random) -> list[Record]:
    nodes = [*PRODUCTS[:7], "Toys", "Vehicles", "All"]
    parents = [*nodes, "Unknown", None]
    return [{"node_name": node, "parent_name": rng.choice(parents)} for node in nodes]


def _generate_normalised_orders(rng: random.Random) -> dict[str, list[Record]]:
    def generate_foreign_key(num_keys: int) -> int | None:
        return rng.choice([*range(num_keys), *range(num_keys), num_keys, None])

    prices = [1.005, 2.675, 0.125, 1e12, float("nan"), None]
    quantities = [1.0, 2.9, -2.9, 3e9, float("inf"), None]
    timestamps = ["2024-01-31 23:59:59", "2024-02-01", None]
    rows = {
        "region": enumerate(["AMERICA", "ASIA", None]),
        "nation": [(n, rng.choice(COUNTRIES), n % 4) for n in range(6)],
        "customer": [
            (n, generate_foreign_key(6), rng.choice(STATES)) for n in range(10)
        ],
        "orders": [
            (n, generate_foreign_key(10), rng.choice(timestamps)) for n in range(30)
        ],
        "part": [(n, rng.choice(PRODUCTS), price) for n, price in enumerate(prices)],
        "lineitem": [
            (rng.randrange(32), generate_foreign_key(6), rng.choice(quantities))
            for _ in range(300)
        ],
    }
    return {
        name: [dict(zip(SCHEMAS[name], row)) for row in rows[name]] for name in rows
    }
