"""Query tests with hand-calculated results, covering ties, nulls and zero denominators.

Inputs are small and synthetic. Unless a test specifies otherwise, the latest order is in
March 2024, so the history window ends with January.
"""

from datetime import date, datetime

import pytest

from tallyboard.catalog import discover_queries
from tests.support.results import Result, assert_results_equal, rows
from tests.support.tables import SCHEMAS, line, month_number, write_data_dir

QUERIES = discover_queries()
APRIL_2023 = date(2023, 4, 1)
DECEMBER = date(2023, 12, 1)
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
LATEST_LINE = line(MARCH, None, None)
CALIFORNIA = {"territory": "NA", "country": "USA", "state": "CA"}
NO_REGION = {"territory": "NA", "country": "USA"}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and asserts its full result."""

    def assert_query_result(query_name, order_lines, expected, **tables):
        result_df = QUERIES[query_name](
            spark, write_data_dir(tmp_path, order_lines=order_lines, **tables)
        )
        assert_results_equal(Result([], rows(result_df)), Result([], expected))

    return assert_query_result


def test_account_product_mix(check):
    prices = {1: {"B": 1, "A": 1, "C": 6, None: 50}, 2: {"A": None}, None: {"A": 9}}
    lines = [
        line(JANUARY, *sale, account_id=n) for n in prices for sale in prices[n].items()
    ]
    # 1 / 8 is 12.5%, which becomes 12 with half-even rounding.
    expected = [
        (1, 1, "C", 6, 75),
        (1, 2, "A", 1, 12),
        (1, 3, "B", 1, 12),
        (2, 1, "A", 0, None),
    ]
    check(
        "account_product_mix",
        [*lines, line(FEBRUARY, "B", 9, account_id=1), LATEST_LINE],
        expected,
    )


def test_account_revenue_bridge(check):
    sales_by_account = [
        [(APRIL_2023, 1), (MARCH, 2)],
        [(JANUARY, None)],
        [(DECEMBER, 4)],
        [(DECEMBER, 5), (JANUARY, 2), (MARCH, 3)],
        [(DECEMBER, None), (MARCH, 6)],
        [(DECEMBER, 8), (MARCH, 7)],
    ]
    lines = [
        line(day, "A", price, account_id=n)
        for n, sales in enumerate(sales_by_account)
        for day, price in sales
    ]
    period_revenues = {"returned": (0, 2), "new": (0, 0), "lost": (4, 0)}
    period_revenues |= {"flat": (5, 5), "up": (0, 6), "down": (8, 7)}
    expected = [
        ("A", movement, 1, *revenue) for movement, revenue in period_revenues.items()
    ]
    check("account_revenue_bridge", [*lines, line(MARCH, "A", 99)], expected)


def test_account_scorecards(check):
    sales = [(1, FEBRUARY, 800), (1, MARCH, 801), (2, DECEMBER, -4), (2, MARCH, 2)]
    sales += [(None, MARCH, 9)]
    lines = [line(day, "A", price, account_id=account) for account, day, price in sales]
    # 0.125% rounds away from zero, and growth from -4 to 2 is 6 / -4.
    expected = [
        (1, "Shop", 0, 0, 0, 0, 800, 801, 0.13, 0),
        (2, None, 0, 0, -4, 0, 0, 2, 0, -150),
    ]
    accounts = [{"account_id": 1, "account_name": "Shop"}]
    check("account_scorecards", lines, expected, buyer_accounts=accounts)


def test_approx_top_buyers(check):
    sales = [
        (1, "A", 9976),
        (1, "A", -500),
        (2, "A", 10),
        (3, "A", 5),
        (3, "A", 5),
        (4, "A", 4),
    ]
    sales += [(None, "A", 700), (5, None, 700)]
    lines = [
        line(None, product, price, account_id=account)
        for account, product, price in sales
    ]
    expected = [(1, "A", 9976, 10_000), (2, "A", 10, 10_000), (3, "A", 10, 10_000)]
    check("approx_top_buyers", lines, expected)


def test_change_revenue_impact(check):
    def make_change(change_id, line_id, change_type, price):
        metadata = {
            "change_id": change_id,
            "change_type": change_type,
            "changed_at": "2024-04-01",
        }
        return line(MARCH, "B", price, line_id=line_id, **metadata)

    lines = [*[line(JANUARY, "A", 5, line_id=1)] * 2, line(None, None, None, line_id=2)]
    changes = [
        make_change(1, 1, "D", None),
        *[make_change(2, 1, "U", 7)] * 2,
        make_change(3, 2, "D", None),
    ]
    expected = [
        (JANUARY, "A", 2, 0, 10, 0, -10),
        (MARCH, "B", 0, 1, 0, 7, 7),
        (None, None, 1, 0, 0, 0, 0),
    ]
    check("change_revenue_impact", lines, expected, order_changes=changes)


def test_export_resent_files(check):
    files = {"b": [None, "x"], "a": ["x", None], "c": ["x", ""], "d": ["x", "x", None]}
    received_at = datetime(2024, 1, 1)
    records = [
        {"file_name": name, "received_at": received_at, "raw_text": text}
        for name in files
        for text in files[name]
    ]
    originals = {"a": "a", "b": "a", "c": "c", "d": "d"}
    expected = [
        (name, len(files[name]), received_at, originals[name], name == "b")
        for name in files
    ]
    check("export_resent_files", [], expected, order_exports=records)


def test_geography_members(check):
    lines = [line(JANUARY, "A", 1), line(None, "A", 1, territory="APAC")]
    lines += [line(day, "A", 1, territory=None) for day in (JANUARY, MARCH)]
    expected = [
        ("APAC", "France", None, 1, None, None, "APAC", False),
        ("EMEA", "France", None, 1, JANUARY, JANUARY, "APAC", True),
        (None, "France", None, 2, JANUARY, MARCH, "APAC", True),
        ("EMEA", None, None, 1, MARCH, MARCH, None, False),
    ]
    check("geography_members", [*lines, line(MARCH, "A", 1, country=None)], expected)


def test_geography_rollup(check):
    lines = [line(MARCH, "A", 3, **CALIFORNIA), line(MARCH, "A", 1, **NO_REGION)]
    expected = [
        (MARCH, 0, None, None, None, 3, 4, None),
        (MARCH, 1, "NA", None, None, 2, 4, 100),
        (MARCH, 1, None, None, None, 1, 0, 0),
        (MARCH, 2, "NA", "USA", None, 2, 4, 100),
        (MARCH, 2, None, "France", None, 1, 0, None),
        (MARCH, 3, "NA", "USA", "CA", 1, 3, 75),
        (MARCH, 3, "NA", "USA", None, 1, 1, 25),
        (MARCH, 3, None, "France", None, 1, 0, None),
    ]
    check(
        "geography_rollup", [*lines, line(MARCH, "A", None, territory=None)], expected
    )


def test_growth_drivers(check):
    lines = [
        line(FEBRUARY, "Flat", 6),
        line(MARCH, "Flat", 6),
        line(FEBRUARY, "Gone", 4),
    ]
    lines += [
        line(MARCH, None, 5),
        line(MARCH, "New", 5, **NO_REGION),
        line(MARCH, "New", 5),
    ]
    expected = [
        ("up", 1, "New", "EMEA", 0, 5, 5, 50),
        ("up", 2, "New", None, 0, 5, 5, 50),
        ("up", 3, None, "EMEA", 0, 5, 5, 50),
        ("down", 1, "Gone", "EMEA", 4, 0, -4, -40),
    ]
    check("growth_drivers", lines, expected)


def test_month_completeness(check):
    price_by_load_date = {"2024-01-31": 5, "2024-02-01": 10, "2024-04-01": -5}
    lines = [
        line(JANUARY, "A", price, loaded_at=day)
        for day, price in price_by_load_date.items()
    ]
    lines += [line("2024-01-03", "A", None, territory=None, loaded_at="2024-01-01")]
    expected = [
        (JANUARY, "EMEA", 10, 50, 150, 150, 91),
        (JANUARY, None, 0, None, None, None, -2),
    ]
    check("month_completeness", lines, expected)


def test_month_end_projection(check):
    lines = [
        line("2024-02-10", "A", 1),
        line("2024-02-11", "A", 3),
        line("2024-03-10", "A", 5),
    ]
    lines += [line("2024-02-11", "B", 3), line(MARCH, "B", None), LATEST_LINE]
    check("month_end_projection", lines, [("A", 5, 0.25, 20), ("B", 0, None, None)])


def test_monthly_mix_with_other(check):
    lines = [line(JANUARY, product, 1) for product in [*"GFEDCBA", None]]
    slots = list(enumerate([*"ABCDEF", None], start=1))
    expected = [
        (JANUARY, slot, name, *((1, 12.5) if name else (2, 25))) for slot, name in slots
    ]
    expected += [(MARCH, slot, name, 0, None) for slot, name in slots]
    check("monthly_mix_with_other", [*lines, LATEST_LINE], expected)


def test_monthly_rank_movement(check):
    lines = [
        line(DECEMBER, "A", 1),
        line(FEBRUARY, "A", 1),
        line(FEBRUARY, "D", 2),
        LATEST_LINE,
    ]
    lines += [
        line(MARCH, *sale) for sale in {"A": 5, "B": 5, "C": 1, "D": None}.items()
    ]
    expected = [
        ("EMEA", DECEMBER, "A", 1, 1, None, 1),
        ("EMEA", FEBRUARY, "A", 1, 2, None, 1),
        ("EMEA", FEBRUARY, "D", 2, 1, None, 1),
        ("EMEA", MARCH, "A", 5, 1, 2, 2),
        ("EMEA", MARCH, "B", 5, 1, None, 1),
        ("EMEA", MARCH, "C", 1, 3, None, 1),
        ("EMEA", MARCH, "D", 0, 4, 1, 0),
    ]
    check("monthly_rank_movement", lines, expected)


def test_period_to_date_change(check):
    sales = {"2024-03-30": 4, "2024-02-29": 3, "2023-03-30": 14, "2023-03-31": 99}
    lines = [
        *(line(day, "A", price) for day, price in sales.items()),
        line(MARCH, None, 2),
    ]
    expected = [("A", 4, 3, 33.33, 7, 14, -50), (None, 2, 0, 0, 2, 0, 0)]
    check("period_to_date_change", lines, expected)


def test_price_volume_bridge(check):
    sales = [(DECEMBER, "both", 2, 10), (MARCH, "both", 3, 12), (MARCH, "both", -1, 12)]
    sales += [(DECEMBER, "free", 1, 0), (MARCH, "free", 2, 1), (MARCH, None, 1, 50)]
    sales += [(DECEMBER, "old", 1, 7), (MARCH, "new", 1, 5), (MARCH, "old", 1, None)]
    lines = [
        line(day, "A", price, product_code=code, quantity_ordered=qty)
        for day, code, qty, price in sales
    ]
    check("price_volume_bridge", lines, [("A", 27, 43, 10, 6 + 2, 5, -7)])


def test_product_region_growth(check):
    sales = {"2023-03-01": 4, FEBRUARY: 8, MARCH: 10}
    lines = [line(day, "A", price) for day, price in sales.items()]
    # March 2023 is the baseline for April and falls in the prior period for June through August.
    metrics = {4: (0, -100, 0, 0), 2: (8, 0, 0, 0), 3: (10, 25, 0, 150)}
    metrics |= dict.fromkeys((6, 7, 8), (0, 0, -100, 0))
    months = map(month_number, range(27, 39))
    expected = [
        ("A", "EMEA", month, *metrics.get(month.month, (0, 0, 0, 0)))
        for month in months
    ]
    check("product_region_growth", [*lines, line(MARCH, "A", 9, **NO_REGION)], expected)


def test_product_region_peaks(check):
    lines = [line(JANUARY, "A", 8), line(FEBRUARY, "A", 8), line(MARCH, "A", 2)]
    lines += [line(MARCH, "A", -3, **CALIFORNIA), line(MARCH, "A", 9, **NO_REGION)]
    expected = [
        ("A", "EMEA", JANUARY, "Jan-2024", 8, 18, 25),
        ("A", "USA-CA", APRIL_2023, "Apr-2023", 0, -3, None),
    ]
    check("product_region_peaks", lines, expected)


def test_region_label_mismatch(check):
    lines = [line(JANUARY, "A", 3), line(JANUARY, "A", 3, country="Spain"), LATEST_LINE]
    lines += [line(JANUARY, "A", 4, territory="APAC", country="Japan")]
    lines += [
        line(JANUARY, "B", 1, **geography) for geography in (NO_REGION, CALIFORNIA)
    ]
    expected = [
        ("A", 1, "EMEA", 6, "Japan", 4, False),
        ("A", 2, "APAC", 4, "France", 3, False),
        ("B", 1, "USA-CA", 1, "USA-CA", 1, True),
        ("B", 2, None, 1, None, 1, False),
    ]
    check("region_label_mismatch", lines, expected)


def test_report_restatement(check):
    lines = [line(JANUARY, *sale) for sale in {"A": 5, "B": 2, "C": 3}.items()]
    late_sales = {"B": 3, "D": None, None: 9}
    lines += [
        line(JANUARY, *sale, loaded_at="2024-03-01") for sale in late_sales.items()
    ]
    expected = [
        (JANUARY, "B", 2, 5, 3, 3, 1),
        (JANUARY, "C", 3, 3, 0, 2, 3),
        (JANUARY, "D", None, 0, 0, None, 4),
    ]
    check("report_restatement", lines, expected)


def test_requested_top_products(check):
    lines = [line(JANUARY, "B", 2), line(JANUARY, "A", 2), line(JANUARY, None, 9)]
    lines += [line(JANUARY, "C", None, account_id=7), line(MARCH, "D", 5, account_id=7)]
    request_params = [
        {},
        {"top_k": 1},
        {"account_id": 7, "territory": "EMEA", "lag_months": 0},
        {"report_month": "FEB-2024"},
        {"top_k": 0},
    ]
    expected = [
        (0, "ok", MARCH, 1, "A", 2),
        (0, "ok", MARCH, 2, "B", 2),
        (0, "ok", MARCH, 3, "C", 0),
        (1, "ok", MARCH, 1, "A", 2),
        (2, "ok", MARCH, 1, "D", 5),
        (2, "ok", MARCH, 2, "C", 0),
        (3, "empty", FEBRUARY, None, None, None),
        (4, "invalid", None, None, None, None),
    ]
    requests = [{"request_id": n, **params} for n, params in enumerate(request_params)]
    check("requested_top_products", lines, expected, report_requests=requests)


def test_revenue_anomalies(check):
    # Monthly revenue alternates between 9 and 11, giving a baseline of 10 and a deviation of 1.
    history = {"Spike": (9, 11), "Edge": (9, 11), "Flat": (10, 10), None: (9, 11)}
    february_sales = {"Spike": 16, "Edge": 15, "Flat": 99, None: 99}
    lines = [
        line(month_number(n), name, history[name][n % 2])
        for name in history
        for n in range(37)
    ]
    lines += [*(line(FEBRUARY, *sale) for sale in february_sales.items()), LATEST_LINE]
    check("revenue_anomalies", lines, [("Spike", "EMEA", FEBRUARY, 16, 10, 1, 6)])


def test_smoothed_revenue_trend(check):
    lines = [line(DECEMBER, "A", 64), line(JANUARY, "A", None), LATEST_LINE]
    states = [(0, 0, 0)] * 9 + [(64, 32, 8), (0, 20, 3), (0, 11.5, 0.125)]
    expected = [
        ("A", "France", month_number(n), *state) for n, state in enumerate(states, 26)
    ]
    check(
        "smoothed_revenue_trend",
        [*lines, line(JANUARY, "A", 9, country=None)],
        expected,
    )


def test_three_level_drill_down(check):
    lines = [
        line(JANUARY, "A", 1, account_id=account) for account in (4, 3, 2, 1, None)
    ]
    lines += [
        line(JANUARY, "A", 6, account_id=9, **NO_REGION),
        line(JANUARY, "Anonymous", 50),
    ]
    expected = [
        (2, "A", 11, 1, "EMEA", 5, account, account, 1) for account in (1, 2, 3)
    ]
    check(
        "three_level_drill_down",
        [*lines, line(JANUARY, None, 99), LATEST_LINE],
        expected,
    )


def test_star_schema_fact_build(check):
    order_ts = datetime(2024, 1, 31, 23, 59)
    tables = {
        # Line items: a duplicate pair, an unmatched part key, an unmatched order key, an overflow.
        "lineitem": [
            (1, 1, 2.9),
            (1, 1, 2.9),
            (1, 9, 1.0),
            (9, 1, 1.0),
            (2, 1, 1e10),
            (3, 1, 0.0),
        ],
        "orders": [(1, 1, order_ts), (2, 2, order_ts), (3, 3, None)],
        "part": [(1, "Brand", 1.125)],
        "customer": [(1, 1, "RETAIL"), (2, 1, None), (3, 2, "RETAIL")],
        "nation": [(1, "PERU", 1), (2, "KENYA", 2)],
        "region": [(1, "AMERICA"), (2, "AFRICA")],
    }
    records = {
        name: [dict(zip(SCHEMAS[name], row)) for row in tables[name]] for name in tables
    }
    expected = [
        (JANUARY, "Brand", "PERU-RETAIL", 2, 2 * 2 * 1.13),
        (JANUARY, "Brand", None, 1, None),
        (None, "Brand", "AFRICA", 1, 0),
    ]
    check("star_schema_fact_build", [], expected, **records)
