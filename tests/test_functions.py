"""Tests for column expressions, using exact Python arithmetic as the reference."""

import math
import random
from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from tallyboard.functions.dates import (
    month_key,
    month_label,
    parse_month_label,
    shift_months,
)
from tallyboard.functions.labels import (
    currency_label,
    percent_label,
    signed_percent_label,
    thousands_label,
)
from tallyboard.functions.money import MONEY, growth_pct, total_revenue, whole_percent
from tallyboard.functions.text import normalize_spelling, is_blank
from tests.support.results import rows
from tests.support.tables import line


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on column ``x`` for each input value."""

    def evaluate_expression(expression, sql_type, values):
        df = spark.createDataFrame([(value,) for value in values], "x string")
        typed_df = df.selectExpr(f"cast(x as {sql_type}) as x")
        return dict(
            zip(values, (result for result, in rows(typed_df.select(expression))))
        )

    return evaluate_expression


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_total_revenue_is_exact_at_type_limits(order_lines, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rng = random.Random(0)
    records = [line(None, "unpriced", None)]
    expected = defaultdict(int, unpriced=None)
    for _ in range(3000):
        product = str(rng.randrange(300))
        quantity = rng.choice([2**31 - 1, -(2**31), rng.randint(-99, 99)])
        cents = rng.choice(
            [10**12 - 1, 1 - 10**12, rng.randrange(10 ** rng.randint(1, 12))]
        )
        records.append(
            line(None, product, Decimal(cents).scaleb(-2), quantity_ordered=quantity)
        )
        expected[product] += Fraction(quantity * cents, 100)
    totals_df = order_lines(records).groupBy("product_line").agg(total_revenue())
    assert dict(rows(totals_df)) == expected


def test_percentages_are_rounded_from_exact_quotient(spark):
    rng = random.Random(0)
    pairs = [(rng.randint(-50, 50), rng.randint(-40, 40)) for _ in range(500)]
    # Cover exact rounding ties, and one cent above and below them, at increasing magnitudes.
    for scale in (10**power for power in range(0, 20, 3)):
        for sign, offset in (
            (sign, offset) for sign in (1, -1) for offset in (-1, 0, 1)
        ):
            pairs += [(sign * (25 * scale + offset), 200 * scale)]
            pairs += [(sign * (20_001 * scale + offset), 20_000 * scale)]

    def compute_expected(new, old):
        if old == 0:
            return None, 0
        growth_bps = Fraction(10_000 * (new - old), old)
        half_up_bps = math.floor(abs(growth_bps) + Fraction(1, 2)) * (
            1 if growth_bps > 0 else -1
        )
        return round(Fraction(100 * new, old)), Fraction(half_up_bps, 100)

    dollar_pairs = [
        tuple(Decimal(cents).scaleb(-2) for cents in pair) for pair in pairs
    ]
    df = spark.createDataFrame(dollar_pairs, f"new {MONEY}, old {MONEY}")
    percentages_df = df.select(whole_percent("new", "old"), growth_pct("new", "old"))
    assert rows(percentages_df) == [compute_expected(*pair) for pair in pairs]


@pytest.mark.parametrize(
    ("label", "sql_type", "expected"),
    [
        (
            thousands_label,
            MONEY,
            {"1234.50": "1,234", "1235.50": "1,236", "-0.40": "0"},
        ),
        (
            currency_label,
            MONEY,
            {"1234.50": "$1,235", "-1234": "$-1,234", "-0.40": "$0"},
        ),
        (lambda x: currency_label(x, digits=1), MONEY, {"1234": "$1,234.0"}),
        (
            percent_label,
            MONEY,
            {"12.5": "12.50%", "-0": "0.00%", "123456": "123456.00%"},
        ),
        (signed_percent_label, "long", {"12": "+ 12%", "0": "+ 0%", "-5": " -5%"}),
        (month_label, "date", {"2024-03-31": "Mar-2024", "1970-01-01": "Jan-1970"}),
        (month_label, "date", {"20245-03-01": "Mar-20245", "0204-06-01": "Jun-0204"}),
        (month_key, "date", {"2024-03-31": 202403}),
        (lambda x: shift_months(x, 1), "date", {"2024-03-31": date(2024, 2, 29)}),
    ],
)
def test_labels_and_keys(evaluate, label, sql_type, expected):
    assert evaluate(label("x"), sql_type, [*expected, None]) == {**expected, None: None}


def test_parse_month_label_requires_exact_format(evaluate):
    invalid = [
        "March-2024",
        " Mar-2024",
        "Mar-2024\n",
        "Mar-24",
        "Mar-0999",
        "2024-03",
        "",
        None,
    ]
    expected = {
        "mAR-2024": date(2024, 3, 1),
        "Dec-9999": date(9999, 12, 1),
        **dict.fromkeys(invalid),
    }
    assert evaluate(parse_month_label("x"), "string", list(expected)) == expected


def test_normalize_spelling_only_lowercases_and_strips_diacritics(evaluate):
    expected = {
        "CRÈME": "creme",
        "Cre\u0300me": "creme",
        " Søß ": " søß ",
        "İ": "i",
        None: None,
    }
    assert evaluate(normalize_spelling("x"), "string", list(expected)) == expected


def test_is_blank_matches_only_null_empty_or_spaces(evaluate):
    expected = {None: True, "": True, "   ": True, "\t": False, " a": False}
    assert evaluate(is_blank("x"), "string", list(expected)) == expected
