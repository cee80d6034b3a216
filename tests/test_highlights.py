"""Tests for report highlights, using synthetic sales with injected anomalies."""

from datetime import date

import pytest

from tallyboard.plans.highlights import report_highlights
from tests.support.tables import line, make_frame, month_number

DECEMBER = 47
ACCOUNTS = range(12)


def make_seasonal_sales(december_price_fn):
    """Build four years of flat sales with 3x sled sales each December, plus one day of January."""

    def get_price(month, product, territory):
        baseline = 300 if product == "Sleds" and month % 12 == 11 else 100
        return (
            december_price_fn(product, territory, baseline)
            if month == DECEMBER
            else baseline
        )

    sales = [
        line(
            month_number(month),
            product,
            get_price(month, product, territory),
            **buyer_fields,
        )
        for month in range(DECEMBER + 1)
        for product in ("Sleds", "Cars", "Boats")
        for account, territory in zip(ACCOUNTS, ["EMEA", "APAC", "LATAM"] * 4)
        for buyer_fields in [{"account_id": account, "territory": territory}]
    ]
    return [*sales, line(month_number(DECEMBER + 1), "Cars", 1), line(None, None, None)]


@pytest.fixture
def highlights(spark, order_lines):
    accounts = [
        {"account_id": account, "account_name": f"Shop {account}"}
        for account in ACCOUNTS
    ]
    accounts_df = make_frame(spark, "buyer_accounts", accounts)
    return lambda records: report_highlights(
        order_lines(records), accounts_df
    ).collect()


def test_ignores_normal_seasonality_and_incomplete_month(highlights):
    assert (
        highlights(make_seasonal_sales(lambda product, territory, baseline: baseline))
        == []
    )


def test_reports_missing_seasonal_peak(highlights):
    (finding,) = highlights(
        make_seasonal_sales(lambda product, territory, baseline: 100)
    )
    assert (finding.kind, finding.product_line, finding.direction) == (
        "product",
        "Sleds",
        "down",
    )
    assert (finding.month, finding.revenue) == (date(2024, 12, 1), 1200)


def test_reports_each_anomaly_once_at_originating_level(highlights):
    def zero_apac_boat_price(product, territory, baseline):
        return 0 if (product, territory) == ("Boats", "APAC") else baseline

    spike_lines = [
        line("2024-12-05", product, 2500, account_id=3) for product in ("Cars", "Kites")
    ]
    first, second = highlights(make_seasonal_sales(zero_apac_boat_price) + spike_lines)
    assert (first.slot, first.kind, first.account_id, first.direction) == (
        1,
        "account",
        3,
        "up",
    )
    assert first.sentence.startswith("Shop 3 (account 3): $5,500 in Dec-2024, $5,0")
    assert second.sentence == (
        "Boats in APAC: $0 in Dec-2024, $400 less than expected for the season."
    )


def test_reports_product_launch_or_retirement_only_in_month_it_occurs(highlights):
    active_months = {
        "Kites": range(DECEMBER - 6),
        "Drones": range(DECEMBER - 4, DECEMBER + 1),
    }
    active_months |= {"Robots": [DECEMBER], "Tops": range(DECEMBER)}
    extra_lines = [
        line(month_number(month), product, 500, territory=territory)
        for product, months in active_months.items()
        for month in months
        for territory in ("EMEA", "APAC")
    ]
    findings = highlights(
        make_seasonal_sales(lambda product, territory, baseline: baseline) + extra_lines
    )
    assert [finding.sentence for finding in findings] == [
        "Robots: $1,000 in Dec-2024, where no sales were expected.",
        "Tops: $0 in Dec-2024, $1,000 less than expected for the season.",
    ]


def test_seasonality_uses_all_eight_years_of_history(highlights):
    def get_price(month):
        return 900 if month < 0 and month % 12 == 11 else 100

    months = range(DECEMBER - 95, DECEMBER + 2)
    (finding,) = highlights(
        [line(month_number(n), "Sleds", get_price(n)) for n in months]
    )
    # Six earlier Decembers have a full preceding year: four of those years total 2,000, two 1,200.
    ratios = [12 * 900 / 2000] * 3 + [12 * 100 / 2000] + [1] * 2
    assert finding.expected == pytest.approx(100 * (sum(ratios) + 0.25) / (6 + 0.25))
