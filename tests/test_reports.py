"""Test the standard reports and their datasets against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyboard.operators.periods import materialize_monthly_revenue
from tallyboard.operators.presentation import kpi_cards
from tallyboard.plans.figures import product_leaderboard, report_figures
from tallyboard.plans.pack import headline, report_pack, stack_datasets
from tallyboard.plans.reports import (
    product_mix,
    product_scorecard,
    product_trend,
    region_trend,
    top_products,
    top_regions,
)
from tests.support.results import sort_records, rows, sorted_rows
from tests.support.tables import line, make_frame
from tests.support.toy_shop import TOY_SHOP, toy_shop_with, toy_shop_without


@pytest.fixture(scope="module")
def pack(spark):
    return report_pack(make_frame(spark, "order_lines", TOY_SHOP))


def test_product_mix_ranks_on_history_only(order_lines):
    assert rows(product_mix(order_lines(TOY_SHOP))) == [
        (1, "Cars", 2650),
        (2, "Planes", 1000),
        (3, "Ships", 625),
        (4, "Trains", 425),
        (5, "Bikes", 175),
        (6, "Kites", 125),
    ]


def test_zero_lag_includes_latest_months(order_lines):
    assert rows(top_products(order_lines(TOY_SHOP), k=2, lag=0)) == [
        (1, "Boats"),
        (2, "Cars"),
    ]


def test_trend_is_chronological_and_skips_months_without_top_products(order_lines):
    assert rows(product_trend(order_lines(TOY_SHOP)).drop("month")) == [
        ("Apr-2023", 400, 0, 0),
        ("Jun-2023", 0, 0, 625),
        ("Oct-2023", 400, 0, 0),
        ("Nov-2023", 500, 0, 0),
        ("Dec-2023", 50, 1000, 0),
        ("Jan-2024", 300, 0, 0),
        ("Feb-2024", 200.5, 0, 0),
        ("Mar-2024", 300, 100.5, 0),
    ]


def test_scorecard_computes_growth_before_rounding(order_lines):
    assert rows(product_scorecard(order_lines(TOY_SHOP))) == [
        ("Boats", 0, 0, 0, 0, 5000, 200, "-96.00%", "0.00%"),
        ("Cars", 400, 500, 50, 300, 201, 300, "49.63%", "-15.74%"),
        ("Planes", 0, 0, 1000, 0, 0, 101, "0.00%", "-89.95%"),
    ]


def test_region_trend_leaves_empty_cells_null(order_lines):
    assert rows(region_trend(order_lines(TOY_SHOP)).drop("month")) == [
        ("Apr-2023", None, 400),
        ("Oct-2023", None, 400),
        ("Jan-2024", 300, None),
        ("Feb-2024", 200.5, None),
        ("Mar-2024", None, 300),
    ]


def test_top_regions_use_country_outside_home_territory(order_lines):
    assert rows(top_regions(order_lines(TOY_SHOP))) == [(1, "USA-CA"), (2, "Japan")]


@pytest.mark.parametrize(
    ("day", "price"), [("2023-06-15", "200.00"), ("2023-07-04", "125.00")]
)
def test_ties_are_broken_by_name_without_extra_rows(order_lines, day, price):
    sales_df = order_lines(toy_shop_with(day, price_each=price))
    assert rows(top_products(sales_df)) == [(1, "Cars"), (2, "Planes"), (3, "Ships")]


def test_null_region_keeps_its_rank_but_matches_no_rows(order_lines):
    trend_df = region_trend(
        order_lines(toy_shop_with("2023-12-05", quantity_ordered=100))
    )
    assert rows(trend_df, "r1", "r2") == [(None, 300), (None, 200.5)]


def test_anchor_month_is_derived_from_all_products(order_lines):
    trend_df = region_trend(order_lines(toy_shop_without("2024-03-31")))
    assert rows(trend_df, "date_col") == [
        ("Apr-2023",),
        ("Oct-2023",),
        ("Jan-2024",),
        ("Feb-2024",),
    ]


def test_report_figures_are_unaffected_by_split_rows_and_null_dates(order_lines):
    split_records = [
        {**row, "quantity_ordered": quantity}
        for row in TOY_SHOP
        for quantity in (-1, row["quantity_ordered"] + 1)
    ]
    modified_df = order_lines([*split_records, line(None, "Kites", 99999)]).repartition(
        5
    )
    expected = sorted_rows(report_figures(order_lines(TOY_SHOP)))
    assert sorted_rows(report_figures(modified_df)) == expected


def test_product_cards_round_half_to_even(pack):
    texts = [
        text for _, _, text in sorted_rows(pack["top3_cards"], "slot", "field", "text")
    ]
    assert texts == ["Cars", "300", "Planes", "100", "Ships", "0"]


def test_headline(pack):
    assert rows(pack["headline"]) == [
        (
            date(2024, 3, 1),
            date(2024, 2, 1),
            Decimal("400.50"),
            Decimal("200.50"),
            100,
            "+ 100%",
        )
    ]


@pytest.mark.parametrize(
    ("records", "expected"),
    [
        (toy_shop_without("2024-02-29"), (date(2024, 1, 1), 34, "+ 34%")),
        (
            toy_shop_with("2024-02-29", quantity_ordered=0),
            (date(2024, 2, 1), None, None),
        ),
        (
            [line("2022-01-01", "Cars", 1), line("2024-01-01", "Cars", 1)],
            (None, None, None),
        ),
    ],
    ids=["gap", "zero base", "single month"],
)
def test_headline_compares_last_two_rows(order_lines, records, expected):
    leaderboard = product_leaderboard(
        materialize_monthly_revenue(order_lines(records), "product_line"), 3
    )
    assert rows(headline(leaderboard, 3), "previous_month", "percent", "label") == [
        expected
    ]


def test_scorecard_cells(pack):
    cars_cells = [
        text
        for row_number, _, text in sorted_rows(pack["scorecard"])
        if row_number == 2
    ]
    assert cars_cells == [
        "Cars",
        "$400",
        "$500",
        "$50",
        "$300",
        "$201",
        "$300",
        "49.63%",
        "-15.74%",
    ]


def test_rounded_shares_need_not_sum_to_100(pack):
    slices = sorted_rows(pack["mix_chart"], "position", "category", "series", "value")
    assert slices[0] == (1, "Cars", "products", 53)
    assert [share for *_, share in slices] == [53, 20, 12, 8, 4, 2]
    assert ("product", 3, "percent", "12") in rows(pack["mix_cards"])


def test_line_charts_have_one_point_per_series_and_month(pack):
    assert pack["top3_trend"].count() == 8 * 3
    assert pack["top6_trend"].count() == 11 * 6
    assert (3, "Jul-2023", 4, "P4", "Trains", 425) in rows(pack["top6_trend"])


def test_peak_ties_are_broken_by_earliest_month(pack):
    texts = [text for *_, text in sorted_rows(pack["peak_cards"])]
    assert texts == ["Jan-2024", "300", "Apr-2023", "400"]


def test_bars_use_region_labels_unless_country_labels_are_requested(pack, order_lines):
    country_pack = report_pack(order_lines(TOY_SHOP), region_labels="country")
    for datasets, second_label in ((pack, "EMEA"), (country_pack, "Japan")):
        expected = [(1, "USA-CA"), (2, second_label)]
        assert sorted_rows(datasets["region_labels"], "slot", "text") == expected
        assert sorted(set(rows(datasets["region_chart"], "slot", "series"))) == expected


def test_single_product_produces_one_card_and_all_series(order_lines):
    datasets = report_pack(
        order_lines([row for row in TOY_SHOP if row["product_line"] == "Cars"])
    )
    assert set(rows(datasets["top3_cards"], "slot")) == {(1,)}
    assert set(rows(datasets["top3_trend"], "series")) == {("P1",), ("P2",), ("P3",)}


def test_stack_datasets_is_lossless(pack):
    stacked_rows = stack_datasets(pack).collect()

    def select_rows(dataset, *columns):
        return [
            tuple(row[name] for name in columns)
            for row in stacked_rows
            if row.dataset == dataset
        ]

    point_cols = ("position", "category", "slot")
    card_cols = ("category", "slot", "field", "text")
    bars = select_rows("region_chart", *point_cols, "text", "value", "field")
    labels = {
        slot: text for _, _, slot, text, _, field in bars if field == "country_label"
    }
    texts, values = (
        dict(select_rows("headline", "field", column)) for column in ("text", "value")
    )
    months = [
        date.fromisoformat(texts[field])
        for field in ("current_month", "previous_month")
    ]
    metrics = [
        values[field] for field in ("current_total", "previous_total", "percent")
    ]
    rebuilt = {
        "top3_trend": select_rows("top3_trend", *point_cols, "field", "text", "value"),
        "top6_trend": select_rows("top6_trend", *point_cols, "field", "text", "value"),
        "mix_chart": select_rows("mix_chart", *point_cols, "field", "value"),
        "scorecard": select_rows("scorecard", "position", "slot", "text"),
        "headline": [(*months, *metrics, texts["label"])],
        "region_chart": [
            (*bar[:4], labels[bar[2]], *bar[4:]) for bar in bars if bar[0]
        ],
    }
    for name, dataset in pack.items():
        assert sort_records(
            rebuilt.get(name) or select_rows(name, *card_cols)
        ) == sorted_rows(dataset), name


def test_kpi_cards_raises_on_missing_field(order_lines):
    with pytest.raises(ValueError, match="Card 'product' lacks sales"):
        kpi_cards(
            top_products(order_lines(TOY_SHOP)), "product", ["product_line", "sales"]
        )
