"""Test fitted models against reference solutions, synthetic patterns and holdout months."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyboard.models import kernels
from tallyboard.models.lapse import account_lapse_scores, account_lapse_scores_query
from tallyboard.models.prices import constant_price_trend, price_elasticity
from tallyboard.models.shapes import trend_shape_clusters, trend_shape_clusters_query
from tallyboard.models.trends import (
    revenue_forecast,
    revenue_forecast_query,
    revenue_trend_fit,
)
from tallyboard.operators.frames import cast_decimals_to_double
from tallyboard.operators.periods import Anchor, Span
from tallyboard.sources.tables import read_order_lines, read_table
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import rows, run_duckdb, sorted_rows
from tests.support.tables import line, make_frame, month_number


def seasonal_value(month, peak):
    return 100 * math.exp(0.6 * math.cos(2 * math.pi * (month - peak) / 12))


def perturb_recent_months(lines):
    """Drop about half of the order lines in the last four months and inflate the other half."""
    is_recent = Anchor.of(lines).covers(Span(0, 3))
    quantity = when(is_recent, 999).otherwise(col("quantity_ordered"))
    filtered_df = lines.where(~is_recent | (col("account_id") % 2 == 0))
    return filtered_df.withColumn("quantity_ordered", quantity)


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.0), ("sf0.1", 0.7)])
def test_forecast_beats_baseline_on_holdout_months(spark, data_root, scale, allowed):
    result = revenue_forecast_query(spark, str(data_root / scale)).toPandas()
    errors = result[["forecast", "baseline"]].sub(result.actual, axis=0).abs().sum()
    assert errors.forecast < allowed * errors.baseline


def test_forecast_handles_seasonality_launches_and_retirements(order_lines):
    active_months = {
        "steady": range(48),
        "launched": range(20, 48),
        "retired": range(40),
    }
    records = [
        line(month_number(month), product, f"{seasonal_value(month, peak=9):.2f}")
        for product, months in active_months.items()
        for month in months
        for _ in range(80)
    ]
    outlier = line(month_number(33), "steady", 9000)
    forecasts = rows(
        revenue_forecast(order_lines([*records, outlier])), "actual", "forecast"
    )
    assert len(forecasts) == 9
    assert all(
        forecast == pytest.approx(float(actual), rel=0.15)
        for actual, forecast in forecasts
    )


def test_forecast_uses_eight_year_history_and_is_robust_to_outlier_dates(order_lines):
    def make_history(product, early_peak):
        prices = [
            f"{seasonal_value(month, early_peak if month < 36 else 9):.2f}"
            for month in range(96)
        ]
        return [
            line(month_number(n), product, price) for n, price in enumerate(prices)
        ] * 40

    outliers = [line(day, "stray", 100) for day in ("1970-01-01", "0204-06-01")]
    lines = order_lines(
        make_history("usual", 9)
        + make_history("shifted", 3)
        + make_history("stray", 9)
        + outliers
    )
    october_df = revenue_forecast(lines).where("month(month) = 10")
    forecasts = dict(rows(october_df, "product_line", "forecast"))
    assert forecasts["stray"] == pytest.approx(forecasts["usual"], rel=0.01)
    assert forecasts["shifted"] < 0.95 * forecasts["usual"]


def test_forecast_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(kernels, "_FIT_STEPS", 1)
    revenue = np.array([[seasonal_value(month, 3) for month in range(24)]])
    with pytest.raises(RuntimeError, match="did not settle"):
        kernels.seasonal_forecast(revenue, np.full((1, 24), 50), np.arange(24)[::-1], 3)


def test_clustering_raises_when_not_converged(spark, data_dir, monkeypatch):
    monkeypatch.setattr("tallyboard.models.shapes._MAX_STEPS", 1)
    monkeypatch.setattr("tallyboard.models.shapes._MAX_STARTS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        trend_shape_clusters_query(spark, data_dir)


def test_forecast_has_no_leakage_from_holdout_months(spark, data_dir):
    lines = read_order_lines(spark, data_dir)
    original_df, perturbed_df = (
        revenue_forecast(df) for df in (lines, perturb_recent_months(lines))
    )
    assert sorted_rows(perturbed_df.drop("actual")) == sorted_rows(
        original_df.drop("actual")
    )


def test_edge_case_series_have_finite_forecasts_and_exact_actuals_and_baselines(
    order_lines,
):
    records = [
        line("2023-06-01", "returned", 120, quantity_ordered=-1),
        line("2023-06-01", "unpriced", None),
        line("2022-11-30", "too old", 1),
        line("2023-12-01", "too new", 1),
        line("2024-01-31", "returned", 7),
        line("2024-03-01", None, 1),
    ]
    assert sorted_rows(revenue_forecast(order_lines(records))) == [
        ("returned", date(2023, 12, 1), 0, -10, 0),
        ("returned", date(2024, 1, 1), 7, -10, 0),
        ("returned", date(2024, 2, 1), 0, -10, 0),
        ("unpriced", date(2023, 12, 1), 0, 0, 0),
        ("unpriced", date(2024, 1, 1), 0, 0, 0),
        ("unpriced", date(2024, 2, 1), 0, 0, 0),
    ]


def test_price_index_matches_least_squares_solution(order_lines):
    records = generate_edge_case_tables(0)["order_lines"]
    observations = [
        (
            row["product_code"],
            row["order_date"].replace(day=1),
            math.log(float(row["price_each"])),
        )
        for row in records
        if row["product_code"]
        and row["order_date"]
        and float(row["price_each"] or 0) > 0
    ]
    codes, months = (sorted({row[field] for row in observations}) for field in (0, 1))
    design_matrix = np.array(
        [[term in row[:2] for term in codes + months[:-1]] for row in observations]
    )
    month_effects = np.linalg.lstsq(
        design_matrix.astype(float), [row[2] for row in observations]
    )[0][len(codes) :]
    expected = dict(zip(months, 100 * np.exp([*month_effects, 0])))
    price_index = rows(
        constant_price_trend(order_lines(records).repartition(3)),
        "month",
        "price_index",
    )
    assert dict(price_index) == pytest.approx(expected, rel=1e-9)


def test_price_index_ignores_product_mix_and_drops_unlinked_months(
    order_lines, as_if_large
):
    sales = [
        (0, "x", 5),
        (1, "a", 10),
        (2, "a", 20),
        (2, "b", 400),
        (3, "b", 500),
        (3, None, 3),
    ]
    records = [
        line(month_number(m), "Cars", price, product_code=code)
        for m, code, price in sales
    ]
    free_sample = line(month_number(4), "Cars", 0, product_code="b")
    trend_df = cast_decimals_to_double(
        constant_price_trend(order_lines([*records, free_sample]))
    )
    assert {month: metrics for month, *metrics in rows(trend_df)} == {
        month_number(1): pytest.approx([40, 10, 25]),
        month_number(2): pytest.approx([80, 420, 525]),
        month_number(3): pytest.approx([100, 503, 503]),
    }


def test_clusters_converge_and_explain_shape_variance(spark, data_dir):
    statement = """
        SELECT product_line, territory, back, sum(quantity_ordered * price_each)::DOUBLE
        FROM (SELECT *, datediff('month', order_date, max(order_date) OVER ()) AS back
              FROM order_lines)
        WHERE back BETWEEN 1 AND 12 AND quantity_ordered * price_each > 0
            AND product_line IS NOT NULL AND territory IS NOT NULL
        GROUP BY product_line, territory, back
        QUALIFY count(*) OVER (PARTITION BY product_line, territory) >= 6
    """
    series = {}
    for *key, months_ago, revenue in run_duckdb(statement, data_dir).rows:
        series.setdefault(tuple(key), np.zeros(12))[months_ago - 1] = revenue
    result = trend_shape_clusters_query(spark, data_dir).toPandas()
    revenues = np.array(
        [series[key] for key in zip(result.product_line, result.territory)]
    )
    shapes = revenues / revenues.sum(axis=1, keepdims=True)
    centroids = np.array(
        [shapes[result.cluster == cluster].mean(axis=0) for cluster in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)

    assert len(result) == len(series)
    assert list(result.revenue) == pytest.approx(revenues.sum(axis=1))
    assert list(result.distance) == pytest.approx(
        distances[result.index, result.cluster - 1]
    )
    assert np.mean(distances.argmin(axis=1) + 1 == result.cluster) >= 0.98
    assert (result.distance**2).sum() <= 0.85 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("peaks", [[0], [0, 6], [0, 1, 2, 9]])
def test_shape_clustering_is_scale_invariant(order_lines, peaks):
    records = [
        line(
            month_number(month),
            str(peak),
            scale * int(seasonal_value(month, peak)),
            territory=str(scale),
        )
        for peak in peaks
        for scale in (1, 7, 300)
        for month in range(13)
    ]
    clusters = set(
        rows(trend_shape_clusters(order_lines(records)), "product_line", "cluster")
    )
    assert sorted(cluster for _, cluster in clusters) == list(range(1, len(peaks) + 1))


def test_lapse_scores_meet_auc_and_calibration_thresholds_on_holdout(spark, data_root):
    result = account_lapse_scores_query(spark, str(data_root / "sf0.1")).toPandas()
    num_lapsed = result.lapsed.sum()
    num_retained = (~result.lapsed).sum()
    rank_sum = result.score.rank()[result.lapsed].sum()
    assert (rank_sum - num_lapsed * (num_lapsed + 1) / 2) / (
        num_lapsed * num_retained
    ) > 0.75
    assert result.score.mean() == pytest.approx(result.lapsed.mean(), abs=0.06)


def test_lapse_scores_have_no_leakage_from_holdout_months(spark, data_dir):
    lines = read_order_lines(spark, data_dir)
    accounts_df = read_table(spark, data_dir, "buyer_accounts")
    original_scores, perturbed_scores = (
        dict(rows(account_lapse_scores(df, accounts_df), "account_id", "score"))
        for df in (lines, perturb_recent_months(lines))
    )
    assert perturbed_scores == pytest.approx(original_scores, abs=2e-6)


def test_unknown_accounts_are_scored_without_training_data(spark, order_lines):
    orders = [("2023-11-30", 1, 5), ("2024-02-29", 1, 9), ("2023-09-01", 2, None)]
    orders += [("2024-03-01", 2, 1), ("2023-12-01", 3, 1), ("2023-11-01", None, 1)]
    lines = order_lines(
        [line(day, None, price, account_id=n) for day, n, price in orders]
    )
    scores_df = account_lapse_scores(lines, make_frame(spark, "buyer_accounts", []))
    assert sorted_rows(scores_df) == [(1, 5, False, 0.5), (2, 0, True, 0.5)]


def test_zero_variance_gives_null_elasticity_and_r_squared_across_partitions(
    order_lines, as_if_large
):
    records = [
        line(month_number(month), str(n), f"0.{n}", account_id=n, product_code="a")
        for n in range(11, 99)
        for month in range(13)
    ]
    lines = order_lines(records + [{**row, "quantity_ordered": 2} for row in records])
    lines = lines.repartition(5)
    assert set(rows(price_elasticity(lines), "elasticity")) == {(None,)}
    assert set(rows(revenue_trend_fit(lines), "slope", "r_squared")) == {(0, None)}
