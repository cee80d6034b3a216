"""Tests that compare sketches, approximate percentiles and samples with exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyboard.jobs.previews import (
    approx_active_accounts_query,
    draw_stratified_sample,
    file_row_id,
    sampled_revenue_preview_query,
)
from tallyboard.plans.estimates import approx_order_value_quantiles_query
from tallyboard.sources.tables import read_order_lines
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import sort_records, rows, run_duckdb, sorted_rows
from tests.support.tables import line, write_data_dir

DATED_LINES = """
    WITH lines AS (
        SELECT *, coalesce(quantity_ordered * price_each, 0) AS amount,
            datediff('month', order_date, max(order_date) OVER ()) AS back
        FROM order_lines WHERE order_date IS NOT NULL
    )
"""


@pytest.fixture(scope="module", params=["generated", "awkward"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "generated":
        return str(data_root / "sf0.1")
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(0)
    )


def test_approx_active_accounts_are_close_to_exact_distinct_counts(spark, folder):
    query = """
        SELECT product_line, period, count(*), count(DISTINCT account_id)
        FROM lines JOIN (
            VALUES ('current', 0, 0), ('recent', 0, 2), ('trailing', 0, 11), ('history', 2, NULL)
        ) AS periods(period, newest, oldest) ON back BETWEEN newest AND coalesce(oldest, back)
        WHERE product_line IS NOT NULL AND account_id IS NOT NULL GROUP BY ALL
    """
    exact = sort_records(run_duckdb(DATED_LINES + query, folder).rows)
    estimated = sorted_rows(approx_active_accounts_query(spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(est[3] - ref[3]) <= 0.05 * ref[3] + 1 for est, ref in zip(estimated, exact)
    )


def test_approx_percentiles_are_order_values_within_rank_tolerance(spark, folder):
    query = """
        SELECT territory, month, list(total::DOUBLE ORDER BY total)
        FROM (
            SELECT territory, date_trunc('month', order_date)::DATE AS month, sum(amount) AS total
            FROM lines WHERE order_id IS NOT NULL GROUP BY territory, month, order_id
        ) GROUP BY ALL
    """
    order_values = {
        row[:2]: row[2] for row in run_duckdb(DATED_LINES + query, folder).rows
    }
    estimated = rows(approx_order_value_quantiles_query(spark, folder))
    assert len(estimated) == len(order_values)
    for territory, month, count, *percentiles in estimated:
        values = order_values[territory, month]
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_sample_has_exact_size_and_estimate_within_error_bound(spark, folder):
    query = """
        SELECT product_line, count(*), sum(amount)::DOUBLE, stddev_pop(amount)
        FROM lines WHERE back >= 2 GROUP BY ALL
    """
    exact = {row[0]: row[1:] for row in run_duckdb(DATED_LINES + query, folder).rows}
    estimated = rows(sampled_revenue_preview_query(spark, folder))
    assert len(estimated) == len(exact)
    for product, row_count, sample_count, estimate in estimated:
        count, total, stddev = exact[product]
        assert (row_count, sample_count) == (
            count,
            min(count, max(100, math.ceil(count / 100))),
        )
        error_bound = (
            0 if sample_count == count else 5 * count * stddev / math.sqrt(sample_count)
        )
        assert abs(estimate - total) <= error_bound


@pytest.fixture
def numbered_lines(order_lines):
    return order_lines(
        [line(None, None, 1, line_id=line_id) for line_id in range(3000)]
    )


def sample_line_ids(lines_df, **options):
    sample_df = draw_stratified_sample(lines_df, col("line_id"), one_in=3, **options)
    return {line_id for line_id, in rows(sample_df, "line_id")}


def test_sample_depends_on_seed_not_partitioning(numbered_lines):
    sampled_ids = sample_line_ids(numbered_lines, seed=1)
    assert sample_line_ids(numbered_lines.repartition(7), seed=1) == sampled_ids
    assert 250 < len(sample_line_ids(numbered_lines, seed=2) & sampled_ids) < 420
    assert all(
        60 < count < 140 for count in Counter(n // 300 for n in sampled_ids).values()
    )


def test_sampling_widens_insufficient_margin(numbered_lines, as_if_large):
    assert sample_line_ids(numbered_lines, margin=0.05) == sample_line_ids(
        numbered_lines
    )


def test_duplicate_rows_are_sampled_individually(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, order_lines=[line(None, "Cars", 1)] * 1000)
    sample_df = draw_stratified_sample(read_order_lines(spark, data_dir), file_row_id())
    assert rows(sample_df, "weight") == [(10.0,)] * 100
