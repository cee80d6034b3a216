"""Tests for report efficiency: predicate pushdown, pruning, scan counts and shuffles."""

import re

import pytest

from tallyboard.jobs.fact_table import STAR_TABLES, flatten_orders, load_fact_table
from tallyboard.operators.periods import (
    Anchor,
    anchor_date,
    filter_month,
    filter_trailing,
)
from tallyboard.operators.ranking import top_k
from tallyboard.operators.totals import sale_by
from tallyboard.plans.drill_through import line_enrichment
from tallyboard.plans.pack import report_pack, stack_datasets
from tallyboard.plans.reports import product_mix, product_scorecard
from tallyboard.sources.tables import (
    read_order_lines,
    read_sales,
    scan_sales,
    table_path,
)
from tests.support.results import with_row_counter, get_physical_plan, rows


@pytest.fixture
def sales(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return read_sales(spark, data_dir)


def test_period_filter_is_pushed_down_as_date_range(sales):
    plan = get_physical_plan(filter_trailing(sales))
    assert "GreaterThanOrEqual(order_date," in plan
    assert "LessThanOrEqual(order_date," in plan


def test_period_filter_prunes_fact_table_partitions(spark, sales, tmp_path):
    load_fact_table(spark, sales, tmp_path / "sales")
    fact_df = scan_sales(spark, tmp_path / "sales")
    assert re.search(
        r"PartitionFilters: \[[^]]*order_month#\d+ >=",
        get_physical_plan(filter_month(fact_df)),
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*order_month#\d+ = ",
        get_physical_plan(anchor_date(fact_df)),
    )
    assert Anchor.of(fact_df) == Anchor.of(sales)
    assert rows(product_scorecard(fact_df)) == rows(product_scorecard(sales))


def test_ranking_prunes_columns_and_avoids_full_sort(sales):
    plan = get_physical_plan(product_mix(sales))
    assert "territory" not in plan
    assert "TakeOrderedAndProject(limit=6" in plan
    assert plan.count("Exchange") == 1


def test_top_k_applies_group_limit_before_shuffle(sales):
    totals_df = sale_by(sales, "country", "product_line")
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_k(totals_df, "product_line", 3, ["country"])
    )


def test_report_pack_scans_source_once(sales):
    instrumented_df, rows_read = with_row_counter(sales)
    rows(stack_datasets(report_pack(instrumented_df)))
    assert rows_read.value == sales.count()


def test_flatten_orders_scans_line_items_twice(spark, data_dir, as_if_large):
    tables = {
        name: spark.read.parquet(table_path(data_dir, name)) for name in STAR_TABLES
    }
    instrumented_df, rows_read = with_row_counter(tables["lineitem"])
    assert flatten_orders(**tables | {"lineitem": instrumented_df}).count()
    assert rows_read.value == 2 * tables["lineitem"].count()


def test_line_enrichment_avoids_joins_and_shuffles(spark, data_dir):
    plan = get_physical_plan(line_enrichment(read_order_lines(spark, data_dir)))
    assert "Join" not in plan
    assert "hashpartitioning" not in plan
