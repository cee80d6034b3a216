"""Tests for batch job output, including failure recovery and idempotent reruns."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tallyboard.catalog import plain_sql
from tallyboard.jobs.cleaning import (
    deduplicate_lines,
    repair_product_lines,
    validate_facts,
)
from tallyboard.jobs.corrections import FactStore
from tallyboard.jobs.delivery import (
    BACKFILLED_RANKING_SCHEMA,
    backfill_rankings,
    burst_by_country,
)
from tallyboard.jobs.exports import ExportStore
from tallyboard.jobs.fact_table import load_fact_table
from tallyboard.jobs.monthly_base import (
    base_as_sales,
    build_monthly_base,
    incremental_refresh_query,
    merge_loads,
    merge_timed_loads,
    refresh_incrementally,
    running_summary,
    get_unmerged_lines,
)
from tallyboard.jobs.refresh import refresh_reports, report_refresh_query
from tallyboard.plans.figures import report_figures
from tallyboard.sources.folders import MAX_CLUSTERED_FILES, Folder
from tallyboard.sources.incremental import MonthTable
from tallyboard.sources.snapshots import list_runs, write_snapshot
from tallyboard.sources.tables import scan_sales
from tests.support.awkward import COUNTRIES, generate_edge_case_tables
from tests.support.results import (
    assert_results_equal,
    collect_result,
    partitioned_write_plans,
    get_physical_plan,
    rows,
    run_duckdb,
    sorted_rows,
    stopped_before_commit,
)
from tests.support.tables import (
    line,
    make_frame,
    month_number,
    write_data_dir,
    write_file,
)
from tests.support.toy_shop import TOY_SHOP

EDGE_CASE_TABLES = generate_edge_case_tables(0)
DATASETS = {
    *("top3_trend", "top3_cards", "headline", "scorecard", "mix_chart", "mix_cards"),
    *("top6_trend", "region_chart", "peak_cards", "region_labels"),
}


@pytest.fixture
def lines(order_lines):
    return order_lines(EDGE_CASE_TABLES["order_lines"])


def make_change(change_id, line_id, change_type, changed_at, **overrides):
    metadata = {"change_id": change_id, "line_id": line_id, "change_type": change_type}
    return {
        **line("2024-01-15", "Cars", 1),
        **metadata,
        "changed_at": changed_at,
        **overrides,
    }


def test_refresh_retry_after_failure_writes_one_complete_snapshot(
    spark, order_lines, tmp_path
):
    write_snapshot({"headline": spark.range(1)}, tmp_path, datetime(2024, 3, 1))
    refresh_args = spark, order_lines(TOY_SHOP), tmp_path, datetime(2024, 4, 1, 6, 5)
    with stopped_before_commit("040124_0605"):
        refresh_reports(*refresh_args)
    refresh_reports(*refresh_args)

    previous_run, latest_run = list_runs(spark, tmp_path)
    assert rows(previous_run.read(spark, "headline")) == [(0,)]
    assert set(Folder(spark, tmp_path / "040124_0605").names()) == DATASETS
    assert rows(latest_run.read(spark, "headline"), "label") == [("+ 100%",)]


def test_reload_overwrites_fact_table(spark, lines, order_lines, tmp_path):
    target = tmp_path / "sales"
    fact_df = load_fact_table(spark, lines, target)
    assert_results_equal(
        collect_result(fact_df.drop("order_month")),
        collect_result(scan_sales(spark, lines)),
    )

    reload_df = order_lines([line("2024-01-31", "Cars", 1), line(None, "Cars", 1)])
    assert load_fact_table(spark, reload_df, target).count() == 2
    expected_partitions = [
        "order_month=2024-01-01",
        "order_month=__HIVE_DEFAULT_PARTITION__",
    ]
    assert Folder(spark, target).names() == expected_partitions


@pytest.mark.parametrize(
    ("months", "is_shuffled"),
    [
        ([*range(30), *[30] * 200], False),
        ([*range(30)] * 8, True),
        ([*range(MAX_CLUSTERED_FILES), *[30] * 200], True),
    ],
    ids=["late rows", "no order", "too many months"],
)
def test_load_shuffles_only_unclustered_input(spark, tmp_path, months, is_shuffled):
    source = tmp_path / "lines.parquet"
    records = [line(month_number(n), "Cars", n) for n in months] + [
        line(None, None, None)
    ] * 2
    write_file(source, "order_lines", records)
    with partitioned_write_plans() as plans:
        fact_df = load_fact_table(spark, source, tmp_path / "sales")
    (plan,) = plans
    assert ("Exchange" in plan, "Sort" in plan) == (is_shuffled, is_shuffled)
    assert_results_equal(
        collect_result(fact_df.drop("order_month")),
        collect_result(scan_sales(spark, source)),
    )
    assert len(Folder(spark, tmp_path / "sales").names()) == len(set(months)) + 1


def test_empty_file_loads_as_empty_table(spark, tmp_path):
    write_file(tmp_path / "lines.parquet", "order_lines", [])
    assert (
        rows(load_fact_table(spark, tmp_path / "lines.parquet", tmp_path / "sales"))
        == []
    )


def test_validation_writes_each_row_once_and_records_violations(
    lines, order_lines, tmp_path
):
    invalid_line = line(None, " ", None, line_id=-5, territory="NA")
    df = lines.union(order_lines([invalid_line]))
    valid_df, quarantine_df = validate_facts(df, tmp_path / "validated")
    assert Counter(rows(valid_df) + rows(quarantine_df, *lines.columns)) == Counter(
        rows(df)
    )
    violations = quarantine_df.filter("line_id = -5").first().broken_rules
    assert violations == ["no_date", "no_product", "no_amount", "no_region"]


def test_validation_writes_without_sort_or_shuffle(lines, tmp_path):
    with partitioned_write_plans() as plans:
        validate_facts(lines, tmp_path / "validated")
    (plan,) = plans
    assert "WriteFiles" in plan
    assert "Sort" not in plan
    assert "Exchange" not in plan


def test_deduplication_keeps_earliest_load_and_is_idempotent(order_lines, tmp_path):
    duplicates = [line(None, None, 1, loaded_at=f"2024-01-0{day}") for day in (3, 2, 2)]
    deduped_df = deduplicate_lines(
        order_lines([*duplicates, {**duplicates[0], "remark": ""}]), tmp_path / "lines"
    )
    expected = [("", datetime(2024, 1, 3)), (None, datetime(2024, 1, 2))]
    assert sorted_rows(deduped_df, "remark", "loaded_at") == expected
    assert (
        sorted_rows(
            deduplicate_lines(deduped_df, tmp_path / "lines"), "remark", "loaded_at"
        )
        == expected
    )


def test_repair_fills_only_recoverable_product_names(order_lines, tmp_path):
    def make_lines(names):
        codes = ["a", "a", "a", "a", "b", None, None]
        return order_lines(
            [line(None, n, 1, product_code=c) for n, c in zip(names, codes)]
        )

    input_df = make_lines(["Cars", "Boats", None, " ", "", None, "Kites"])
    expected_df = make_lines(["Cars", "Boats", "Boats", "Boats", "", None, "Kites"])
    assert_results_equal(
        collect_result(repair_product_lines(input_df, tmp_path / "lines").table),
        collect_result(expected_df),
    )


def test_export_load_is_idempotent(spark, tmp_path):
    exports_df = make_frame(spark, "order_exports", EDGE_CASE_TABLES["order_exports"])
    store = ExportStore(spark, tmp_path)
    with stopped_before_commit("quarantine"):
        store.load(exports_df.filter("record_id in (1, 3)"))
    store.load(exports_df)
    store.load(exports_df)
    assert sorted_rows(store.accepted.read(), "record_id") == [(1,), (2,)]
    rejected = sorted_rows(store.quarantine.read())
    assert [reason for *_, reason in rejected] == ["date", "quantity", "price", "shape"]
    assert rejected[0] == (3, "inbox/0.csv", 3, "2023-02-29,Cars,1,1,NA,USA,CA", "date")


def test_monthly_base_figures_match_order_line_figures(lines, tmp_path):
    base_df = base_as_sales(build_monthly_base(lines, tmp_path / "base"))
    assert_results_equal(
        collect_result(report_figures(base_df)), collect_result(report_figures(lines))
    )


def test_incremental_refresh_matches_full_refresh(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, **EDGE_CASE_TABLES)
    expected = run_duckdb(plain_sql(report_refresh_query), data_dir)
    assert_results_equal(
        collect_result(incremental_refresh_query(spark, data_dir)), expected
    )


def test_subsequent_refreshes_read_only_new_loads_and_match_full_refresh(
    spark, order_lines, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    batches = [
        [line("2023-11-05", "Cars", 10), line("2024-01-09", "Cars", 1)],
        # Add rows on the latest load date and later that month, then skip a month's refresh.
        [
            line("2024-01-09", "Cars", 2),
            line("2023-11-06", "Boats", 40, loaded_at="2024-01-20"),
        ],
        [line("2024-02-01", "Cars", 80), line("2024-03-02", "Boats", 16)],
    ]
    output_dirs = tmp_path / "summary", tmp_path / "runs"
    for records in batches:
        order_lines(records).write.mode("append").parquet(str(tmp_path / "lines"))
        lines_df = spark.read.parquet(str(tmp_path / "lines"))
        incremental_df = refresh_incrementally(
            lines_df, *output_dirs, datetime(2024, 4, 1)
        )
        full_df = report_figures(lines_df).filter("report != 'region_slots'")
        assert sorted_rows(incremental_df) == sorted_rows(
            full_df, *incremental_df.columns
        )
    unmerged_df = get_unmerged_lines(running_summary(spark, output_dirs[0]), lines_df)
    assert rows(unmerged_df, "price_each") == [(16,)]
    assert "GreaterThanOrEqual(loaded_at,2024-03-02T00:00)" in get_physical_plan(
        unmerged_df
    )


def test_merge_timed_loads_resumes_from_first_unapplied_batch(
    spark, order_lines, tmp_path
):
    df = order_lines(
        [line("2024-01-05", None, 1, loaded_at=f"2024-0{n}-01") for n in (1, 2, 3)]
    )
    summary = running_summary(spark, tmp_path / "summary")
    cutoffs = [datetime(2024, 2, 1), datetime(2024, 3, 1)]
    with stopped_before_commit("summary", after=1):
        merge_timed_loads(summary, df, cutoffs)
    assert rows(merge_timed_loads(summary, df, cutoffs), "row_count", "last_load") == [
        (3, 2)
    ]


def test_merge_loads_resumes_without_rewriting_unaffected_months(
    spark, order_lines, tmp_path
):
    days = {0: ["2024-01-05", "2024-02-05"], 1: ["2024-03-05"], 2: ["2024-02-06", None]}
    df = order_lines(
        [line(day, None, 10, line_id=load) for load in days for day in days[load]]
    )
    summary = running_summary(spark, tmp_path / "summary")
    with stopped_before_commit("summary", after=1):
        merge_loads(summary, df, col("line_id"))
    assert summary.applied_batches() == [0]
    january_files = summary.read_months([date(2024, 1, 1)]).inputFiles()

    for _ in range(2):
        merged_df = merge_loads(summary, df, col("line_id"))
    assert summary.applied_batches() == [0, 1, 2]
    assert summary.read_months([date(2024, 1, 1)]).inputFiles() == january_files
    assert sorted_rows(merged_df) == [
        (date(2024, 1, 1), None, "EMEA", "France", None, 1, 10, 0, 0),
        (date(2024, 2, 1), None, "EMEA", "France", None, 2, 20, 0, 2),
        (date(2024, 3, 1), None, "EMEA", "France", None, 1, 10, 1, 1),
    ]


def test_change_merge_is_order_independent_and_idempotent(spark, order_lines, tmp_path):
    days = {1: "2024-01-01", 2: "2024-02-01", 3: "2024-03-01"}
    lines_df = order_lines(
        [line(day, "Old", 1, line_id=n) for n, day in days.items()] * 2
    )
    newer = [
        make_change(1, 1, "D", "2024-06-02"),
        make_change(2, 2, "U", "2024-06-02", product_line="New"),
    ]
    older = [make_change(3, 1, "U", "2024-06-01"), make_change(4, 2, "D", "2024-06-01")]
    store = FactStore(spark, tmp_path / "facts")
    store.initialize(lines_df)
    march_files = store.table.read_months([date(2024, 3, 1)]).inputFiles()

    with stopped_before_commit("facts"):
        store.merge(make_frame(spark, "order_changes", newer))
    assert store.read().count() == 6
    store.initialize(lines_df)
    for changes in (newer, older, newer):
        store.merge(make_frame(spark, "order_changes", changes))
    merged_rows = sorted_rows(store.read(), "line_id", "product_line", "change_id")
    assert merged_rows == [(2, "New", 2), (3, "Old", None), (3, "Old", None)]
    assert store.table.read_months([date(2024, 3, 1)]).inputFiles() == march_files


def test_merge_rewrites_partitions_without_sorting_by_month(spark, lines, tmp_path):
    store = FactStore(spark, tmp_path / "facts")
    store.initialize(lines)
    with partitioned_write_plans() as plans:
        store.merge(
            make_frame(spark, "order_changes", EDGE_CASE_TABLES["order_changes"])
        )
    (plan,) = plans
    assert "WriteFiles" in plan
    assert "Sort [month" not in plan


def test_resumed_backfill_writes_only_missing_months(spark, order_lines, tmp_path):
    sales_df = order_lines(TOY_SHOP)
    with stopped_before_commit("resumed", after=1):
        backfill_rankings(sales_df, tmp_path / "resumed", months_per_commit=5)
    committed_df = MonthTable(
        spark, tmp_path / "resumed", BACKFILLED_RANKING_SCHEMA, "anchor_month"
    ).read()

    resumed_df = backfill_rankings(sales_df, tmp_path / "resumed")
    assert set() < set(committed_df.inputFiles()) < set(resumed_df.inputFiles())
    assert sorted_rows(resumed_df) == sorted_rows(
        backfill_rankings(sales_df, tmp_path / "unbroken")
    )
    commits = set(tmp_path.glob("resumed/_commits/*"))
    backfill_rankings(sales_df, tmp_path / "resumed")
    assert set(tmp_path.glob("resumed/_commits/*")) == commits


def test_burst_writes_one_partition_per_country(spark, lines, tmp_path):
    burst_by_country(lines, tmp_path / "countries")
    partition_values = [
        sorted(set(rows(spark.read.parquet(str(partition_dir)), "country")))
        for partition_dir in (tmp_path / "countries").glob("folder=*")
    ]
    assert sorted(partition_values) == sorted(
        [(name,)] for name in COUNTRIES if name is not None
    )
