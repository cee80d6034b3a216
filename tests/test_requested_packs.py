"""Test queued report packs against packs built individually from each request's filtered rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyboard.jobs.delivery import DELIVERED_PACKS_SCHEMA, deliver_packs
from tallyboard.operators.joins import lookup_join
from tallyboard.operators.periods import Anchor
from tallyboard.plans.pack import report_pack, stack_datasets
from tallyboard.plans.requests import (
    build_request_queue,
    product_totals,
    build_requested_packs,
)
from tallyboard.sources.incremental import BatchTable
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import (
    with_row_counter,
    rows,
    sorted_rows,
    stopped_before_commit,
)
from tests.support.tables import line, make_frame

# Request ID -> (request fields, SQL predicate selecting the matching order lines).
FULFILLED_REQUESTS = {
    1: ({}, "true"),
    2: ({"top_k": 0}, "true"),
    3: ({"territory": "NA", "lag_months": 0}, "territory = 'NA'"),
    4: ({"account_id": 5}, "account_id = 5"),
    5: ({"report_month": "dec-2023", "lag_months": 5}, "order_date < date'2024-01-01'"),
    6: ({"account_id": 5, "territory": "NA"}, "account_id = 5 and territory = 'NA'"),
}
UNFULFILLED_REQUESTS = {
    7: ({"report_month": "2024-03"}, "invalid"),
    8: ({"lag_months": -1}, "invalid"),
    9: ({"account_id": 99}, "empty"),
    10: ({"account_id": 50, "report_month": "Nov-2023"}, "empty"),
}


@pytest.fixture(scope="module")
def lines(spark):
    new_account_line = line("2023-12-01", "Cars", 1, account_id=50)
    return make_frame(
        spark,
        "order_lines",
        [*generate_edge_case_tables(0, 1500)["order_lines"], new_account_line],
    )


@pytest.fixture(scope="module")
def requests(spark):
    records = [
        {"request_id": n, **fields}
        for n, (fields, _) in (FULFILLED_REQUESTS | UNFULFILLED_REQUESTS).items()
    ]
    return make_frame(spark, "report_requests", records)


@pytest.fixture(scope="module")
def delivered(requests, lines, tmp_path_factory):
    return deliver_packs(requests, lines, tmp_path_factory.mktemp("packs"))


@pytest.mark.parametrize("request_id", FULFILLED_REQUESTS)
def test_delivered_pack_matches_pack_built_from_filtered_rows(
    delivered, lines, request_id
):
    fields, condition = FULFILLED_REQUESTS[request_id]
    expected_df = stack_datasets(
        report_pack(lines.filter(condition), lag=fields.get("lag_months", 2))
    )
    actual = rows(
        delivered.filter(f"request_id = {request_id} and status = 'ok'"),
        *expected_df.columns,
    )
    assert actual
    assert Counter(actual) == Counter(rows(expected_df))


def test_all_ten_datasets_are_delivered(delivered):
    assert len(set(rows(delivered.filter("request_id = 1"), "dataset"))) == 10


def test_unfulfilled_request_returns_only_status(delivered):
    unfulfilled = sorted_rows(
        delivered.filter("status != 'ok'"), "request_id", "status", "dataset"
    )
    assert unfulfilled == [
        (n, status, None) for n, (_, status) in UNFULFILLED_REQUESTS.items()
    ]


def test_delivery_resumes_with_pending_requests(
    spark, delivered, requests, lines, tmp_path
):
    with stopped_before_commit("packs", after=1):
        deliver_packs(requests, lines, tmp_path / "packs", requests_per_commit=5)
    committed_df = BatchTable(spark, tmp_path / "packs", DELIVERED_PACKS_SCHEMA).read()
    assert 0 < committed_df.count() < delivered.count()

    resumed_df = deliver_packs(requests, lines, tmp_path / "packs")
    assert Counter(rows(resumed_df)) == Counter(rows(delivered))
    rerun_df = deliver_packs(requests, lines, tmp_path / "packs")
    assert set(rerun_df.inputFiles()) == set(resumed_df.inputFiles())


def test_many_company_wide_requests_use_single_scan_and_balanced_partitions(
    spark, lines, as_if_large
):
    request_records = [
        {"request_id": n, "report_month": f"Jan-{2000 + n}"} for n in range(3000)
    ]
    anchor, (instrumented_df, rows_read) = Anchor.of(lines), with_row_counter(lines)
    queue = build_request_queue(
        make_frame(spark, "report_requests", request_records), anchor
    )
    totals_df = product_totals(queue, instrumented_df, anchor)
    partition_sizes = [
        size
        for (size,) in rows(totals_df.groupBy(spark_partition_id()).count(), "count")
    ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert rows_read.value == lines.count()


def test_account_aggregates_do_not_fan_out_before_join(spark, order_lines, monkeypatch):
    account_ids = range(40)
    months = range(1, 7)
    join_input_counts = []
    lines = order_lines(
        [
            line(f"2024-0{month}-01", "Cars", 1, account_id=n)
            for n in account_ids
            for month in months
        ]
    )
    request_records = [{"request_id": n, "account_id": n} for n in account_ids]
    request_records += [{"request_id": 40}, {"request_id": 41, "territory": "EMEA"}]

    def lookup_join_spy(left_df, *args):
        join_input_counts.append(left_df.count())
        return lookup_join(left_df, *args)

    monkeypatch.setattr("tallyboard.plans.requests.lookup_join", lookup_join_spy)
    packs_df = build_requested_packs(
        make_frame(spark, "report_requests", request_records), lines, Anchor.of(lines)
    )
    bars_df = packs_df.filter("dataset = 'region_chart' and position = 1")
    expected = [*((n, 1) for n in account_ids), (40, 40), (41, 40)]
    assert sorted_rows(bars_df, "request_id", "value") == expected
    assert max(join_input_counts) <= lines.count()
