"""Tests that streaming jobs match batch results across out-of-order micro-batches and restarts."""

import random
from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.sql.streaming import DataStreamWriter

from tallyboard.catalog import discover_queries, plain_sql
from tallyboard.operators.frames import cast_decimals_to_double
from tallyboard.operators.totals import revenue_by_product
from tallyboard.sources.json_messages import parse_messages
from tallyboard.streaming.corrections import ChangeApplier, QuickCorrectionMatcher
from tallyboard.streaming.intake import LoadMonitor, OrderIngestion
from tallyboard.streaming.revenue import (
    ACCOUNT_PEAKS,
    AccountPeaks,
    MonthlyRevenue,
    ProductMix,
    TerritoryLeaders,
)
from tallyboard.streaming.runner import STATE_PARTITIONS, stream_files
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import (
    assert_results_equal,
    with_row_counter,
    collect_result,
    rows,
    run_duckdb,
    sorted_rows,
    stopped_before_commit,
)
from tests.support.tables import line, make_frame, write_data_dir, write_file

EDGE_CASE_TABLES = generate_edge_case_tables(0, size=300)
NUM_BATCHES = 3


class StreamingCase(NamedTuple):
    """A job factory, its input tables, a result reader, and the table to inject a failure into."""

    job: Callable
    inputs: list[str]
    result: Callable
    stop_at: str


def intake(spark, folder):
    accounts_df = make_frame(
        spark, "buyer_accounts", EDGE_CASE_TABLES["buyer_accounts"]
    )
    return OrderIngestion(spark, folder, lambda: accounts_df)


LINES = ["order_lines"]
CHANGES = ["order_changes"]
CASES = {
    "monthly_revenue": StreamingCase(
        MonthlyRevenue, LINES, lambda job: job.totals.read(), "totals"
    ),
    "product_mix": StreamingCase(
        ProductMix, LINES, lambda job: job.ranking.read(), "ranking"
    ),
    "territory_leaders": StreamingCase(
        TerritoryLeaders, LINES, lambda job: job.board.read(), "board"
    ),
    "load_monitor": StreamingCase(
        LoadMonitor, LINES, lambda job: job.days.read(), "days"
    ),
    "change_apply": StreamingCase(
        ChangeApplier, CHANGES, lambda job: job.lines.read(), "lines"
    ),
    "order_intake": StreamingCase(
        intake, ["order_messages"], lambda job: job.lines.read(), "quarantine"
    ),
    "quick_corrections": StreamingCase(
        QuickCorrectionMatcher,
        LINES + CHANGES,
        lambda job: job.matches.read(),
        "matches",
    ),
    "account_peaks": StreamingCase(
        AccountPeaks,
        LINES,
        lambda job: job.accounts.read().select(*ACCOUNT_PEAKS),
        "accounts",
    ),
}


def make_shuffled_stream(spark, folder, table_name):
    """Return a stream of the table's rows in random order, with one file per micro-batch."""
    records = random.Random(table_name).sample(
        EDGE_CASE_TABLES[table_name], len(EDGE_CASE_TABLES[table_name])
    )
    for batch_id in range(NUM_BATCHES):
        write_file(
            folder / table_name / f"{batch_id}.parquet",
            table_name,
            records[batch_id::NUM_BATCHES],
        )
    return stream_files(spark, folder / table_name, table_name, files_per_batch=1)


def assert_final_result(name, job, folder):
    reference_sql = plain_sql(discover_queries()[f"stream_{name}"])
    expected = run_duckdb(
        reference_sql, write_data_dir(folder / "whole", **EDGE_CASE_TABLES)
    )
    assert expected.rows
    assert_results_equal(
        collect_result(cast_decimals_to_double(CASES[name].result(job))), expected
    )


@pytest.mark.parametrize("name", CASES)
def test_restart_after_mid_batch_failure_applies_records_exactly_once(
    spark, tmp_path, name
):
    case = CASES[name]
    streams = [
        make_shuffled_stream(spark, tmp_path, table_name) for table_name in case.inputs
    ]
    with stopped_before_commit(case.stop_at, after=1):
        case.job(spark, tmp_path / "job").catch_up(*streams)
    restarted_job = case.job(spark, tmp_path / "job")
    restarted_job.catch_up(*streams)
    assert_final_result(name, restarted_job, tmp_path)


@pytest.mark.parametrize("name", ["monthly_revenue", "account_peaks", "load_monitor"])
def test_replay_of_stored_but_uncheckpointed_batch_is_idempotent(spark, tmp_path, name):
    stream_df = make_shuffled_stream(spark, tmp_path, "order_lines")
    job = CASES[name].job(spark, tmp_path / "job")
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("stopped on purpose")

    job.store = store_then_fail
    with pytest.raises(Exception, match="on purpose"):
        job.catch_up(stream_df)
    job.store = original_store
    job.catch_up(stream_df)
    assert_final_result(name, job, tmp_path)


def test_account_peaks_joins_state_without_broadcast(spark, tmp_path, as_if_large):
    job = AccountPeaks(spark, tmp_path / "job")
    job.catch_up(make_shuffled_stream(spark, tmp_path, "order_lines"))
    assert_final_result("account_peaks", job, tmp_path)


def test_leaderboard_drops_previous_leaders_on_month_rollover(spark, tmp_path):
    job = TerritoryLeaders(spark, tmp_path / "job")
    (tmp_path / "inbox").mkdir()
    query = job.start(
        stream_files(spark, tmp_path / "inbox", "order_lines"), every="1 second"
    )
    leaderboards = []
    try:
        for month, product in ((1, "Cars"), (2, "Boats")):
            write_file(
                tmp_path / "upload",
                "order_lines",
                [line(f"2024-0{month}-15", product, 10)],
            )
            (tmp_path / "upload").rename(tmp_path / "inbox" / f"{month}.parquet")
            query.processAllAvailable()
            leaderboards.append(rows(job.board.read(), "slot", "product_line"))
    finally:
        query.stop()
    assert leaderboards == [[(1, "Cars")], [(1, "Boats")]]


def test_state_partition_count_is_independent_of_session_config(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "500"})
    ProductMix(spark, tmp_path / "job").catch_up(
        make_shuffled_stream(spark, tmp_path, "order_lines")
    )
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) == STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_rejected_message_is_quarantined_once_with_payload(spark, tmp_path):
    # The payload is intentionally truncated.
    message = {"message_id": 1, "sent_at": "2024-01-01", "payload": '{"lines": ['}
    for batch_id in range(2):
        write_file(
            tmp_path / "inbox" / f"{batch_id}.parquet", "order_messages", [message] * 2
        )
    job = intake(spark, tmp_path / "job")
    job.catch_up(
        stream_files(spark, tmp_path / "inbox", "order_messages", files_per_batch=1)
    )
    assert rows(job.quarantine.read(), "payload", "problem") == [
        ('{"lines": [', "not_json_object")
    ]


def test_stream_startup_does_not_modify_caller_session_config(
    spark, tmp_path, configure, monkeypatch
):
    conf_key = "spark.sql.shuffle.partitions"
    configure({conf_key: "2000"})
    monkeypatch.setattr(
        DataStreamWriter, "start", lambda writer: spark.conf.get(conf_key)
    )
    job = ProductMix(spark, tmp_path / "job")
    assert job.start(make_shuffled_stream(spark, tmp_path, "order_lines")) == "2000"


def test_ingestion_ignores_edge_case_extra_fields_and_reloads_accounts(spark, tmp_path):
    lines_json = '"lines": [{"product_line": "Cars", "quantity_ordered": 1000, "price_each": 0.125}]'
    extra_fields = [
        '"note": 1, "note": 2',
        f'"note": "\\" {"7" * 400}", "serial": {"7" * 1200}',
    ]
    job = OrderIngestion(
        spark, tmp_path / "job", lambda: spark.read.parquet(f"{tmp_path}/accounts")
    )
    for n, extra_json in enumerate(extra_fields):
        account = {"account_id": n, "territory": f"T{n}"}
        message = {
            "message_id": n,
            "sent_at": "2024-01-01",
            "payload": f"{{{lines_json}, {extra_json}}}",
        }
        write_file(tmp_path / "accounts" / f"{n}.parquet", "buyer_accounts", [account])
        write_file(
            tmp_path / "inbox" / f"{n}.parquet", "order_messages", [message | account]
        )
        job.catch_up(stream_files(spark, tmp_path / "inbox", "order_messages"))
    assert sorted_rows(job.lines.read(), "message_id", "territory") == [
        (0, "T0"),
        (1, "T1"),
    ]
    assert rows(revenue_by_product(job.lines.read())) == [("Cars", 2 * 125)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_ingestion_parses_each_message_once(spark, tmp_path, monkeypatch):
    # Synthetic payloads; the last three are intentionally invalid.
    payloads = [
        '{"lines": [{}, {"price_each": 2}]}',
        '{"lines": []}',
        '{"lines": [',
        "",
        None,
    ]
    messages = [
        {"message_id": n, "sent_at": "2024-01-01", "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    write_file(tmp_path / "inbox" / "0.parquet", "order_messages", messages * 2)
    row_counters = []

    def parse_with_row_counter(df):
        counted_df, row_counter = with_row_counter(df)
        row_counters.append(row_counter)
        return parse_messages(counted_df)

    monkeypatch.setattr(
        "tallyboard.streaming.intake.parse_messages", parse_with_row_counter
    )
    job = intake(spark, tmp_path / "job")
    job.catch_up(stream_files(spark, tmp_path / "inbox", "order_messages"))
    lines = sorted_rows(
        job.lines.read(), "message_id", "line_no", "price_each", "territory"
    )
    assert lines == [(0, 1, None, None), (0, 2, 2.0, None)]
    assert (
        sorted_rows(job.quarantine.read(), "message_id", "payload")
        == [*enumerate(payloads)][2:]
    )
    assert [row_counter.value for row_counter in row_counters] == [len(messages)]
