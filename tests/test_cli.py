"""Tests for the command-line interface."""

import pytest

from tallyboard.catalog import discover_queries
from tallyboard.cli import main
from tallyboard.jobs.monthly_base import running_summary
from tallyboard.sources.snapshots import list_runs
from tallyboard.sources.tables import table_path
from tests.support.results import sorted_rows
from tests.support.tables import write_data_dir
from tests.support.toy_shop import TOY_SHOP


@pytest.fixture
def shop(tmp_path):
    return write_data_dir(tmp_path / "shop", order_lines=TOY_SHOP)


def test_refresh_writes_timestamped_run(spark, shop, tmp_path):
    options = [
        "--run-time",
        "2024-04-01 06:00",
        "--format",
        "csv",
        "--region-labels",
        "country",
    ]
    main(["refresh", table_path(shop, "order_lines"), str(tmp_path / "runs"), *options])
    (run,) = list_runs(spark, tmp_path / "runs")
    assert run.stamp == "040124_0600"
    assert sorted_rows(run.read(spark, "region_labels"), "text") == [
        ("Japan",),
        ("USA-CA",),
    ]


def test_refresh_with_summary_option_persists_summary(spark, tmp_path):
    records = [{**row, "loaded_at": str(row["order_date"])} for row in TOY_SHOP]
    source_path = table_path(
        write_data_dir(tmp_path / "shop", order_lines=records), "order_lines"
    )
    main(
        ["refresh", source_path, f"{tmp_path}/runs", "--summary", f"{tmp_path}/summary"]
    )
    (run,) = list_runs(spark, tmp_path / "runs")
    assert sorted_rows(run.read(spark, "headline"), "label") == [("+ 100%",)]
    assert running_summary(spark, tmp_path / "summary").months()


def test_query_command_writes_to_output_path(spark, shop, tmp_path):
    main(["query", "top_regions", shop, "--output", str(tmp_path / "out")])
    assert sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (1, "USA-CA"),
        (2, "Japan"),
    ]


def test_sql_command_prints_result(spark, shop, tmp_path, capsys):
    (tmp_path / "report.sql").write_text("SELECT max(product_line) FROM sales")
    main(
        [
            "sql",
            str(tmp_path / "report.sql"),
            f"sales={table_path(shop, 'order_lines')}",
        ]
    )
    assert "Trains" in capsys.readouterr().out


def test_list_command_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())
