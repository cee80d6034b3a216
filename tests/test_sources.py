"""Test reading from tables, SQL statements and databases."""

from datetime import date

import pytest
from pyspark.sql.functions import add_months, col, when

from tallyboard.cli import main
from tallyboard.plans.pack import report_pack
from tallyboard.plans.reports import product_mix
from tallyboard.session import cached
from tallyboard.sources.schemas import SALES
from tallyboard.sources.snapshots import list_runs
from tallyboard.sources.statements import run_sql
from tallyboard.sources.tables import scan_sales
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import assert_results_equal, collect_result, rows
from tests.support.tables import line, make_frame
from tests.support.toy_shop import TOY_SHOP

# Dummy test credentials; the embedded database accepts any password.
CREDENTIALS = {"user": "app", "password": "made-up-password"}


def test_source_columns_are_mapped_and_cast(spark):
    source_df = spark.sql(
        "select timestamp_ntz'2024-03-31 23:59:59' as ORDER_DATE, 'Cars' as `line name`,"
        " 2L as quantity_ordered, 1.5D as price_each, 'NA' as territory, 'USA' as country,"
        " 'CA' as state, 0 as unused"
    )
    sales_df = scan_sales(spark, source_df, {"product_line": "line name"})
    assert dict(sales_df.dtypes) == SALES
    assert rows(sales_df) == [(date(2024, 3, 31), "Cars", 2, 1.5, "NA", "USA", "CA")]


def test_scan_sales_raises_on_missing_required_columns(spark, order_lines):
    with pytest.raises(ValueError, match="lacks price_each, state"):
        scan_sales(spark, order_lines([]).drop("state", "price_each"))


def test_external_order_month_column_does_not_affect_reports(
    spark, order_lines, tmp_path
):
    lines = order_lines(TOY_SHOP)
    shifted_month = when(col("product_line") != "Cars", add_months("order_date", 3))
    external_df = lines.withColumn("order_month", shifted_month)
    external_df.write.parquet(str(tmp_path / "sales"), partitionBy="order_month")
    for source in (external_df, tmp_path / "sales"):
        assert scan_sales(spark, source).columns == list(SALES)
    assert rows(product_mix(external_df)) == rows(product_mix(lines))


def test_run_sql_returns_same_rows_from_file_and_string(spark, tmp_path):
    query = (
        "-- a; b\nWITH n AS (SELECT id + 1 AS id FROM n) SELECT id, 'é;{x}' FROM n;\n"
    )
    (tmp_path / "report.sql").write_text(query, encoding="utf-8")
    from_file_df = run_sql(spark, tmp_path / "report.sql", path=True, n=spark.range(1))
    assert (
        rows(from_file_df)
        == rows(run_sql(spark, query, n=spark.range(1)))
        == [(1, "é;{x}")]
    )


@pytest.mark.parametrize(
    "text",
    [
        "SELECT 1; SELECT * FROM n",
        "BEGIN SELECT 1; SELECT 2; END",
        "DROP VIEW n",
        "WITH m AS (SELECT 1) INSERT INTO n SELECT * FROM m",
        "",
    ],
)
def test_run_sql_requires_exactly_one_query(spark, text):
    with pytest.raises(ValueError, match="exactly one SQL query"):
        run_sql(spark, text, n=spark.range(1))
    assert not spark.catalog.tableExists("n")


def test_run_sql_preserves_existing_temp_view_with_same_name(spark):
    spark.range(3).createOrReplaceTempView("mine")
    assert run_sql(spark, "SELECT * FROM mine", mine=spark.range(1)).count() == 1
    assert spark.table("mine").count() == 3
    spark.catalog.dropTempView("mine")


def test_run_sql_does_not_unpersist_cached_input(spark):
    with cached(spark.range(7)) as cached_df:
        run_sql(spark, "SELECT * FROM n", n=cached_df)
        assert cached_df.storageLevel.useMemory


@pytest.fixture(scope="module")
def stored_sales(spark):
    """Return edge-case order lines plus one skewed date that holds a third of all rows."""
    skewed_records = [
        line("2023-11-24", "Cars", 1, quantity_ordered=n - 99) for n in range(360)
    ]
    records = generate_edge_case_tables(0)["order_lines"] + skewed_records
    return scan_sales(spark, make_frame(spark, "order_lines", records))


@pytest.fixture(scope="module")
def database(spark, stored_sales, tmp_path_factory):
    """Return the JDBC URL of a Derby database embedded in the Spark JVM (no server needed)."""
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    url = "jdbc:derby:memory:shop;create=true"
    stored_sales.toDF(*map(str.upper, SALES)).write.jdbc(
        url, "sales", properties=CREDENTIALS
    )
    return url


def test_refresh_command_builds_expected_report_pack_from_database(
    spark, database, stored_sales, tmp_path, monkeypatch
):
    monkeypatch.setenv("MYSQL_PASSWORD", CREDENTIALS["password"])
    (tmp_path / "facts.sql").write_text("SELECT * FROM sales;\n")
    main(
        [
            "refresh",
            database,
            f"{tmp_path}/runs",
            "--query-file",
            f"{tmp_path}/facts.sql",
        ]
    )
    (run,) = list_runs(spark, tmp_path / "runs")
    for name, expected_df in report_pack(stored_sales).items():
        assert_results_equal(
            collect_result(run.read(spark, name)), collect_result(expected_df)
        )


def test_sql_command_executes_file_in_database(database, tmp_path, monkeypatch, capsys):
    monkeypatch.setenv("MYSQL_PASSWORD", CREDENTIALS["password"])
    (tmp_path / "report.sql").write_text("SELECT tablename FROM sys.systables")
    main(["sql", str(tmp_path / "report.sql"), "--url", database])
    assert "SALES" in capsys.readouterr().out
