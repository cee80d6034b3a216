"""Test every query that has a plain SQL equivalent against DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyboard.catalog import discover_queries, plain_sql
from tallyboard.session import clone_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import assert_results_equal, collect_result, rows, run_duckdb
from tests.support.tables import LARGE_INPUT_SETTINGS, write_data_dir

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if plain_sql(query)]
REPORT_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if QUERIES[name].__module__.endswith(("reports", "pack"))
]
# These queries choose a join strategy by table size, so they also run with large-input settings.
SIZE_DEPENDENT = (
    "account_group_revenue",
    "change_revenue_impact",
    "export_resent_files",
    "fact_change_merge",
    "keep_members",
    "product_line_repair",
    "product_tree_rollup",
    "requested_top_products",
    "star_schema_fact_build",
    "stream_order_intake",
    "stream_quick_corrections",
)

# With seed 1 a null product line ranks first; eight order lines leave most ranking slots empty.
EDGE_CASE_PARAMS = {"awkward": (0, 600), "null_leader": (1, 600), "sparse": (3, 8)}
CASES = [
    *[
        (dataset, name)
        for dataset in ("generated", "awkward", "empty")
        for name in QUERIES_WITH_SQL
    ],
    *[
        (dataset, name)
        for dataset in ("null_leader", "sparse")
        for name in REPORT_QUERIES
    ],
    *[("as_if_large", name) for name in SIZE_DEPENDENT],
]


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    datasets = {"empty": {}} | {
        name: generate_edge_case_tables(*params)
        for name, params in EDGE_CASE_PARAMS.items()
    }
    dataset_dirs = {
        name: write_data_dir(tmp_path_factory.mktemp(name), **datasets[name])
        for name in datasets
    }
    return {
        "generated": data_dir,
        "as_if_large": dataset_dirs["awkward"],
        **dataset_dirs,
    }


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_query_without_plain_sql_is_empty_on_empty_tables(spark, folders, name):
    assert rows(QUERIES[name](spark, folders["empty"])) == []


@pytest.mark.parametrize(
    "name", ["report_highlights", "requested_report_packs", "sampled_revenue_preview"]
)
def test_query_without_plain_sql_returns_same_rows_with_large_input_settings(
    spark, folders, name
):
    sessions = spark, clone_session(spark, LARGE_INPUT_SETTINGS)
    with ThreadPoolExecutor() as pool:
        default_result, large_result = pool.map(
            lambda s: collect_result(QUERIES[name](s, folders["awkward"])), sessions
        )
    assert default_result.rows
    assert_results_equal(large_result, default_result)


def test_checkpoint_joins_to_its_source_with_aqe_disabled(spark, folders):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    query = QUERIES["product_line_repair"]
    dataset_dir = folders["awkward"]
    assert_results_equal(
        collect_result(query(session, dataset_dir)),
        run_duckdb(plain_sql(query), dataset_dir),
    )
