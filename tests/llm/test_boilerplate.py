"""Tests for removing boilerplate lines shared across sites."""

from collections import Counter

import pytest

from tallyboard.llm.boilerplate import find_cross_site_lines, remove_cross_site_lines
from tests.llm.corpus import documents, with_extra_columns
from tests.support.results import sort_records, get_physical_plan, rows, sorted_rows


def test_counts_distinct_sites_and_preserves_edge_case_rows(spark, as_if_large):
    long_text = "\n".join(f"line {n}\nmenu" for n in range(20_000))
    cases = [
        ((1, "menu\nown\n\n menu\t\r\nrare\n", "a"), "own\n\nrare\n", 2),
        ((1, "rare\n\nMenu\nmenu", "b"), "rare\n\nMenu", 1),
        *[((2, "own\nrare\n", "a"), "own\nrare\n", 0)] * 3,
        ((None, "menu", "c"), "", 1),
        ((3, "rare\nmenu\n", None), "rare\n", 1),
        ((4, None, "d"), None, 0),
        ((5, "", "e"), "", 0),
        ((6, long_text, "a"), long_text.replace("\nmenu", ""), 20_000),
    ]
    docs = documents(spark, [row for row, *_ in cases])
    docs = with_extra_columns(docs, "n_removed", "text_key", "_places", "line", "site")
    cleaned = remove_cross_site_lines(docs, min_sites=3)
    expected = sort_records(
        (row[0], text, n_removed, "kept") for row, text, n_removed in cases
    )
    assert sorted_rows(cleaned, "doc_id", "text", "n_removed", "text_key") == expected


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    site_counts = [*range(190, 211), 3, 900]
    texts = [
        "\n".join(f"on {n} sites" for n in site_counts if site < n)
        for site in range(900)
    ]
    docs = documents(
        spark, [(site, text, f"site {site}") for site, text in enumerate(texts)]
    )
    actual = sorted_rows(
        find_cross_site_lines(docs, 200, sketch_bits=7), "n_sites", "is_exact"
    )
    assert actual[:-1] == [(n, True) for n in range(200, 211)]
    assert not actual[-1][1]


@pytest.mark.parametrize("text", ["null", "''", "'copied'"])
def test_skewed_text_is_distributed_across_partitions(spark, as_if_large, text):
    docs = spark.range(6000, numPartitions=4).selectExpr(
        "id", f"if(id % 3 = 0, {text}, string(id)) text", "id % 7 source"
    )
    row_counts = Counter(
        rows(remove_cross_site_lines(docs).selectExpr("spark_partition_id()", "text"))
    )
    assert max(row_counts.values()) < 1000


def test_plan_has_no_python_udfs(spark, data_root):
    cleaned = remove_cross_site_lines(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    )
    assert any(n_removed for (n_removed,) in rows(cleaned, "n_removed"))
    assert not any(
        keyword in get_physical_plan(cleaned)
        for keyword in ("Python", "Pandas", "Arrow")
    )
