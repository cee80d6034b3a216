"""Test joins, full rankings and hierarchies on skewed input against plain Python references."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyboard.operators.hierarchy import ancestors, find_roots
from tallyboard.operators.joins import (
    fits_broadcast,
    flag_possible_members,
    lookup_join,
)
from tallyboard.operators.ordering import rank_by_revenue, running_revenue
from tests.support.results import rows, sorted_rows


def max_partition_size(df):
    return max(Counter(rows(df.select(spark_partition_id()))).values())


@pytest.fixture
def skewed_rows(spark):
    """Return 6,000 rows, a third of them duplicates with hot key 7 and some with null keys."""
    key_expr = "case when id % 3 = 0 then 7 when id % 50 > 0 then id end as key"
    return spark.range(6000, numPartitions=24).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) as n"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_rows, as_if_large, how):
    lookup_df = spark.range(900).selectExpr(
        "nullif(int(id / 2), 0) as key", "id as found"
    )
    expected = sorted_rows(skewed_rows.join(lookup_df, "key", how))
    assert sorted_rows(lookup_join(skewed_rows, lookup_df, ["key"], how)) == expected


def test_salted_join_distributes_duplicates_across_partitions(
    spark, skewed_rows, as_if_large
):
    lookup_df = spark.range(6000).toDF("key")
    assert max_partition_size(skewed_rows.join(lookup_df, "key")) > 2000
    assert max_partition_size(lookup_join(skewed_rows, lookup_df, ["key"])) < 1200


@pytest.mark.parametrize("how", ["right", "full"])
def test_lookup_join_rejects_unsupported_join_types_even_on_small_input(spark, how):
    with pytest.raises(ValueError, match=how):
        lookup_join(spark.range(1), spark.range(1), ["id"], how)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("tallyboard.operators.joins.BLOOM_WORDS", 256)
    keys_df = spark.range(1000).selectExpr("int(id) as id")
    flagged_df = flag_possible_members(
        spark.range(20_000), keys_df, "id", "flag"
    ).filter("flag")
    flagged_ids = {row_id for (row_id,) in rows(flagged_df, "id")}
    assert flagged_ids >= set(range(1000))
    assert len(flagged_ids) < 1300


def test_fits_broadcast_respects_size_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1MB"})
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(100_000))
    assert not fits_broadcast(spark.range(1000).selectExpr("repeat('x', 2000) as name"))


@pytest.fixture
def tied_totals():
    """Return ``(key, team, sale)`` tuples with enough ties to span several partitions."""
    rng = random.Random(0)
    return [
        (
            key,
            rng.choice(["a", "a", "b", None]),
            rng.choice([0, 0, None, rng.randint(-9, 30)]),
        )
        for key in range(500)
    ]


def collect_groups(totals, group_cols):
    groups = {}
    for key, team, sale in sorted(
        totals, key=lambda row: (row[2] is None, -(row[2] or 0), row[0])
    ):
        groups.setdefault(team if group_cols else None, []).append((key, sale))
    return [list(zip(*members)) for members in groups.values()]


@pytest.mark.parametrize("by", [[], ["team"]])
def test_ranks_are_correct_across_partitions(spark, tied_totals, as_if_large, by):
    df = spark.createDataFrame(tied_totals, "key long, team string, sale long")
    expected = {
        key: sales.index(sale) + 1
        for keys, sales in collect_groups(tied_totals, by)
        for key, sale in zip(keys, sales)
    }
    ranked_df = rank_by_revenue(df, "key", by)
    assert sorted_rows(ranked_df, "key", "revenue_rank") == sorted(expected.items())


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_are_correct_across_partitions(
    spark, tied_totals, as_if_large, by
):
    df = spark.createDataFrame(tied_totals, "key long, team string, sale long")
    expected = []
    for keys, sales in collect_groups(tied_totals, by):
        running_totals = list(accumulate(sale or 0 for sale in sales))
        expected += [
            (key, i + 1, running_totals[i], running_totals[-1])
            for i, key in enumerate(keys)
        ]
    result_df = running_revenue(df, "key", by)
    assert sorted_rows(
        result_df, "key", "slot", "running_sale", "total_sale"
    ) == sorted(expected)


def get_ancestor_path(node, parents):
    """Return the node and its known ancestors, stopping before a cycle repeats a node."""
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


# A chain of depth 70, a high fan-out node, an orphan, a self-loop, and a cycle with descendants.
PARENTS = {
    0: None,
    **{n: n - 1 for n in range(1, 71)},
    **dict.fromkeys(range(100, 140), 3),
}
PARENTS |= {
    200: 999,
    201: 200,
    300: 300,
    400: 401,
    401: 402,
    402: 400,
    403: 400,
    404: 403,
}


def test_find_roots_handles_any_depth_and_returns_null_for_cycles(spark, as_if_large):
    nodes_df = spark.createDataFrame(list(PARENTS.items()), "id long, parent long")
    expected = []
    for node in PARENTS:
        path = get_ancestor_path(node, PARENTS)
        has_cycle = PARENTS[path[-1]] in PARENTS
        expected.append(
            (node, None, None) if has_cycle else (node, path[-1], len(path) - 1)
        )
    assert sorted_rows(find_roots(nodes_df, "id", "parent")) == expected


def test_every_ancestor_is_listed_once(spark):
    nodes_df = spark.createDataFrame(list(PARENTS.items()), "id long, parent long")
    expected = [
        (node, ancestor)
        for node in PARENTS
        for ancestor in get_ancestor_path(node, PARENTS)
    ]
    assert sorted_rows(ancestors(nodes_df, "id", "parent")) == sorted(expected)
