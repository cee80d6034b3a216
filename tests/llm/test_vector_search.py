"""Tests for bit-sliced and graph-based vector search against a brute-force reference."""

import numpy as np
import pytest

from tallyboard.llm.bit_slices import build_bit_sliced_index, top_k_by_inner_product
from tallyboard.llm.neighbour_graph import (
    build_neighbour_graph,
    measure_recall,
    search_graph,
)
from tests.llm.corpus import embeddings, with_extra_columns
from tests.support.results import sorted_rows

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [float("nan"), 1.0]),
    (-4, [1.0, float("-inf")]),
    (None, [1.0, 1.0]),
]


def brute_force_search(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        results += [
            (query_id, rank, n, scores[n].item())
            for rank, n in enumerate(top_ids, start=1)
        ]
    return results


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)


@pytest.mark.parametrize("spread", [0.002, 0.3, 5000.0], ids=["ties", "usual", "wide"])
def test_bit_sliced_search_returns_exact_top_k_across_blocks(spark, spread):
    vectors = np.random.default_rng(0).normal(0, spread, (600, 9)).astype(np.float32)
    vectors[::3], vectors[7], vectors[:, 4] = vectors[0], 0, -1
    vectors_df = with_extra_columns(
        embeddings(spark, [*enumerate(vectors), *INVALID_VECTORS]), "id", "score"
    )
    index = build_bit_sliced_index(vectors_df, block_rows=150)
    result_df = top_k_by_inner_product(
        index, vectors_df.filter("vec_id < 12"), block_queries=5
    )
    quantized = np.floor(1024 * vectors.astype(float)).astype(np.int64)
    assert sorted_rows(result_df) == brute_force_search(quantized, range(12), 10)


def test_inner_products_are_exact_for_short_zero_and_duplicate_vectors(spark):
    vectors_df = embeddings(
        spark, [(0, [1.0, -2.0]), (1, [3.0]), (1, [3.0]), (2, []), (3, [0.0, 0.5])]
    )
    result_df = top_k_by_inner_product(
        build_bit_sliced_index(vectors_df, 2, block_rows=1), vectors_df
    )
    quantized = np.array([[2, -4], [6, 0], [0, 0], [0, 1]])
    assert sorted_rows(result_df) == brute_force_search(quantized, range(4), 10)


def test_graph_search_has_high_recall_for_indexed_and_unindexed_queries(spark):
    vectors = np.random.default_rng(0).normal(size=(3040, 24)).astype(np.float32)
    vectors[40::3] = vectors[40]
    vectors_df = embeddings(spark, enumerate(vectors))
    graph = build_neighbour_graph(
        vectors_df.filter("vec_id >= 40"), degree=12, block_nodes=256
    )
    queries_df = vectors_df.filter("vec_id < 100")
    result_df = search_graph(graph, queries_df, beam=12)
    actual = sorted_rows(result_df)

    unit_vectors = normalize_vectors(vectors)
    hits = []
    for query_id, _, vec_id, score in actual:
        cosines = np.delete(
            unit_vectors @ unit_vectors[query_id], [*range(40), query_id]
        )
        assert score == pytest.approx(
            unit_vectors[query_id] @ unit_vectors[vec_id], abs=1e-12
        )
        hits.append(score >= np.sort(cosines)[-5] - 1e-12)
    assert len(hits) == 500
    assert np.mean(hits) >= 0.95
    assert min(np.mean(hits[:200]), np.mean(hits[200:])) >= 0.9
    assert measure_recall(graph, queries_df, result_df, block_size=800) == np.mean(hits)
    assert (
        measure_recall(graph, queries_df, result_df.filter("rank = 1"))
        == sum(hits[::5]) / 500
    )
    assert [vec_id for query_id, _, vec_id, _ in actual if query_id == 43] == [
        40,
        46,
        49,
        52,
        55,
    ]


def test_finds_nearest_neighbours_in_near_duplicate_cluster_larger_than_beam(spark):
    vectors = np.random.default_rng(0).normal(size=(900, 16)).astype(np.float32)
    vectors[:700] = vectors[0] + 1e-4 * vectors[:700]
    vectors_df = embeddings(spark, enumerate(vectors))
    graph = build_neighbour_graph(vectors_df)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = search_graph(graph, queries_df)

    actual = set(sorted_rows(result_df, "query_id", "vec_id"))
    expected = brute_force_search(normalize_vectors(vectors), range(0, 900, 10), 5)
    recall = sum(
        (query_id, vec_id) in actual for query_id, _, vec_id, _ in expected
    ) / len(expected)
    assert recall == 1
    near_misses_df = result_df.withColumn("score", result_df["score"] - 1e-7)
    assert measure_recall(graph, queries_df.filter("vec_id < 700"), near_misses_df) == 0


def test_ranks_edge_case_vectors_by_cosine_similarity(spark):
    vectors = [[1.0, 0.0], [0.0, 1e30], [0.0, -1e-30], [-2.0], [3.0, 4.0]]
    records = [
        *enumerate(vectors),
        (4, vectors[4]),
        (8, [0.0, 0.0]),
        (9, []),
        *INVALID_VECTORS,
    ]
    vectors_df = with_extra_columns(embeddings(spark, records), "node", "unit", "rank")
    actual = sorted_rows(search_graph(build_neighbour_graph(vectors_df), vectors_df))
    expected = brute_force_search(
        normalize_vectors(np.array([[*v, 0][:2] for v in vectors])), range(5), 5
    )
    assert actual == [pytest.approx(row) for row in expected]
