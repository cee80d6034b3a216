"""Tests for the k-nearest-neighbour quality classifier."""

import numpy as np
import pytest

from tallyboard.llm.quality import QualityModel, fit_quality_model, score_quality
from tallyboard.llm.queries import quality_scores_query, read_corpus_table
from tests.llm.corpus import documents, junk, prose, with_extra_columns
from tests.support.results import rows

LABELS = "doc_id long, quality int"


@pytest.fixture(scope="module")
def training(spark):
    docs_df = documents(
        spark, [(n, junk(n) if n < 30 else prose(n)) for n in range(120)]
    )
    return docs_df, spark.createDataFrame(
        [(n, int(n >= 30)) for n in range(120)], LABELS
    )


def test_batched_votes_match_reference_weighted_mean():
    rng = np.random.default_rng(0)
    examples = rng.normal(size=(50, 6))
    term_vectors = rng.normal(size=(150, 6))
    examples /= np.linalg.norm(examples, axis=1, keepdims=True)
    model = QualityModel(np.eye(6), examples, rng.integers(2, size=50))
    for vector, score in zip(term_vectors, model.vote(term_vectors, 5)):
        cosines, labels = zip(*sorted(zip(examples @ vector, model.labels))[-5:])
        assert score == pytest.approx(np.average(labels, weights=cosines))


def test_vote_includes_all_examples_tied_with_kth_neighbour():
    model = QualityModel(np.eye(2), np.array([[1.0, 0.0]] * 4), np.array([1, 0, 0, 0]))
    assert model.vote(np.array([[3.0, 1.0]]), 1).tolist() == [0.25]


def test_predicts_held_out_labels(spark, data_dir):
    scores_df = quality_scores_query(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    results = rows(labelled_df, "quality", "predicted")
    for label in (0, 1):
        assert (
            np.mean(
                [predicted == label for truth, predicted in results if truth == label]
            )
            > 0.95
        )


def test_scores_edge_case_rows_on_full_text(spark, training):
    mostly_junk = prose(0, 300) + junk(1) * 200
    texts = [
        None,
        " ",
        prose(500),
        prose(500),
        prose(501, 20_000),
        junk(502),
        mostly_junk,
    ]
    docs_df = with_extra_columns(
        documents(spark, [(None, text) for text in texts]), "score", "predicted"
    )
    actual = rows(
        score_quality(docs_df, fit_quality_model(*training)), "score", "predicted"
    )
    assert actual == [(0.75, 1)] * 2 + [(1.0, 1)] * 3 + [(0.0, 0)] * 2


def test_fit_caps_example_count_and_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    first, second = (
        fit_quality_model(docs_df.repartition(n), labels_df, 20) for n in (1, 3)
    )
    assert len(first.labels) == 20
    assert np.array_equal(first.examples, second.examples)


def test_averages_conflicting_labels_and_ignores_invalid_labels(spark):
    docs_df = documents(spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")])
    labels = [(1, 1), (1, 0), (2, 1), (3, None), (3, 7), (4, 0), (None, 0)]
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABELS))
    assert model.labels.tolist() == [0.5, 1]


def test_model_without_examples_accepts_all_documents(spark):
    docs_df = documents(spark, [(1, junk(1))])
    model = fit_quality_model(docs_df, spark.createDataFrame([], LABELS))
    assert rows(score_quality(docs_df, model), "score", "predicted") == [(0.5, 1)]
