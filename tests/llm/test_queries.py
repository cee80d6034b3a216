"""End-to-end tests for the corpus queries and pipeline on complete data directories."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tallyboard.catalog import plain_sql
from tallyboard.llm import queries
from tallyboard.llm.bpe import decode_ids
from tests.llm.corpus import (
    documents,
    embeddings,
    junk,
    pages,
    prose,
    with_extra_columns,
)
from tests.support.results import (
    assert_results_equal,
    collect_result,
    rows,
    run_duckdb,
    sorted_rows,
)

QUERIES = [query for name, query in vars(queries).items() if name.endswith("_query")]


def write_corpus(spark, corpus_dir, docs=(), labels=()):
    tables = {
        "documents": with_extra_columns(
            documents(spark, docs), "score", "n_removed", "spans", "length"
        ),
        "labels": spark.createDataFrame(
            list(labels), "doc_id long, quality int"
        ).coalesce(1),
        "pages": pages(spark, []),
        "embeddings": embeddings(spark, []),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", list(filter(plain_sql, QUERIES)))
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_duckdb(plain_sql(query), data_dir)
    assert expected.rows
    assert_results_equal(collect_result(query(spark, data_dir)), expected)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_produce_empty_result(spark, empty_folder, query):
    assert rows(query(spark, empty_folder)) == []


def test_pii_counts_and_digest_exclude_spans_added_by_tagger(spark, tmp_path):
    # The address and numbers are synthetic.
    docs = [(1, "é (202) 555-0147 or 10.0.0.1 or a@b.cc"), (2, None)]
    corpus_dir = write_corpus(spark, tmp_path, docs)
    pattern_spans = "email:32:38,ip:20:28"
    assert sorted_rows(queries.personal_data_query(spark, corpus_dir)) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},phone:2:16",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    long_text = prose("long", 2500)
    docs = [
        (n, junk(n) if n < 45 else f"{prose(n)}\nAccept cookies", f"s{n}")
        for n in range(120)
    ]
    # The email address is synthetic.
    docs += [
        (200, long_text),
        (201, f"{long_text} end"),
        (202, f"{prose(202)} ann@b.example"),
    ]
    docs += [(203, None, None), (204, ""), *[(None, prose(205))] * 2]
    corpus_dir = write_corpus(
        spark, tmp_path, docs, [(n, int(n >= 45)) for n in range(120)]
    )
    ranks_path = queries.vocabulary_path(queries.RANKS_FILE)
    chunks = (
        decode_ids(corpus_pipeline.run(spark, corpus_dir), ranks_path)
        .orderBy("piece")
        .collect()
    )

    texts, sequence_lengths = {}, Counter()
    for chunk in chunks:
        texts[chunk.doc_id] = texts.get(chunk.doc_id, b"") + chunk.decoded
        sequence_lengths[chunk.sequence_id] += chunk.length
    expected = {n: prose(n) for n in range(45, 120)}
    expected |= {
        200: long_text,
        202: f"{prose(202)} <EMAIL>",
        203: "",
        None: prose(205),
    }
    # The end-of-document token id, 0, is also the id of "!".
    assert texts == {doc_id: f"{text}!".encode() for doc_id, text in expected.items()}
    assert max(sequence_lengths.values()) <= 2048
