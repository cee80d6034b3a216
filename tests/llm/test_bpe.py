"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import pyarrow as pa
import pytest
import tiktoken

from tallyboard.llm import bpe
from tallyboard.llm.perfect_hash import PerfectHash
from tallyboard.llm.queries import RANKS_FILE, vocabulary_path
from tallyboard.llm.words import WordTranslator
from tests.llm.corpus import documents, prose, tricky_text, with_extra_columns
from tests.support.results import rows


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_tokens(vocabulary_path(RANKS_FILE))


@pytest.fixture(scope="module")
def codec(tokens):
    return bpe.BytePairCodec(tokens)


@pytest.fixture(scope="module")
def library_ids(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: bpe.pack_ids(reference_encoding.encode_ordinary(text or ""))


@pytest.mark.parametrize("size", [1, 2, 256, 5000])
def test_perfect_hash_finds_only_known_keys(tokens, size):
    table = PerfectHash(tokens[:size])
    assert [table.find(token) for token in tokens[: size + 99]] == [
        *range(size),
        *[None] * 99,
    ]


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct keys"):
        PerfectHash([b"a", b"a"])


def test_edge_case_texts_match_tiktoken_and_round_trip(codec, library_ids):
    texts = list(map(tricky_text, range(5000)))
    raw = pa.array([text.encode() for text in texts], pa.binary())
    encoded = codec.encode(raw)
    assert encoded.to_pylist() == list(map(library_ids, texts))
    assert codec.decode(encoded) == raw


def test_full_cache_does_not_affect_translation():
    translate = WordTranslator(lambda words: map(bytes.upper, words), capacity=5)
    for text in (prose(seed % 2).encode() for seed in range(4)):
        assert translate(pa.array([text])).to_pylist() == [text.upper()]


def test_edge_case_rows_are_encoded_without_truncation(spark, library_ids):
    texts = [
        None,
        "",
        "same",
        "same",
        "ab" * 40_000,
        prose(0, 500) * 700,
        "<|endoftext|>",
    ]
    docs = with_extra_columns(
        documents(spark, [(None, text) for text in texts]), "decoded", "_record"
    )
    expected = [(library_ids(text), (text or "").encode(), "kept") for text in texts]
    ranks_path = vocabulary_path(RANKS_FILE)
    columns = ("token_ids", "decoded", "_record")
    assert rows(bpe.round_trip(docs, ranks_path), *columns) == expected
    assert (
        rows(bpe.decode_ids(bpe.encode_texts(docs, ranks_path), ranks_path), *columns)
        == expected
    )


def test_decode_skips_unknown_token_ids(codec, library_ids):
    ids = library_ids("a") + bpe.pack_ids([2**32 - 1]) + library_ids("b")
    assert codec.decode(pa.array([ids])).to_pylist() == [b"ab"]
