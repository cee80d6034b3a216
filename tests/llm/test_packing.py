"""Tests for document chunking and sequence packing."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyboard.llm.bpe import pack_ids
from tallyboard.llm.genetic import Island, bin_count_lower_bound
from tallyboard.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from tallyboard.llm.queries import TOKENIZER_FILE, vocabulary_path
from tests.llm.corpus import documents, prose, tricky_text, with_extra_columns
from tests.support.results import sort_records, rows, sorted_rows

# Best fit pairs 51 with 27 and needs 11 bins of 100; 51+26+23 and 27+27+23+23 need only 9.
BEST_FIT_WORST_CASE = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12


def min_bin_count(sizes, capacity, loads=()):
    if not sizes:
        return len(loads)
    candidates = [(*loads, sizes[0])] + [
        (*loads[:i], load + sizes[0], *loads[i + 1 :])
        for i, load in enumerate(loads)
        if load + sizes[0] <= capacity
    ]
    return min(
        min_bin_count(sizes[1:], capacity, candidate) for candidate in candidates
    )


def assert_contiguous(placements, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity


def test_small_inputs_pack_optimally_and_respect_lower_bound():
    rng = np.random.default_rng(0)
    for sizes in (rng.integers(21, size=1 + n % 8) for n in range(160)):
        best, *_ = Island(sizes, 20, [0]).evolve([], size=4, children=30)
        assert np.bincount(best, sizes).max() <= 20
        assert (
            bin_count_lower_bound(sizes, 20)
            <= best.max() + 1
            == min_bin_count(sizes.tolist(), 20)
        )


def test_crossover_inherits_whole_bin_and_assigns_each_item_once():
    sizes = np.array([5, 3, 2, 4, 4])
    child = Island(sizes, 10, [0]).cross(
        np.array([0, 1, 2, 0, 1]), np.array([0, 0, 0, 1, 2])
    )
    assert child[0] == child[1] == child[2] != child[3] == child[4]


def test_island_model_uses_fewer_bins_than_best_fit(spark):
    lengths = BEST_FIT_WORST_CASE * 3
    (best_fit,) = Island(np.array(lengths), 100, [0]).evolve([], size=1, children=0)
    chunks_df = spark.createDataFrame(
        [(length,) for length in lengths], "length long"
    ).coalesce(2)
    placements = rows(pack_chunks(chunks_df, 100), "sequence_id", "offset", "length")
    assert_contiguous(placements, 100)
    assert len({sequence_id for sequence_id, *_ in placements}) < best_fit.max() + 1


@pytest.mark.parametrize("vocabulary", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunks_match_reference_tokenizer_with_partial_chunk_first(spark, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    tokenizer.encode_special_tokens = True
    texts = [
        None,
        "",
        " a" * 15,
        " a" * 16,
        prose(0, 3000),
        *map(tricky_text, range(300)),
    ]
    records = [*enumerate(texts), (2, texts[2]), (None, "x")]
    expected = []
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        end_offsets = range((len(ids) - 1) % 16 + 1, len(ids) + 1, 16)
        for chunk_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected.append(
                (doc_id, chunk_index, start, end - start, pack_ids(ids[start:end]))
            )
    docs_df = with_extra_columns(
        documents(spark, records), "piece", "length", "token_ids"
    )
    assert sorted_rows(
        tokenize_and_chunk(docs_df, vocabulary_path(vocabulary), 16)
    ) == sort_records(expected)


def test_packs_and_assembles_every_duplicate_row_across_shards(spark):
    records = [
        (n, pack_ids([n] * n)) for n in [3] * 150 + [10] * 5 + list(range(1, 10)) * 10
    ]
    chunks_df = spark.createDataFrame(
        records, "length long, token_ids binary"
    ).coalesce(2)
    chunks_df = with_extra_columns(chunks_df, "offset", "_row", "shard")
    packed_df = pack_chunks(chunks_df, 10, EvolutionConfig(shard_pieces=64, epochs=2))
    placements = sorted_rows(packed_df, "sequence_id", "offset", "length")
    assert_contiguous(placements, 10)
    assert sorted(length for *_, length in placements) == sorted(
        length for length, _ in records
    )

    expected = defaultdict(bytes)
    for sequence_id, _, length in placements:
        expected[sequence_id] += pack_ids([length] * length)
    assert (
        dict(rows(assemble_sequences(packed_df), "sequence_id", "token_ids"))
        == expected
    )


def test_rejects_oversized_chunk(spark):
    with pytest.raises(ValueError, match="1 pieces do not have a length from 0 to 10"):
        pack_chunks(spark.createDataFrame([(11,), (None,)], "length long"), 10)
