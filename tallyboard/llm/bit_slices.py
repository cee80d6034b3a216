"""Exact top-k search by inner product over a bit-sliced index.

Each dimension of a block of rows is stored as *bit slices*: bitmaps that hold one bit of every
row. A query's weighted sum is computed by adding bitmaps, 64 rows per machine word, and the top
rows are selected by scanning the sum's slices from the most significant bit. Query blocks are
cross joined with row blocks, and each pair of blocks emits only ``k`` rows per query.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyboard.llm.tasks import Batches, ship_code
from tallyboard.llm.vectors import (
    as_matrix,
    top_k_matches,
    hash_to_block,
    group_into_blocks,
    cross_join_blocks,
    filter_valid_vectors,
)
from tallyboard.session import materialize

_BLOCK_SCHEMA = "block long, ids binary, lowest binary, slices binary"
_WORD_BITS = 64
_MAX_QUANTISED_VALUE = 2**62


@dataclass(frozen=True)
class BitSlicedIndex:
    """The encoded vectors (one row per block), the block count and the quantisation scale."""

    blocks: DataFrame
    block_count: int
    scale: int


def build_bit_sliced_index(
    df: DataFrame,
    scale: int = 1024,
    block_rows: int = 16384,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> BitSlicedIndex:
    """Index the output of ``filter_valid_vectors``, quantising components as ``floor(scale * x)``.

    Rows are hash partitioned by id into blocks of about ``block_rows``, so duplicate vectors do
    not cause skew. Shorter vectors are zero-padded. Other columns are not read.
    """
    ship_code(df.sparkSession)
    vectors = materialize(filter_valid_vectors(df, vec_id, vector))
    block_count = vectors.count() // block_rows + 1
    blocks = vectors.groupBy(hash_to_block("id", block_count))
    encoded = blocks.applyInArrow(
        lambda key, block: _encode_block(key, block, scale), _BLOCK_SCHEMA
    )
    return BitSlicedIndex(materialize(encoded), block_count, scale)


def top_k_by_inner_product(
    index: BitSlicedIndex,
    queries: DataFrame,
    k: int = 10,
    block_queries: int = 512,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` integer inner products as ``query_id, rank, vec_id, score``.

    Queries are filtered and quantised like the indexed rows, and the row with a query's own id is
    excluded. Ties go to the smaller id. With fewer than ``k`` candidates all are returned, so an
    empty index or query set gives no rows. A score that overflows 64 bits raises an error.
    """
    valid_queries = materialize(filter_valid_vectors(queries, vec_id, vector))
    tiles = cross_join_blocks(
        index.blocks,
        index.block_count,
        *group_into_blocks(valid_queries, block_queries, "queries"),
    )
    search = partial(_search_tiles, index.scale, k)
    return top_k_matches(
        tiles.mapInArrow(search, "query_id long, vec_id long, score long"), k
    )


def add_slices(addends: dict[int, list[np.ndarray]], word_count: int) -> np.ndarray:
    """Sum bitmaps and return the bit slices of the result, least significant first.

    ``addends[d]`` holds stacks of bitmaps with weight ``2**d``. Full adders reduce three bitmaps
    at one bit position to a sum bitmap and a carry for the next position.
    """
    zeros = np.zeros((1, word_count), np.uint64)
    sum_slices, carries = [], []
    while carries or len(sum_slices) <= max(addends, default=0):
        stack = np.concatenate([*addends.get(len(sum_slices), []), *carries] or [zeros])
        carries = []
        while len(stack) > 1:
            stack = np.concatenate([stack, zeros]) if len(stack) == 2 else stack
            adder_count, remainder = divmod(len(stack), 3)
            first, second, third = stack[remainder:].reshape(3, adder_count, word_count)
            carry = first & second
            first ^= second
            carry |= first & third
            first ^= third
            carries.append(carry)
            stack = stack[: remainder + adder_count]
        sum_slices.append(stack[0])
    return np.array(sum_slices)


def select_top_k_rows(
    sum_slices: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the positions of the ``k`` candidates with the highest sums; earlier ones win ties.

    Scans from the most significant slice, tracking the rows confirmed in the top ``k`` and those
    tied for the remaining slots. Rows still tied after the last slice have exactly the cutoff sum.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in sum_slices[::-1]:
        leading = selected | (tied & bit_slice)
        if np.bitwise_count(leading).sum() > k:
            tied = tied & bit_slice
        else:
            selected, tied = leading, tied & ~bit_slice
    return np.concatenate([_places(selected), _places(tied)])[:k]


def _encode_block(key: tuple[pa.Scalar], block: pa.Table, scale: int) -> pa.Table:
    block = block.sort_by("id")
    quantised = _quantise(as_matrix(block["vector"].combine_chunks(), 1), scale)
    min_values = quantised.min(0)
    offsets = np.ascontiguousarray((quantised - min_values).T)
    bits = range(max(int(offsets.max()).bit_length(), 1))
    slices = np.stack([_pack_bitmap((offsets >> bit) & 1) for bit in bits])
    arrays = {"ids": block["id"].to_numpy(), "lowest": min_values, "slices": slices}
    return pa.table(
        {"block": [key[0]]} | {name: [arrays[name].tobytes()] for name in arrays}
    )


def _search_tiles(scale: int, k: int, batches: Batches) -> Batches:
    for batch in batches:
        for tile in batch.to_struct_array():
            ids, min_values, slices = (
                np.frombuffer(tile[name].as_py(), np.int64)
                for name in ("ids", "lowest", "slices")
            )
            slices = slices.view(np.uint64).reshape(
                -1, len(min_values), -(-len(ids) // _WORD_BITS)
            )
            queries = tile["queries"].values
            query_weights = _quantise(
                as_matrix(queries.field("vector"), len(min_values)), scale
            )
            matches = defaultdict(list)
            for query_id, weights in zip(
                queries.field("id").to_pylist(), query_weights
            ):
                sum_slices, base = _weighted_sum(
                    slices, min_values, weights[: len(min_values)]
                )
                positions = select_top_k_rows(
                    sum_slices, _pack_bitmap(ids != query_id), k
                )
                matches["query_id"] += [query_id] * len(positions)
                matches["vec_id"] += ids[positions].tolist()
                matches["score"] += [
                    base + value for value in _decode_values_at(sum_slices, positions)
                ]
            yield pa.record_batch(
                {name: pa.array(matches[name], pa.int64()) for name in matches}
            )


def _weighted_sum(
    slices: np.ndarray, min_values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the bit slices of each row's inner product minus a shared base, and that base.

    Slices store offsets from each dimension's minimum. To avoid subtraction, a negative weight
    uses their complement, which is the distance from the largest representable value.
    """
    is_negative = weights < 0
    magnitudes = np.abs(weights)
    sign_adjusted = slices ^ np.where(is_negative, ~np.uint64(0), np.uint64(0))[:, None]
    addends = defaultdict(list)
    for shift in range(int(magnitudes.max()).bit_length()):
        if len(dimensions := np.flatnonzero((magnitudes >> shift) & 1)):
            for bit, stack in enumerate(sign_adjusted.take(dimensions, axis=1)):
                addends[shift + bit].append(stack)
    max_offset = 2 ** len(slices) - 1
    pairs = zip(weights.tolist(), min_values.tolist())
    base = sum(
        weight * (low + max_offset if weight < 0 else low) for weight, low in pairs
    )
    return add_slices(addends, slices.shape[2]), base


def _quantise(vectors: np.ndarray, scale: int) -> np.ndarray:
    quantised = np.floor(scale * vectors)
    if np.abs(quantised).max() >= _MAX_QUANTISED_VALUE:
        raise OverflowError(f"A component is too large to be quantised by {scale}")
    return quantised.astype(np.int64)


def _pack_bitmap(flags: np.ndarray) -> np.ndarray:
    *leading_dims, row_count = flags.shape
    padded = np.zeros((*leading_dims, row_count + -row_count % _WORD_BITS), bool)
    padded[..., :row_count] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _decode_values_at(slices: np.ndarray, positions: np.ndarray) -> list[int]:
    word_indices, bit_offsets = np.divmod(positions, _WORD_BITS)
    bits = ((slices[:, word_indices] >> bit_offsets.astype(np.uint64)) & 1).astype(bool)
    return [
        int.from_bytes(row, "little")
        for row in np.packbits(bits.T, 1, bitorder="little")
    ]
