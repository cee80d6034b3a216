"""Byte-level BPE encoding and decoding with a two-tier lookup.

A minimal perfect hash resolves pre-tokens that exactly match a vocabulary entry. The rest are
merged from their bytes, using a linked list of tokens and a heap of ranked adjacent pairs.

Ids are stored as training loaders read them: one binary value per text, of little-endian unsigned
32-bit integers. All functions work row by row without a shuffle, so duplicate rows are preserved,
empty input gives empty output and other columns pass through. Nulls are treated as empty, texts
are never truncated, and an output column replaces an input column of the same name.
"""

import base64
import struct
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from tallyboard.functions.columns import ColumnOrName
from tallyboard.llm.perfect_hash import PerfectHash
from tallyboard.llm.tasks import (
    concat_ranges,
    apply_bytes_udf,
    to_byte_buffers,
    expand_struct,
)
from tallyboard.llm.words import WordTranslator

ID_BYTES = 4
# Pre-tokenization for byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PRE_TOKEN_PATTERN = regex.compile(SPLIT_PATTERN)


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, encoded with the ranks in a ``.tiktoken`` file and no special tokens."""
    codec = _broadcast_codec(docs, ranks_path)
    ids = apply_bytes_udf(
        docs.sparkSession, text, lambda texts: codec.value.encode(texts), "binary"
    )
    return docs.withColumn("token_ids", ids)


def decode_ids(
    df: DataFrame, ranks_path: str, token_ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the bytes decoded from the ids. Out-of-vocabulary ids are skipped."""
    codec = _broadcast_codec(df, ranks_path)
    decoded = apply_bytes_udf(
        df.sparkSession, token_ids, lambda ids: codec.value.decode(ids), "binary"
    )
    return df.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and the bytes ``decoded`` from them in one pass, to audit an encoding."""
    codec = _broadcast_codec(docs, ranks_path)

    def encode_and_decode(texts: pa.BinaryArray) -> pa.StructArray:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids)], ["token_ids", "decoded"]
        )

    return_type = "struct<token_ids: binary, decoded: binary>"
    return expand_struct(
        docs, apply_bytes_udf(docs.sparkSession, text, encode_and_decode, return_type)
    )


def token_count(token_ids: ColumnOrName = "token_ids") -> Column:
    """Return the number of token ids in a packed binary value."""
    return (octet_length(token_ids) / ID_BYTES).cast("long")


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def read_tokens(ranks_path: str) -> list[bytes]:
    """Read the tokens from a ``.tiktoken`` file, ordered by rank."""
    entries = map(bytes.split, filter(None, Path(ranks_path).read_bytes().splitlines()))
    by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
    if sorted(by_rank) != list(range(len(by_rank))):
        raise ValueError(f"The ranks in {ranks_path} must count from 0 without a gap")
    return [by_rank[rank] for rank in range(len(by_rank))]


class BytePairCodec:
    """BPE encoder and decoder for a vocabulary whose token ids are its merge ranks."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self._tokens = pa.array(tokens, pa.binary())
        self._whole = PerfectHash(tokens)
        self._byte_ids = [self._whole.find(bytes([byte])) for byte in range(256)]
        if None in self._byte_ids:
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._merges = _build_merge_table(tokens)
        self._translator = WordTranslator(self._encode_words)

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each text as packed token ids."""
        return self._translator(texts)

    def decode(self, token_ids: pa.BinaryArray) -> pa.BinaryArray:
        """Decode each value of packed token ids to bytes."""
        offsets, data = to_byte_buffers(token_ids)
        ids = data.view("<u4")
        tokens = self._tokens.take(pa.array(ids, mask=ids >= len(self._tokens)))
        return concat_ranges(tokens, offsets // ID_BYTES)

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        for word in words:
            ids = []
            for pre_token in _pre_tokenize(word):
                token_id = self._whole.find(pre_token)
                ids += self._merge(pre_token) if token_id is None else [token_id]
            yield pack_ids(ids)

    def _merge(self, pre_token: bytes) -> list[int]:
        """Merge adjacent tokens, lowest rank and then leftmost first, until no pair has a rank.

        Each token is stored at the index of its first byte, and a ``None`` sentinel ends the list.
        A heap entry is stale once the pair at its index has changed.
        """
        merges = self._merges
        ids = [*map(self._byte_ids.__getitem__, pre_token), None]
        next_index = list(range(1, len(ids) + 1))
        prev_index = list(range(-1, len(pre_token)))
        heap = [
            (rank, left)
            for left in range(len(pre_token) - 1)
            if (rank := merges[ids[left]].get(ids[left + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if ids[left] is None or merges[ids[left]].get(ids[right]) != rank:
                continue
            previous = prev_index[left]
            following = next_index[right]
            ids[left], ids[right] = rank, None
            next_index[left], prev_index[following] = following, left
            if (new_rank := merges[rank].get(ids[following])) is not None:
                heappush(heap, (new_rank, left))
            if left and (new_rank := merges[ids[previous]].get(rank)) is not None:
                heappush(heap, (new_rank, previous))
        return [token for token in ids if token is not None]


def _pre_tokenize(word: bytes) -> list[bytes]:
    if word.removeprefix(b" ").isalpha():
        return [word]
    matches = _PRE_TOKEN_PATTERN.findall(word.decode("utf-8", "surrogateescape"))
    return [match.encode("utf-8", "surrogateescape") for match in matches]


def _build_merge_table(tokens: Sequence[bytes]) -> list[dict[int, int]]:
    """Build a table where ``table[left][right]`` is the id of the merged token, if one exists."""
    ids = {token: rank for rank, token in enumerate(tokens)}
    table = [{} for _ in tokens]
    for token, rank in ids.items():
        for split in range(1, len(token)):
            if token[:split] in ids and token[split:] in ids:
                table[ids[token[:split]]][ids[token[split:]]] = rank
    return table


def _broadcast_codec(df: DataFrame, ranks_path: str) -> Broadcast[BytePairCodec]:
    return df.sparkSession.sparkContext.broadcast(
        BytePairCodec(read_tokens(ranks_path))
    )
