"""Best-fit packing of documents into training sequences, using an island-model genetic algorithm.

Chunks are hash-partitioned into shards of bounded size. Each shard is packed by several islands,
each stored as one row and evolved by a task. Between epochs, a shuffle migrates each island's elite
to the next island in a ring topology. The search shuffles only lengths and packings; the chunks
themselves are shuffled at most once, to join them with their sequence assignments.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    first,
    flatten,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyboard.functions.columns import unique_column_name
from tallyboard.llm.bpe import ID_BYTES, pack_ids
from tallyboard.llm.genetic import Island
from tallyboard.llm.tasks import (
    Batches,
    iter_chunks,
    from_byte_buffers,
    to_byte_buffers,
    ship_code,
    text_bytes,
)
from tallyboard.llm.words import WordTranslator
from tallyboard.session import materialize, shuffle_partitions

SEQUENCE_TOKENS = 2048

_ISLAND_SCHEMA = (
    "shard long, island int, sizes array<int>, packings array<array<int>>, cost double"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. ``children`` is the number of offspring per island per epoch."""

    shard_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 20
    seed: int = 0


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize with a ``tokenizers`` file, returning ``doc_id, piece, start, length, token_ids``.

    ``eos_token_id`` is appended to every document, so null or empty text yields one token. Special
    token strings are encoded as ordinary text. Only documents longer than ``capacity`` are split,
    and every chunk is full except possibly the first. Each row is treated as a separate document,
    even if its id is null or duplicated. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_code(spark)
    encoder = spark.sparkContext.broadcast(
        _Encoder(Path(tokenizer_path).read_text("utf-8"))
    )
    texts = docs.select(col(doc_id).alias("doc_id"), text_bytes(text).alias("text"))

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for text_batch in iter_chunks(batch["text"]):
                yield _build_chunk_batch(
                    doc_ids, encoder.value.encode(text_batch), capacity, eos_token_id
                )
                doc_ids = doc_ids[len(text_batch) :]

    id_type = dict(texts.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, piece int, start long, length long, token_ids binary"
    return texts.mapInArrow(tokenize_batches, schema)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset``.

    Offsets start at 0 and leave no gaps; sequence ids are unique but not consecutive. Every row is
    assigned exactly once, including duplicates, and empty input yields empty output. A null length
    is treated as 0, and a length above ``capacity`` raises an error. Other columns are preserved
    unless they share a name with an output column. The same input files and seed give the same packing.
    """
    row_id_col = unique_column_name("_row", chunks.columns)
    indexed_chunks = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    items = indexed_chunks.select(
        col(row_id_col).alias("item"), zeroifnull("length").alias("size")
    )
    num_partial, num_invalid = items.agg(
        count_if(col("size") < capacity), count_if(~col("size").between(0, capacity))
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces do not have a length from 0 to {capacity}"
        )

    shard_id = pmod(xxhash64("item"), lit(num_partial // evolution.shard_pieces + 1))
    shards = materialize(
        items.where(col("size") < capacity)
        .groupBy(shard_id.alias("shard"))
        .agg(sort_array(collect_list(struct("size", "item")), False).alias("members"))
    )
    binned = shards.join(
        _find_best_packings(shards, capacity, evolution), "shard"
    ).select("shard", inline(arrays_zip(col("members").alias("member"), "bin")))
    bin_window = Window.partitionBy("shard", "bin").orderBy(
        desc("member.size"), "member.item"
    )
    assignments = binned.select(
        col("member.item").alias(row_id_col),
        first("member.item").over(bin_window).alias("sequence_id"),
        (F.sum("member.size").over(bin_window) - col("member.size"))
        .cast("long")
        .alias("offset"),
    )
    # A full-length chunk forms its own sequence.
    defaults = {
        "sequence_id": coalesce("sequence_id", row_id_col),
        "offset": zeroifnull("offset"),
    }
    return (
        indexed_chunks.join(assignments, row_id_col, "left")
        .withColumns(defaults)
        .drop(row_id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: ``sequence_id, token_ids, lengths``."""
    chunks = sort_array(collect_list(struct("offset", "length", "token_ids")))
    token_ids = aggregate(chunks["token_ids"], lit(b""), lambda acc, x: concat(acc, x))
    columns = token_ids.alias("token_ids"), chunks["length"].alias("lengths")
    return packed.groupBy("sequence_id").agg(*columns)


def _find_best_packings(
    shards: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return ``shard, bin``: each member's bin in the lowest-cost packing across the shard's islands."""
    spark = shards.sparkSession
    ship_code(spark)
    populations = shards.select(
        "shard",
        explode(sequence(lit(0), lit(evolution.islands - 1))).alias("island"),
        col("members.size").cast("array<int>").alias("sizes"),
        array().cast("array<array<int>>").alias("packings"),
    )
    for epoch in range(evolution.epochs):
        # An explicit partition count stops AQE coalescing these few, expensive rows into one partition.
        merged_populations = (
            populations.repartition(shuffle_partitions(spark), "shard", "island")
            .groupBy("shard", "island")
            .agg(
                first("sizes").alias("sizes"),
                sort_array(flatten(collect_list("packings"))).alias("packings"),
            )
        )
        islands = merged_populations.mapInArrow(
            partial(_evolve_islands, capacity, evolution, epoch), _ISLAND_SCHEMA
        )
        populations = _migrate_elites(islands, evolution.islands)
    best_packing = min_by(col("packings")[0], struct("cost", "island"))
    return islands.groupBy("shard").agg(best_packing.alias("bin"))


def _migrate_elites(islands: DataFrame, num_islands: int) -> DataFrame:
    """Copy each island's best packing to the next island in the ring, keeping existing populations."""
    elite = struct(
        ((col("island") + 1) % num_islands).alias("island"),
        F.slice("packings", 1, 1).alias("packings"),
    )
    island_assignments = array(struct("island", "packings"), elite)
    return islands.select("shard", "sizes", inline(island_assignments))


def _evolve_islands(
    capacity: int, evolution: EvolutionConfig, epoch: int, batches: Batches
) -> Batches:
    for batch in batches:
        populations, costs = [], []
        for row in batch.to_pandas().itertuples():
            island = Island(
                row.sizes, capacity, [evolution.seed, row.shard, row.island, epoch]
            )
            population = island.evolve(
                row.packings, evolution.population, evolution.children
            )
            populations.append(population)
            costs.append(island.cost(population[0]))
        packings = pa.array(populations, pa.list_(pa.list_(pa.int32())))
        passthrough = batch.select(["shard", "island", "sizes"])
        yield passthrough.append_column("packings", packings).append_column(
            "cost", pa.array(costs)
        )


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    offsets, data = to_byte_buffers(encoded)
    token_ids = np.insert(data.view("<u4"), offsets[1:] // ID_BYTES, eos_token_id)
    doc_lengths = np.diff(offsets).astype(np.int64) // ID_BYTES + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
    )
    chunk_ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    chunk_lengths = np.minimum(chunk_ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_ends - chunk_lengths,
            "length": chunk_lengths,
            "token_ids": from_byte_buffers(
                ID_BYTES * np.append(0, np.cumsum(chunk_lengths)), token_ids
            ),
        }
    )


class _Encoder:
    """A text encoder that lazily loads a serialized ``tokenizers`` definition on the executor.

    A plain byte-level tokenizer encodes only distinct words, which is several times faster and
    produces the same ids. Any other tokenizer encodes each text in full.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._by_word = WordTranslator(self._encode_words)

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        if self._is_plain_byte_level:
            return self._by_word(texts)
        return pa.array(map(self._encode_whole, texts.to_pylist()), pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _encode_whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return pack_ids(encoding.ids)

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        tokenize = self._tokenizer.model.tokenize
        alphabet = _byte_alphabet()
        for word in words:
            if word.decode(errors="replace").removeprefix(" ").isalpha():
                tokens = tokenize(word.decode("latin-1").translate(alphabet))
                yield pack_ids([token.id for token in tokens])
            else:
                yield self._encode_whole(word)


def _byte_alphabet() -> list[str]:
    """Map bytes to characters: printable bytes to themselves, the rest to code points from 256, in order."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(char for char in alphabet if ord(char) >= 256))
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]
