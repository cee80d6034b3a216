"""Skew-resistant joins between large DataFrames and smaller lookup tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyboard.functions.columns import (
    ColumnOrName,
    as_column,
    column_named,
    unique_column_name,
)
from tallyboard.functions.money import sum_columns
from tallyboard.operators.frames import drop_null_keys
from tallyboard.session import shuffle_partitions

# Keys with this share of the rows are salted across several tasks. Milder skew is left to
# Spark's adaptive skew join.
HOT_KEY_SHARE = 0.005
MAX_SALTS = 1024
BLOOM_WORDS = 1 << 21

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_BYTES_PER_FIELD = 16
_MAX_ROWS = 2**30
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)
# Maps and variants are not hashable, and floating-point sums can change when recomputed.
_UNSALTABLE_TYPE_PATTERN = re.compile("double|float|map<|variant")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, and ``salted_join`` otherwise.

    The first rows of ``lookup`` are read twice, so materialize it if it is expensive to compute.
    """
    _validate_join_type(how)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how, hot_keys)


class HotKeys:
    """Detects keys with a large share of a DataFrame's rows, for each list of key columns.

    Detection runs lazily, in a single pass over those columns and with bounded memory.
    """

    def __init__(self, frame: DataFrame, *key_lists: Sequence[str]) -> None:
        self._frame = frame
        self._key_lists = [tuple(keys) for keys in key_lists]

    def contains(self, keys: Sequence[str]) -> Column:
        """Return whether a row's ``keys`` form a hot key. False positives are possible."""
        return self._hash(keys).isin(self._hashes[self._key_lists.index(tuple(keys))])

    @cached_property
    def _hashes(self) -> Row:
        hashes = self._frame.select(
            [
                self._hash(keys).alias(f"hash_{i}")
                for i, keys in enumerate(self._key_lists)
            ]
        )
        return hashes.freqItems(hashes.columns, HOT_KEY_SHARE).first()

    def _hash(self, keys: Sequence[str]) -> Column:
        return xxhash64(
            *[col(key).try_cast(self._frame.schema[key].dataType) for key in keys]
        )


def fits_broadcast(frame: DataFrame) -> bool:
    """Measure the rows and compare them with ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's own estimate for an aggregate is the size of its input, so it would shuffle the
    fact table before finding out that the other side is tiny. Reading stops at the first row
    too many, so a large frame is not scanned.
    """
    threshold = _get_broadcast_threshold(frame.sparkSession)
    if threshold < 0:
        return False
    fixed_width = _BYTES_PER_FIELD * len(frame.columns)
    if frame.select().offset(min(threshold // fixed_width, _MAX_ROWS)).take(1):
        return False
    variable_widths = [
        octet_length(column_named(field.name).cast("string"))
        for field in frame.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    total_bytes = F.sum(sum_columns([lit(fixed_width).cast("long"), *variable_widths]))
    return not variable_widths or (frame.agg(total_bytes).first()[0] or 0) <= threshold


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their matching lookup rows.

    Pass ``hot_keys`` to detect them on a DataFrame that is cheaper to scan than ``df``, or to share
    one pass across several joins. The salt depends on a row's content and input partition but not
    on row order, so it is deterministic across task retries, while duplicate rows from different
    partitions are still spread across tasks.
    """
    _validate_join_type(how)
    is_hot = (hot_keys or HotKeys(df, on)).contains(on)
    num_salts = min(4 * shuffle_partitions(df.sparkSession), MAX_SALTS)
    salt_col = unique_column_name("_salt", [*df.columns, *lookup.columns])
    hash_cols = [
        name for name, dtype in df.dtypes if not _UNSALTABLE_TYPE_PATTERN.search(dtype)
    ]
    salt = pmod(
        F.hash(*map(column_named, hash_cols), spark_partition_id()), lit(num_salts)
    )
    salted_df = df.withColumn(salt_col, when(is_hot, salt).otherwise(0))
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated_lookup = lookup.withColumn(salt_col, explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_lookup, [*on, salt_col], how).drop(salt_col)


def keep_members(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose join key is in ``keys_df``. As with SQL ``IN``, null never matches."""
    return lookup_join(df, keys_df.select(*on).distinct(), on, "left_semi")


def flag_possible_members(
    df: DataFrame, keys_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col`` marking rows whose ``key`` may be in ``keys_df``, with no false negatives.

    ``df`` is not shuffled. The keys are encoded in a Bloom filter of at most ``BLOOM_WORDS`` longs,
    which is broadcast as a table. The false positive rate grows with the number of keys, reaching
    1% at about ten million.
    """
    key_hash = xxhash64(col(key).try_cast(df.schema[key].dataType))
    word_idx = pmod(key_hash, lit(BLOOM_WORDS))
    # Only the lowest six bits of the shift amount are used, so each mask sets one of 64 bits.
    mask1, mask2, mask3 = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, shift).cast("int")
        )
        for shift in (40, 46, 52)
    )
    bitmask = mask1.bitwiseOR(mask2).bitwiseOR(mask3)
    bloom_filter = (
        drop_null_keys(keys_df, key)
        .groupBy(word_idx.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"))
    )
    probed = df.withColumn("_word", word_idx).join(
        broadcast(bloom_filter), "_word", "left"
    )
    has_all_bits = bitmask.eqNullSafe(bitmask.bitwiseAND(col("_bits")))
    return probed.withColumn(flag_col, has_all_bits).drop("_word", "_bits")


def filter_by_scalar(
    df: DataFrame, column: ColumnOrName, scalar_df: DataFrame
) -> DataFrame:
    """Keep rows where ``column`` equals the value in ``scalar_df``, or none if it is empty."""
    return df.filter(as_column(column) == scalar_df.scalar())


def attach_slot(
    df: DataFrame, top_k_df: DataFrame, on: str, by: Sequence[str] = ()
) -> DataFrame:
    """Keep rows whose key is in a ``top_k`` result and add each key's ``slot``.

    A null key occupies a slot but matches no rows. An ungrouped result has at most *k* rows and is
    broadcast; results grouped with ``by`` grow with the data and are not.
    """
    slots = top_k_df.drop("sale")
    return df.join(slots if by else broadcast(slots), [*by, on])


def _validate_join_type(how: str) -> None:
    if how not in _JOIN_TYPES:
        raise ValueError(f"A join from many rows to few cannot be of type {how!r}")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
