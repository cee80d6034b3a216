"""Shared vector search helpers for input filtering, block joins and top-k ranking."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zip_with,
)

from tallyboard.session import shuffle_partitions


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return the valid ``id, vector`` rows, deduplicated by id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. For
    duplicate ids, the first vector in sort order is kept.
    """
    is_invalid = exists(vector_col, lambda x: x.isNull() | ~(F.abs(x) < float("inf")))
    return (
        df.filter(col(id_col).isNotNull() & ~is_invalid)
        .groupBy(col(id_col).cast("long").alias("id"))
        .agg(F.min(vector_col).alias("vector"))
    )


def hash_to_block(column: str, num_blocks: int) -> Column:
    """Hash a column to a ``block`` id from 0 to ``num_blocks - 1``."""
    return pmod(xxhash64(column), lit(num_blocks)).alias("block")


def group_into_blocks(
    vectors: DataFrame, block_size: int, output_col: str
) -> tuple[DataFrame, int]:
    """Collect ``id, vector`` structs into arrays of about ``block_size`` elements.

    Returns a DataFrame with one row per ``block``, and the number of blocks.
    """
    num_blocks = vectors.count() // block_size + 1
    block_vectors = collect_list(struct("id", "vector")).alias(output_col)
    return (
        vectors.groupBy(hash_to_block("id", num_blocks)).agg(block_vectors),
        num_blocks,
    )


def cross_join_blocks(
    rows: DataFrame, num_row_blocks: int, queries: DataFrame, num_query_blocks: int
) -> DataFrame:
    """Join every row ``block`` to every query ``block``, distributing the pairs across tasks."""

    def replicate_blocks(
        df: DataFrame, block_col: str, other_block_col: str, num_other_blocks: int
    ) -> DataFrame:
        other_block_ids = sequence(lit(0).cast("long"), lit(num_other_blocks - 1))
        replicated = df.withColumnRenamed("block", block_col).withColumn(
            other_block_col, explode(other_block_ids)
        )
        # An explicit partition count stops AQE from coalescing these few but expensive rows.
        return replicated.repartition(
            shuffle_partitions(df.sparkSession), "row_block", "query_block"
        )

    return replicate_blocks(rows, "row_block", "query_block", num_query_blocks).join(
        replicate_blocks(queries, "query_block", "row_block", num_row_blocks),
        ["row_block", "query_block"],
    )


def top_k_matches(scored: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` highest-scoring matches, breaking ties by the smaller id.

    Each task applies the limit locally before the shuffle.
    """
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def dot(left: str, right: str) -> Column:
    """Compute the dot product in double precision, zero-padding the shorter vector."""
    products = zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, x: acc + coalesce(x, lit(0.0)))


def as_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Stack vectors as rows of doubles, zero-padded to the longest and at least ``min_width``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
