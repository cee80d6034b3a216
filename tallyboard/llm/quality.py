"""A k-nearest-neighbours (k-NN) classifier for document quality.

Each text is represented by hashed counts of its words, word-form bigrams and repeated n-grams.
A truncated singular value decomposition (SVD) fitted on the labelled texts projects these counts
to latent semantic vectors. The labelled vectors are broadcast, and documents are compared with
all of them one block at a time, so scoring needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, xxhash64

from tallyboard.llm.tasks import decode_strings, from_byte_buffers, apply_bytes_udf
from tallyboard.llm.word_shapes import NUM_FORMS, Tokens, tokenize

QUALITY_THRESHOLD = 0.5

_NUM_WORD_TERMS = 768
_NUM_FORM_TERMS = 251
_NGRAM_SIZES = (1, 2, 4)
_NUM_LENGTH_TERMS = 12
_NUM_TERMS = (
    _NUM_WORD_TERMS + _NUM_FORM_TERMS + _NUM_LENGTH_TERMS + 2 * len(_NGRAM_SIZES)
)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_DOCUMENTS_PER_BLOCK = 64
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """The SVD components, plus the unit vectors and labels of the projected training examples."""

    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vote(self, terms: np.ndarray, num_neighbours: int) -> np.ndarray:
        """Return the cosine-weighted mean neighbour label for each row of term weights."""
        if not len(self.labels):
            return np.full(len(terms), QUALITY_THRESHOLD)
        scores = np.full(len(terms), self.labels.mean())
        vectors = _l2_normalize(terms @ self.axes)
        kth = -min(num_neighbours, len(self.labels))
        for start in range(0, len(terms), _DOCUMENTS_PER_BLOCK):
            cosines = vectors[start : start + _DOCUMENTS_PER_BLOCK] @ self.examples.T
            cutoff = np.partition(cosines, kth)[:, kth, None] - _EPSILON
            row, col = np.nonzero(cosines >= np.maximum(cutoff, _EPSILON))
            total_weight = np.bincount(row, cosines[row, col], len(cosines))
            weighted_sum = np.bincount(
                row, cosines[row, col] * self.labels[col], len(cosines)
            )
            np.divide(
                weighted_sum,
                total_weight,
                scores[start : start + len(cosines)],
                where=total_weight > 0,
            )
        # Round because floating-point error in matrix products can vary with the block shape.
        return scores.round(9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 32,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit the model on the documents that ``labels`` marks as 1 (good) or 0 (bad).

    At most ``max_examples`` documents are sampled by id hash, which bounds both training memory
    (2 KB per example) and the broadcast model size. Null ids and other label values are ignored,
    conflicting labels are averaged, and duplicate ids keep the first text in sort order.
    """
    texts_df = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sampled_labels_df = (
        labels.select(
            F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts_df.select("id").distinct(), "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    training_df = (
        texts_df.join(broadcast(sampled_labels_df), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    packed_weights = apply_bytes_udf(
        docs.sparkSession, "text", _pack_term_weights, "binary"
    )
    rows = sorted(
        training_df.select("id", "label", packed_weights.alias("terms")).collect()
    )
    terms = np.frombuffer(b"".join(row.terms for row in rows), np.float16).reshape(
        -1, _NUM_TERMS
    )
    terms = terms.astype(np.float32)
    # Compute the term matrix's right singular vectors from its much smaller Gram matrix.
    eigenvalues, axes = np.linalg.eigh((terms.T @ terms).astype(np.float64))
    axes = axes[:, eigenvalues > 1e-6 * eigenvalues[-1]][:, -dimensions:]
    return QualityModel(
        axes, _l2_normalize(terms @ axes), np.array([row.label for row in rows])
    )


def score_quality(
    docs: DataFrame, model: QualityModel, num_neighbours: int = 7, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= QUALITY_THRESHOLD``, else 0).

    The score depends only on the full text, so duplicates score the same. Examples tied with the
    k-th neighbour are included. A text with no similar example, such as a null or blank one, gets
    the mean training label; a model without examples accepts everything. Every row is returned,
    and other columns pass through unless they share an output column's name.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.BinaryArray) -> pa.Array:
        return pa.array(
            model_bc.value.vote(
                compute_term_weights(decode_strings(texts)), num_neighbours
            )
        )

    scored_df = docs.withColumn(
        "score", apply_bytes_udf(docs.sparkSession, text, score_batch, "double")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def compute_term_weights(texts: list[str]) -> np.ndarray:
    """Return one row per text: the square root of each term's relative frequency in its group.

    This gives every feature group equal weight in cosine similarity, regardless of text length.
    """
    tokens = tokenize(texts)
    shapes = 2 * tokens.form + tokens.is_glued
    prev_shapes = np.where(tokens.opens_line, 2 * NUM_FORMS, np.roll(shapes, 1))

    def count_terms(terms: np.ndarray, num_buckets: int) -> np.ndarray:
        flat_indices = tokens.text * num_buckets + terms % num_buckets
        return np.bincount(flat_indices, minlength=len(texts) * num_buckets).reshape(
            -1, num_buckets
        )

    group_counts = [
        count_terms((tokens.word_hash >> 32).view(np.int64), _NUM_WORD_TERMS),
        count_terms(prev_shapes * 2 * NUM_FORMS + shapes, _NUM_FORM_TERMS),
        count_terms(
            np.minimum(tokens.end - tokens.start, _NUM_LENGTH_TERMS), _NUM_LENGTH_TERMS
        ),
        *(_count_new_and_repeated_ngrams(tokens, len(texts), n) for n in _NGRAM_SIZES),
    ]
    return np.sqrt(
        np.hstack(
            [counts / counts.sum(1, keepdims=True).clip(1) for counts in group_counts]
        )
    )


def _count_new_and_repeated_ngrams(tokens: Tokens, texts: int, n: int) -> np.ndarray:
    """Count the first occurrences and the repeats of n-grams in each text."""
    num_ngrams = max(len(tokens.text) - n + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for i in range(n):
        ngram_hashes = (
            ngram_hashes + tokens.word_hash[i : i + num_ngrams]
        ) * _HASH_MULTIPLIER
    # Pack the text index into the high bits so a single sort groups each text's repeated n-grams.
    hash_bits = 64 - texts.bit_length()
    keys = (
        tokens.text[:num_ngrams].view(np.uint64) << hash_bits
        | ngram_hashes >> texts.bit_length()
    )
    keys = np.sort(keys[tokens.text[:num_ngrams] == tokens.text[n - 1 :]])
    flat_indices = 2 * (keys >> hash_bits).view(np.int64)
    flat_indices[1:] += keys[1:] == keys[:-1]
    return np.bincount(flat_indices, minlength=2 * texts).reshape(-1, 2)


def _pack_term_weights(texts: pa.BinaryArray) -> pa.BinaryArray:
    weights = compute_term_weights(decode_strings(texts)).astype(np.float16)
    return from_byte_buffers(
        np.arange(len(texts) + 1) * weights[0].nbytes, weights.ravel()
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(_EPSILON)
