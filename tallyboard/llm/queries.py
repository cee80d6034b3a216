"""Queries that run the corpus operators on a data directory's tables with production settings.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``. Vocabulary files
are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    substring_index,
    transform,
    when,
)

from tallyboard.llm import warc
from tallyboard.llm.bit_slices import build_bit_sliced_index, top_k_by_inner_product
from tallyboard.llm.boilerplate import remove_cross_site_lines
from tallyboard.llm.bpe import round_trip, token_count
from tallyboard.llm.main_text import extract_main_text
from tallyboard.llm.neighbour_graph import build_neighbour_graph, search_graph
from tallyboard.llm.packing import tokenize_and_chunk, pack_chunks
from tallyboard.llm.pii import find_personal_data, train_tagger
from tallyboard.llm.pii_examples import generate_synthetic_examples
from tallyboard.llm.pii_patterns import PATTERN_KINDS
from tallyboard.llm.quality import QualityModel, fit_quality_model, score_quality
from tallyboard.llm.simhash import near_duplicate_groups
from tallyboard.session import scratch_folder
from tallyboard.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Flag a deterministic third of the ids as held out from training for evaluation."""
    return (crc32(col(doc_id).cast("string").cast("binary")) % 3).eqNullSafe(1)


def fit_quality_model_from_dir(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on a data directory's labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def archive_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and summarise each record read back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    streams = warc.write_archives(pages, scratch_folder(spark, "streams"))
    records = warc.read_records(
        warc.normalise_archives(streams, scratch_folder(spark, "archives"))
    )
    # Responses get size and digest from the payload; revisits have none, so use the declared values.
    is_response = col("record_type") == "response"
    size = when(is_response, octet_length("payload")).otherwise(col("stated_bytes"))
    stated_digest = substring_index("stated_digest", ":", -1)
    digest = when(is_response, sha2("payload", 256)).otherwise(stated_digest)
    return records.select(
        warc.extract_page_id("record_id").alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts, a digest of the matches, and all PII spans."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tagged_df = find_personal_data(
        documents, train_tagger(generate_synthetic_examples(spark))
    )
    matches = F.filter("spans", lambda span: span.by_pattern)

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(matches, lambda span: span.kind == kind)).cast("long")

    return tagged_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def main_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def nearest_neighbours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each vector whose id is a multiple of 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_graph(
        build_neighbour_graph(vectors), vectors.filter(col("vec_id") % 50 == 0)
    )


def cross_site_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    cleaned_df = remove_cross_site_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned_df.select("doc_id", "source", "text", "n_removed")


def byte_pair_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded_df = round_trip(
        read_corpus_table(spark, data_dir, "documents"), vocabulary_path(RANKS_FILE)
    )
    return encoded_df.select(
        "doc_id",
        token_count().alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's checksum and position in the packed training sequences."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(documents, vocabulary_path(TOKENIZER_FILE))
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def quality_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_quality(documents, fit_quality_model_from_dir(spark, data_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def top_inner_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten quantised inner products for each vector whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return top_k_by_inner_product(build_bit_sliced_index(vectors), queries)
