"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last return the ``documents`` columns. See each
operator's docstring for how it handles nulls, empty or long text, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tallyboard.llm.boilerplate import remove_cross_site_lines
from tallyboard.llm.packing import tokenize_and_chunk, pack_chunks
from tallyboard.llm.pii import mask_personal_data, train_tagger
from tallyboard.llm.pii_examples import generate_synthetic_examples
from tallyboard.llm.quality import score_quality
from tallyboard.llm.queries import (
    TOKENIZER_FILE,
    fit_quality_model_from_dir,
    read_corpus_table,
    vocabulary_path,
)
from tallyboard.llm.simhash import drop_near_duplicates
from tallyboard.session import build_session, scratch_folder
from tallyboard.sources.folders import publish_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Null or blank text gets the majority class."""
    scored = score_quality(docs, fit_quality_model_from_dir(spark, sf_dir))
    return scored.filter(col("predicted") == 1).select(DOCUMENT_COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources. Rows are kept even if their text becomes empty."""
    return _recompute_n_chars(remove_cross_site_lines(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping each group's first row. Null and blank text share a group."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_bits=4
    )


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type. All rows are kept, and null text stays null."""
    return _recompute_n_chars(
        mask_personal_data(docs, train_tagger(generate_synthetic_examples(spark)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token IDs and position in a packed sequence.

    Empty text produces a single end token.
    """
    chunks = tokenize_and_chunk(docs, vocabulary_path(TOKENIZER_FILE))
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("token_ids")))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", keep_one_of_near_copies),
    ("pii", mask_private_details),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and rereading it."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = publish_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="Parquet folder for the packed pieces")
    arguments = parser.parse_args()
    publish_table(run(build_session(), arguments.data_dir), arguments.output)
