"""Builders for small test corpora. All texts, names, numbers and vectors are synthetic."""

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

_SYLLABLES = "ba ke li mo nu ra se ti vo zu än é ño".split()
_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u2003\u3000\u0301.,'!$7é×ßЖ紙😀²",
    *("  ", " ", " ", "'s", "'ll", "the", "The", "aaaa", "2024", "<|endoftext|>"),
]


def prose(seed: object, words: int = 120) -> str:
    """Generate a single line of sentences made of synthetic words."""
    rng, sentences = random.Random(seed), []
    for start in range(0, words, 8):
        positions = range(min(8, words - start))
        sentence = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in positions
        ]
        sentences.append(" ".join(sentence).capitalize() + ".")
    return " ".join(sentences)


def junk(seed: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    words = prose(seed).split()
    return ["!! ".join(words).upper(), "### ".join(words), f"{words[1]} " * 90][
        seed % 3
    ]


def tricky_text(seed: int) -> str:
    """Generate tokenizer edge cases by mixing whitespace, symbols and Unicode scripts."""
    rng = random.Random(seed)
    return "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randint(0, 25)))


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    padded = [(*record, "site")[:3] for record in records]
    df = spark.createDataFrame(
        padded, "doc_id long, text string, source string"
    ).coalesce(2)
    n_chars = length("text").cast("long").alias("n_chars")
    return df.select("doc_id", "text", lit("en").alias("lang"), "source", n_chars)


def pages(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a pages DataFrame from ``(page_id, url, html)`` tuples."""
    return spark.createDataFrame(
        list(records), "page_id long, url string, html string"
    ).coalesce(2)


def embeddings(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build an embeddings DataFrame from ``(vec_id, embedding)`` tuples."""
    rows = [
        (vec_id, vec.tolist() if isinstance(vec, np.ndarray) else vec)
        for vec_id, vec in records
    ]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(
        2
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to ``"kept"`` whose names may collide with an operator's own columns."""
    return df.withColumns({name: lit("kept") for name in (*names, "_salt", "odd.name")})
