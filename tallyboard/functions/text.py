"""Text normalization helpers for matching user-entered names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pandas_udf, trim

from tallyboard.functions.columns import ColumnOrName


def is_blank(text: ColumnOrName) -> Column:
    """Test whether text is null, empty or only spaces. The result is never null."""
    return coalesce(trim(text), lit("")) == ""


def normalize_spelling(text: ColumnOrName) -> Column:
    """Apply NFD normalization, strip combining marks and lowercase. Whitespace is preserved.

    This uses a pandas UDF because Spark has no Unicode decomposition, and its accent-insensitive
    collations also equate distinct letters (such as U+00F8, o with stroke, and ``o``). Apply it
    to distinct names rather than to every row.
    """

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def normalize_name(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name)
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        ).lower()

    @pandas_udf("string")
    def normalize_names_udf(names: pd.Series) -> pd.Series:
        return names.map(normalize_name, na_action="ignore")

    return normalize_names_udf(text)
