"""Helpers for writing column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def column_named(name: str) -> Column:
    """Reference a top-level column, quoting its name so dots and backticks are literal."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Return a temporary column name that is not in ``existing_names``, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once to avoid recomputation in Spark lambdas."""
    return transform(array(value), body)[0]
