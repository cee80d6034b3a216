"""Run user-defined SQL reports."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

# Temp views are session-scoped, so threads must not register them concurrently.
_TEMP_VIEW_LOCK = Lock()


def run_sql(
    spark: SparkSession, query: str | Path, path: bool = False, **tables: DataFrame
) -> DataFrame:
    """Run one Spark SQL query, with each DataFrame in ``tables`` registered under its keyword.

    ``query`` is the SQL text, or a file path if ``path=True``. A trailing semicolon is allowed;
    multiple statements, scripts and commands are rejected before execution.
    """
    sql_text = Path(query).read_text(encoding="utf-8-sig") if path else str(query)
    if not sql_text.strip():
        raise ValueError(
            "A report must be exactly one SQL query, but this one is empty"
        )
    with _TEMP_VIEW_LOCK, _bind_temp_views(spark, tables):
        try:
            # Validate with DESCRIBE QUERY, which accepts only a single query.
            spark.sql(f"DESCRIBE QUERY\n{sql_text}")
        except ParseException as error:
            raise ValueError(
                f"A report must be exactly one SQL query: {error}"
            ) from error
        return spark.sql(sql_text)


@contextmanager
def _bind_temp_views(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[None]:
    """Register temp views for the duration of the block, restoring any shadowed views on exit."""
    catalog = spark.catalog
    shadowed_views = {
        name: spark.table(name)
        for name in tables
        if catalog.tableExists(name) and catalog.getTable(name).isTemporary
    }
    try:
        for name, df in tables.items():
            # Dropping a view uncaches its plan, so add a no-op filter to protect the caller's cache.
            df.filter("true").createOrReplaceTempView(name)
        yield
    finally:
        for name in tables:
            if name in shadowed_views:
                shadowed_views[name].createOrReplaceTempView(name)
            else:
                catalog.dropTempView(name)
