"""Line deduplication by distinct site count: a line that appears on many sites is boilerplate.

A HyperLogLog sketch of the sites is kept per line hash. Sketches merge in the partial aggregation,
so even a line that appears on every page costs each task one row of bounded size. Only lines whose
estimate is within the error margin of the threshold are counted exactly. Only built-in Spark
functions are used; no Python runs in tasks.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    octet_length,
    posexplode_outer,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyboard.functions.columns import let, unique_column_name
from tallyboard.operators.joins import HotKeys, lookup_join
from tallyboard.session import materialize

# An estimate is trusted if it is this many standard errors, plus one site, from the threshold.
_SKETCH_ERROR_SIGMAS = 6
_TRIM_CHARS = " \t\r"


def remove_cross_site_lines(
    docs: DataFrame,
    min_sites: int = 5,
    site: str = "source",
    text: str = "text",
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove every occurrence of the lines found on ``min_sites`` or more distinct sites.

    Rewrites ``text`` and adds ``n_removed``, the number of lines removed. Lines are split on
    ``\\n`` and compared after trimming spaces, tabs and carriage returns; retained lines keep their
    bytes and order. Blank lines are always retained, and repeats within one site count only once.

    Every row is returned, including duplicates, and empty input gives empty output. Null text
    stays null, text with only boilerplate becomes empty, and long texts are not truncated. A null
    site is not counted, but its rows are still cleaned. Other columns pass through, except that an
    existing ``n_removed`` is overwritten.
    """
    occurrences = materialize(_explode_line_occurrences(docs, site, text))
    hot_keys = HotKeys(occurrences, ["line_hash"])
    boilerplate = _find_frequent_lines(
        occurrences, hot_keys, min_sites, sketch_bits
    ).select("line_hash")

    join_key, positions_col = (
        unique_column_name(name, docs.columns) for name in ("text_key", "_places")
    )
    deletions = materialize(
        lookup_join(occurrences, boilerplate, ["line_hash"], "left_semi", hot_keys)
        .groupBy(col("text_key").alias(join_key))
        .agg(collect_set("place").alias(positions_col))
    )
    hot_text_keys = HotKeys(
        occurrences.filter("place = 0").select(col("text_key").alias(join_key)),
        [join_key],
    )
    joined = lookup_join(
        docs.withColumn(join_key, _text_key(text)),
        deletions,
        [join_key],
        "left",
        hot_text_keys,
    )
    filtered_text = let(
        split(text, "\n"), lambda lines: join_lines_without(lines, col(positions_col))
    )
    cleaned_text = when(col(positions_col).isNull(), col(text)).otherwise(filtered_text)
    n_removed = zeroifnull(array_size(positions_col)).cast("long")
    return joined.withColumns({text: cleaned_text, "n_removed": n_removed}).drop(
        join_key, positions_col
    )


def find_cross_site_lines(
    docs: DataFrame,
    min_sites: int = 5,
    site: str = "source",
    text: str = "text",
    sketch_bits: int = 12,
) -> DataFrame:
    """Return ``line_hash, n_sites, is_exact`` for the lines ``remove_cross_site_lines`` removes."""
    occurrences = materialize(_explode_line_occurrences(docs, site, text))
    return _find_frequent_lines(
        occurrences, HotKeys(occurrences, ["line_hash"]), min_sites, sketch_bits
    )


def join_lines_without(lines: Column, positions: Column) -> Column:
    """Join ``lines`` with newlines, skipping those at ``positions``, in linear time."""
    retained_positions = array_except(transform(lines, lambda _, pos: pos), positions)
    return concat_ws("\n", transform(retained_positions, lambda pos: get(lines, pos)))


def _explode_line_occurrences(docs: DataFrame, site: str, text: str) -> DataFrame:
    """Return ``text_key, site, place, line_hash`` for each non-blank line.

    Every document emits a row with ``place = 0``, with a null hash if that line is blank, so that
    a large number of empty texts is detected as a hot key like any other.
    """
    keyed = docs.select(
        _text_key(text).alias("text_key"),
        col(site).alias("site"),
        split(coalesce(text, lit("")), "\n").alias("lines"),
    )
    lines = keyed.select(
        "text_key", "site", posexplode_outer("lines").alias("place", "line")
    )
    line = btrim("line", lit(_TRIM_CHARS))
    filtered = lines.filter((line != "") | (col("place") == 0))
    return filtered.withColumn("line_hash", when(line != "", xxhash64(line))).drop(
        "line"
    )


def _find_frequent_lines(
    occurrences: DataFrame, hot_keys: HotKeys, min_sites: int, sketch_bits: int
) -> DataFrame:
    line_sites = occurrences.select("line_hash", "site").dropna()
    error_margin = 1 + min_sites * _SKETCH_ERROR_SIGMAS * 1.04 / math.sqrt(
        2**sketch_bits
    )
    sketch = hll_sketch_agg(xxhash64("site"), sketch_bits)
    # The exact count safely prunes most lines: a line cannot have more sites than occurrences.
    estimates = materialize(
        line_sites.groupBy("line_hash")
        .agg(
            hll_sketch_estimate(sketch).alias("n_sites"), count("*").alias("sightings")
        )
        .filter(
            (col("n_sites") >= min_sites - error_margin)
            & (col("sightings") >= min_sites)
        )
        .drop("sightings")
    )
    is_confident = col("n_sites") > min_sites + error_margin
    borderline = estimates.filter(~is_confident).select("line_hash")
    exact_counts = (
        lookup_join(line_sites, borderline, ["line_hash"], "left_semi", hot_keys)
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("is_exact"))
        .filter(col("n_sites") >= min_sites)
    )
    approx_counts = estimates.filter(is_confident).withColumn("is_exact", lit(False))
    return materialize(exact_counts.unionByName(approx_counts))


def _text_key(text: str) -> Column:
    return struct(xxhash64(text).alias("hash"), octet_length(text).alias("size"))
