"""Compact approximations of the fact table: a weighted sample and HyperLogLog buyer sketches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallyboard.functions.money import or_zero, total_revenue
from tallyboard.operators.frames import union_by_name, drop_null_keys
from tallyboard.operators.joins import lookup_join
from tallyboard.operators.periods import (
    CURRENT,
    HISTORY,
    RECENT_BLOCK,
    TRAILING,
    Anchor,
    filter_history,
    order_month,
)
from tallyboard.session import materialize, scratch_folder
from tallyboard.sources.folders import publish_table
from tallyboard.sources.tables import read_order_lines

REPORT_PERIODS = {
    "current": CURRENT,
    "recent": RECENT_BLOCK,
    "trailing": TRAILING,
    "history": HISTORY,
}

# 2^14 registers: at most 16 KB per sketch, and a standard error below 1%.
_SKETCH_BITS = 14
# Enough for the default margin to grow until it covers every row.
_MAX_MARGIN_EXPANSIONS = 12


def file_row_id() -> Column:
    """Return an ID that distinguishes duplicate Parquet order lines, independent of file names."""
    return struct("line_id", "_metadata.file_size", "_metadata.row_index")


def draw_stratified_sample(
    lines: DataFrame,
    row_id: Column,
    seed: int = 0,
    one_in: int = 100,
    min_rows: int = 100,
    margin: float = 8.0,
) -> DataFrame:
    """Sample exactly one in ``one_in`` rows per product line, at least ``min_rows`` if available.

    Each row gets a random key hashed from ``row_id`` and ``seed``, and the lowest keys are
    selected; ``weight`` is the number of rows that a sampled row represents. The selection
    threshold is known to within ``margin`` standard deviations, so only the rows near it are
    sorted rather than the whole stratum. The margin is widened if it proves too narrow.
    """
    random_key = shiftrightunsigned(xxhash64(row_id, lit(seed)), 1) / 2.0**63
    # A struct makes the join key null-safe, so a null product line forms its own stratum.
    stratum = struct("product_line")
    size = col("stratum_size")
    quota = col("quota")
    quotas = materialize(
        lines.groupBy("product_line")
        .agg(stratum.alias("stratum"), count("*").alias("stratum_size"))
        .drop("product_line")
        .withColumn("quota", least(size, greatest(ceil(size / one_in), lit(min_rows))))
    )
    population = lines.withColumns({"ticket": random_key, "stratum": stratum})
    population = lookup_join(population, quotas, ["stratum"])
    candidates, remaining_quotas = _select_sample_candidates(
        population, quotas.count(), margin
    )

    borderline = candidates.filter(~col("is_sure")).join(remaining_quotas, "stratum")
    rank = row_number().over(Window.partitionBy("stratum").orderBy("ticket"))
    accepted = borderline.withColumn("turn", rank).filter(
        col("turn") <= col("open_places")
    )
    sample = union_by_name([candidates.filter("is_sure"), accepted])
    return sample.select(*lines.columns, "stratum_size", (size / quota).alias("weight"))


def estimate_sales(sample: DataFrame) -> DataFrame:
    """Estimate each product line's revenue from the output of ``draw_stratified_sample``."""
    return sample.groupBy("product_line").agg(
        F.max("stratum_size").alias("row_count"),
        count("*").alias("sample_count"),
        (or_zero(total_revenue()) * F.max("weight")).alias("sale_estimate"),
    )


def store_buyer_sketches(lines: DataFrame, target: str) -> DataFrame:
    """Write a HyperLogLog sketch of the buyers per product line and month."""
    sketches = (
        drop_null_keys(lines, "order_date")
        .groupBy("product_line", order_month())
        .agg(
            count("account_id").alias("row_count"),
            hll_sketch_agg("account_id", _SKETCH_BITS).alias("buyers"),
        )
    )
    return publish_table(sketches, target)


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per product line and report period using only the sketches."""
    months_back = Anchor.of(sketches, "month").months_back("month")
    periods = [when(span.holds(), name) for name, span in REPORT_PERIODS.items()]
    return (
        drop_null_keys(sketches.filter(col("row_count") > 0), "product_line")
        .withColumn("months_back", months_back)
        .withColumn("period", explode(array_compact(array(*periods))))
        .groupBy("product_line", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("accounts"),
        )
    )


def _select_sample_candidates(
    population: DataFrame, num_strata: int, margin: float
) -> tuple[DataFrame, DataFrame]:
    """Return candidates with an ``is_sure`` flag, and the remaining quotas (``open_places``)."""
    quota = col("quota")
    z_score = (col("ticket") * col("stratum_size") - quota) / sqrt(quota)
    for z_limit in (margin * 4**attempt for attempt in range(_MAX_MARGIN_EXPANSIONS)):
        candidates = materialize(
            population.filter(z_score < z_limit).withColumn(
                "is_sure", z_score < -z_limit
            )
        )
        remaining_quotas = candidates.groupBy("stratum").agg(
            (first(quota) - count_if("is_sure")).alias("open_places"),
            count_if(~col("is_sure")).alias("waiting"),
        )
        if (
            remaining_quotas.filter(
                col("open_places").between(0, col("waiting"))
            ).count()
            == num_strata
        ):
            return candidates, remaining_quotas
    raise RuntimeError(
        "No sample of the exact size was found; did the rows change meanwhile?"
    )


def sampled_revenue_preview_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sample of the history rows and estimate each product line's revenue from it."""
    sample = draw_stratified_sample(
        filter_history(read_order_lines(spark, data_dir)), file_row_id()
    )
    return estimate_sales(publish_table(sample, scratch_folder(spark, "sample")))


def approx_active_accounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly buyer sketches and merge them for every report period."""
    target = scratch_folder(spark, "buyer_sketches")
    return estimate_active_accounts(
        store_buyer_sketches(read_order_lines(spark, data_dir), target)
    )
