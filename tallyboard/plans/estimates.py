"""Metrics that use bounded-size sketches to avoid a full sort or per-key aggregation."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from tallyboard.functions.money import has_positive_revenue
from tallyboard.operators.frames import cast_decimals_to_double, drop_null_keys
from tallyboard.operators.periods import order_month
from tallyboard.operators.totals import revenue_by, sale_by
from tallyboard.session import materialize
from tallyboard.sources.tables import read_order_lines

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_NUM_BUCKETS = 1 << 16


def order_value_quantiles(lines_df: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the median and upper percentiles of order value per territory and month.

    Each estimate is an actual order value, with a relative rank error of at most ``1 / accuracy``.
    """
    orders_df = sale_by(
        drop_null_keys(lines_df, "order_id", "order_date"),
        "territory",
        order_month(),
        "order_id",
    )
    probabilities = list(ORDER_VALUE_QUANTILES.values())
    quantiles = percentile_approx(col("sale").cast("double"), probabilities, accuracy)
    return orders_df.groupBy("territory", "month").agg(
        count("*").alias("order_count"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(ORDER_VALUE_QUANTILES)
        ],
    )


def top_buyers(lines_df: DataFrame, min_share: Decimal = Decimal("0.001")) -> DataFrame:
    """Return (account, product line) pairs with at least ``min_share`` of gross revenue.

    Aggregating every pair would shuffle most of the table, so the first pass sums revenue into a
    fixed number of hash buckets. A pair's revenue cannot exceed its bucket's, and at most
    ``1 / min_share`` buckets can reach the threshold. The second pass aggregates only the few
    candidate pairs in those buckets, finding the heavy hitters with no false negatives.
    """
    keys = ["account_id", "product_line"]
    gross_df = drop_null_keys(lines_df, *keys).filter(has_positive_revenue())
    hashed_df = gross_df.withColumn("bucket", pmod(xxhash64(*keys), lit(_NUM_BUCKETS)))
    buckets_df = materialize(revenue_by(hashed_df, "bucket"))
    total_gross = buckets_df.agg(F.sum("revenue")).scalar()
    meets_threshold = col("revenue") >= total_gross * min_share

    candidates_df = hashed_df.join(
        broadcast(buckets_df.filter(meets_threshold)), "bucket", "left_semi"
    )
    heavy_hitters_df = revenue_by(candidates_df, *keys).filter(meets_threshold)
    return heavy_hitters_df.select(
        *keys, col("revenue").alias("gross_estimate"), total_gross.alias("total_gross")
    )


def approx_order_value_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate order value percentiles for each territory and month."""
    return order_value_quantiles(read_order_lines(spark, data_dir))


def approx_top_buyers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (account, product line) pairs with at least 0.1% of gross revenue."""
    return cast_decimals_to_double(top_buyers(read_order_lines(spark, data_dir)))
