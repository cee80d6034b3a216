"""Price index and price elasticity models with product fixed effects."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    log,
    regr_sxx,
    regr_sxy,
    struct,
    try_divide,
    unix_date,
    when,
)

from tallyboard.functions.money import percent_of, total_revenue
from tallyboard.models.kernels import month_links
from tallyboard.operators.frames import (
    fill_zero,
    cast_decimals_to_double,
    drop_null_keys,
)
from tallyboard.operators.periods import order_month
from tallyboard.operators.totals import revenue_by
from tallyboard.session import materialize
from tallyboard.sources.tables import read_order_lines


def constant_price_trend(order_lines: DataFrame) -> DataFrame:
    """Compute a monthly price index (latest month = 100) and revenue at the latest prices.

    Log prices are fitted by least squares as a product effect plus a month effect, so a shift
    towards more expensive products is not mistaken for inflation. The product effects are
    eliminated on the executors, leaving one equation per calendar month. Months not connected to
    the latest through a chain of shared products have no index and are omitted.
    """
    is_valid = col("product_code").isNotNull() & (col("price_each") > 0)
    product_months = materialize(
        drop_null_keys(order_lines, "order_date")
        .groupBy(when(is_valid, col("product_code")).alias("article"), order_month())
        .agg(
            count("*").alias("rows"),
            F.sum(log("price_each")).alias("logs"),
            total_revenue().alias("revenue"),
        )
    )
    price_index = order_lines.sparkSession.createDataFrame(
        _fit_price_index(drop_null_keys(product_months, "article"))
    )
    monthly = price_index.join(fill_zero(revenue_by(product_months, "month")), "month")
    return monthly.withColumn("constant_revenue", percent_of("revenue", "price_index"))


def price_elasticity(order_lines: DataFrame) -> DataFrame:
    """Regress log quantity on log price for each product line, with an intercept per product.

    The elasticity is the slope. It is null if no product in the line sold at two different prices.
    """
    keys = ["product_line", "product_code"]
    valid_lines = drop_null_keys(order_lines, *keys).where(
        "quantity_ordered > 0 and price_each > 0"
    )
    log_values = valid_lines.select(
        *keys, log("price_each").alias("x"), log("quantity_ordered").alias("y")
    )
    # Compare min and max, as floating-point error gives even equal prices a nonzero variance.
    price_varies = F.min("x") < F.max("x")
    product_stats = log_values.groupBy(*keys).agg(
        count("*").alias("rows"),
        when(price_varies, regr_sxy("y", "x")).alias("xy"),
        when(price_varies, regr_sxx("y", "x")).alias("xx"),
    )
    return product_stats.groupBy("product_line").agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("codes"),
        F.round(try_divide(F.sum("xy"), F.sum("xx")), 6).alias("elasticity"),
    )


def _fit_price_index(product_months: DataFrame) -> pa.Table:
    epoch_day = unix_date("month")
    months = np.sort(
        [row[0] for row in product_months.select(epoch_day).distinct().collect()]
    ).astype("int32")
    history = collect_list(struct(epoch_day.alias("months"), "rows", "logs"))
    product_histories = product_months.groupBy("article").agg(history.alias("history"))
    equations = (
        product_histories.select("history.months", "history.rows", "history.logs")
        .mapInPandas(
            partial(month_links, months), "i long, j long, weight double, excess double"
        )
        .groupBy("i", "j")
        .sum("weight", "excess")
        .toArrow()
    )
    is_connected, effects = _solve_month_effects(
        len(months), [column.to_numpy() for column in equations]
    )
    month_starts = pa.array(months[is_connected]).cast(pa.date32())
    return pa.table(
        {"month": month_starts, "price_index": 100 * np.exp(effects[is_connected])}
    )


def _solve_month_effects(
    num_months: int, equations: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of months connected to the last month, and month effects relative to it."""
    i, j, weights, residual_sums = equations
    adjacency = np.zeros((num_months, num_months))
    adjacency[i, j] = weights

    is_base = np.arange(num_months) == num_months - 1
    is_connected, frontier = is_base.copy(), is_base
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~is_connected
        is_connected |= frontier

    is_free = is_connected & ~is_base
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    effects = np.zeros(num_months)
    effects[is_free] = np.linalg.solve(
        laplacian[is_free][:, is_free],
        np.bincount(i, residual_sums, num_months)[is_free],
    )
    return is_connected, effects


def constant_price_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly price index and monthly revenue at the latest prices."""
    return cast_decimals_to_double(
        constant_price_trend(read_order_lines(spark, data_dir))
    )


def price_elasticity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price elasticity of demand for each product line."""
    return price_elasticity(read_order_lines(spark, data_dir))
