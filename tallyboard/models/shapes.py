"""Clustering of annual revenue trends by shape, independent of scale."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    get,
    lit,
    sqrt,
    transform,
    zip_with,
)

from tallyboard.functions.money import has_positive_revenue, ratio
from tallyboard.functions.series import series_total
from tallyboard.operators.frames import cast_decimals_to_double
from tallyboard.operators.periods import COMPLETE_YEAR, Anchor, monthly_revenue
from tallyboard.operators.trends import monthly_series
from tallyboard.session import materialize
from tallyboard.sources.tables import read_sales

_SERIES_KEYS = ["product_line", "territory"]
_MAX_STARTS = 10
_MAX_STEPS = 200


def trend_shape_clusters(
    sales: DataFrame, k: int = 4, min_months: int = 6, seed: int = 0
) -> DataFrame:
    """Run k-means on product line and territory pairs with at least ``min_months`` months of sales.

    A pair's shape is the vector of monthly shares of its gross revenue in the last complete year.
    ``distance`` is the Euclidean distance from that vector to its cluster centroid. Raises
    ``RuntimeError`` if the clustering does not converge.
    """
    shapes = materialize(_build_shape_vectors(sales, min_months))
    clustered = _assign_clusters(shapes, k, seed)
    month_indices = range(len(COMPLETE_YEAR.offsets))
    mean_shape = array(*[avg(get("shape", i)) for i in month_indices])
    centroids = clustered.groupBy("cluster").agg(mean_shape.alias("centre"))
    squared_diffs = zip_with("shape", "centre", lambda share, mean: (share - mean) ** 2)
    distance = sqrt(series_total(squared_diffs, "double")).alias("distance")
    with_centroids = clustered.join(broadcast(centroids), "cluster")
    return with_centroids.select(*_SERIES_KEYS, "revenue", "cluster", distance)


def _build_shape_vectors(sales: DataFrame, min_months: int) -> DataFrame:
    anchor = Anchor.of(sales)
    monthly = monthly_revenue(
        sales.filter(has_positive_revenue()),
        *_SERIES_KEYS,
        span=COMPLETE_YEAR,
        anchor=anchor,
    )
    active_months = F.size(F.filter("series", lambda revenue: revenue > 0))
    # Whole cents are exact as doubles, so proportional series produce identical shape vectors.
    shape = transform(
        "series", lambda revenue: ratio(revenue * 100, col("revenue") * 100)
    )
    return (
        monthly_series(monthly, _SERIES_KEYS, COMPLETE_YEAR)
        .filter(active_months >= min_months)
        .withColumn("revenue", series_total("series"))
        .select(*_SERIES_KEYS, "revenue", shape.alias("shape"))
    )


def _assign_clusters(shapes: DataFrame, k: int, seed: int) -> DataFrame:
    k = min(k, shapes.select("shape").distinct().count())
    if k < 2:
        return shapes.withColumn("cluster", lit(1).cast("long"))
    features_df = shapes.withColumn("features", array_to_vector("shape"))
    # K-means occasionally leaves a cluster empty or fails to converge, so retry with a new seed.
    for attempt in range(_MAX_STARTS):
        model = KMeans(k=k, maxIter=_MAX_STEPS, seed=seed + attempt).fit(features_df)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_nonempty == k and model.summary.numIter < _MAX_STEPS:
            cluster = (col("prediction") + 1).cast("long")
            return model.transform(features_df).withColumn("cluster", cluster)
    raise RuntimeError(
        f"K-means did not settle on {k} clusters in {_MAX_STARTS} starts"
    )


def trend_shape_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four clusters of similar trends for charting."""
    return cast_decimals_to_double(trend_shape_clusters(read_sales(spark, data_dir)))
