"""Customer segmentation with k-means, as an alternative to fixed quartiles."""

import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import nan_to_null
from tillworks.operators.quartiles import MEASURES
from tillworks.workspace import materialize, materialize_and_count

NUM_CLUSTERS = 4
MAX_ITERATIONS = 100
# Convergence threshold for centroid movement, in standard deviations.
TOLERANCE = 0.005
MAX_STARTS = 10

_FEATURE_COLUMNS = [f"{name}_axis" for name in MEASURES]


def cluster_customers(
    measures: DataFrame, k: int = NUM_CLUSTERS, seed: int = 42
) -> DataFrame:
    """Add ``cluster``, numbered from 0 by ascending mean spend, and ``distance`` to its centroid.

    The measures are heavily skewed, so they are log-transformed and standardised. Customers with
    a null recency are excluded.
    """
    labelled = materialize(
        _assign_clusters(
            _with_scaled_features(measures.dropna(subset=["recency"])), k, seed
        )
    )
    centroids = labelled.groupBy("label").agg(
        F.avg("monetary").alias("mean_spend"),
        *(F.avg(c).alias(f"mean_{c}") for c in _FEATURE_COLUMNS),
    )
    spend_window = Window.orderBy("mean_spend", "label")
    clusters = centroids.withColumn("cluster", F.row_number().over(spend_window) - 1)
    distance = F.sqrt(
        sum((F.col(c) - F.col(f"mean_{c}")) ** 2 for c in _FEATURE_COLUMNS)
    )
    # There is one row per cluster, so at most k rows are broadcast.
    return labelled.join(F.broadcast(clusters), "label").select(
        *measures.columns, "cluster", distance.alias("distance")
    )


def _finite_log(measure: str) -> Column:
    """Return ``ln(1 + max(x, 0))``, clamped so an infinite value cannot corrupt every distance."""
    non_negative = F.greatest(nan_to_null(F.col(measure)), F.lit(0))
    return F.log1p(F.least(non_negative, F.lit(sys.float_info.max)))


def _with_scaled_features(measures: DataFrame) -> DataFrame:
    log_features = {
        feature: _finite_log(name) for feature, name in zip(_FEATURE_COLUMNS, MEASURES)
    }
    feature_stats = measures.agg(
        *(
            F.array(F.avg(expr), F.when(F.min(expr) < F.max(expr), F.stddev_pop(expr)))
            for expr in log_features.values()
        )
    ).first()
    return measures.withColumns(
        {
            feature: (expr - mean) / stddev if stddev else F.lit(0.0)
            for (feature, expr), (mean, stddev) in zip(
                log_features.items(), feature_stats
            )
        }
    )


def _assign_clusters(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Add a cluster ``label``, giving ``k`` non-empty clusters if enough points are distinct."""
    weighted_points = points.groupBy(*_FEATURE_COLUMNS).agg(
        F.count("*").alias("weight")
    )
    distinct_points, num_distinct = materialize_and_count(weighted_points)
    if num_distinct <= k:
        unique_label = (
            F.row_number().over(Window.orderBy(*_FEATURE_COLUMNS)).alias("label")
        )
        return points.join(
            distinct_points.select(*_FEATURE_COLUMNS, unique_label), _FEATURE_COLUMNS
        )

    features = array_to_vector(F.array(*_FEATURE_COLUMNS))
    kmeans = KMeans(
        k=k,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        weightCol="weight",
        predictionCol="label",
    )
    for attempt in range(MAX_STARTS):
        model = kmeans.setSeed(seed + attempt).fit(
            distinct_points.withColumn("features", features)
        )
        if all(model.summary.clusterSizes):
            return model.transform(points.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(f"k-means left a cluster empty in each of {MAX_STARTS} starts")
