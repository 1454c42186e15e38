"""Risk profiles: k-means clusters of stocks by the mean and volatility of their daily returns."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.columns import with_column_once
from quoteloom.functions.numeric import array_mean
from quoteloom.session import materialize

_FEATURE_COLUMNS = ("mean_return", "return_volatility")
_NUM_INITIALIZATIONS = 10
_OVERFLOW_SENTINEL = 1e6


def cluster_risk_profiles(
    returns: DataFrame, num_clusters: int = 4, min_days: int = 12
) -> DataFrame:
    """Return each stock's two features and ``cluster_id``, numbered by ascending volatility.

    Fewer than ``num_clusters`` are returned only if there are too few distinct feature vectors.
    """
    stocks = materialize(_compute_features(returns, min_days), "risk-measures")
    points = _with_standardized_features(stocks)
    num_clusters = points.select("point").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return stocks.withColumn("cluster_id", F.lit(0))

    points = points.withColumn("features", array_to_vector("point"))
    mean = F.col("point")[0]
    volatility = F.col("point")[1]
    for seed in range(_NUM_INITIALIZATIONS):
        # In rare cases k-means leaves a cluster empty, so retry with a different seed.
        kmeans = KMeans(
            k=num_clusters, initSteps=num_clusters, maxIter=200, tol=1e-9, seed=seed
        )
        assigned = kmeans.fit(points).transform(points)
        centroids = (
            assigned.groupBy("prediction").agg(F.avg(volatility), F.avg(mean)).collect()
        )
        if len(centroids) == num_clusters:
            break
    else:
        raise RuntimeError(
            f"k-means left a cluster empty in each of {_NUM_INITIALIZATIONS} starts"
        )
    ids_by_volatility = [
        row.prediction for row in sorted(centroids, key=lambda row: row[1:])
    ]
    cluster_id = F.array_position(F.lit(ids_by_volatility), F.col("prediction")) - 1
    return assigned.select(*stocks.columns, cluster_id.cast("int").alias("cluster_id"))


def _compute_features(returns: DataFrame, min_days: int) -> DataFrame:
    """Compute the mean return and volatility of each stock with at least ``min_days`` returns.

    Values are summed in sorted order so that stocks with equal returns get bit-identical features.
    """
    series = returns.groupBy("symbol").agg(
        F.sort_array(F.collect_list("daily_return")).alias("days")
    )
    series = series.filter(F.size("days") >= min_days)
    squared_deviations = F.transform("days", lambda x: (x - F.col("mean_return")) ** 2)
    return with_column_once(series, "mean_return", array_mean(F.col("days"))).select(
        "symbol",
        "mean_return",
        F.sqrt(array_mean(squared_deviations)).alias("return_volatility"),
    )


def _with_standardized_features(stocks: DataFrame) -> DataFrame:
    """Add ``point``, an array of feature z-scores, using 0 for constant features."""
    features = _max_abs_scale(stocks)
    feature_stats = stocks.select(
        *(F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c)) for c in features)
    ).first()
    z_scores = [
        (feature - mean) / stddev if varies and stddev else F.lit(0.0)
        for feature, (mean, stddev, varies) in zip(features, feature_stats)
    ]
    return stocks.withColumn("point", F.array(*z_scores))


def _max_abs_scale(stocks: DataFrame) -> list[Column]:
    """Divide each feature by its largest finite absolute value so squaring it cannot overflow.

    Values that already overflowed are capped at a sentinel far larger than any scaled value.
    """
    max_abs_exprs = [
        F.max(F.when(F.abs(feature) < math.inf, F.abs(feature)))
        for feature in _FEATURE_COLUMNS
    ]
    return [
        F.least(F.col(feature) / (max_abs or 1.0), F.lit(_OVERFLOW_SENTINEL))
        for feature, max_abs in zip(
            _FEATURE_COLUMNS, stocks.select(*max_abs_exprs).first()
        )
    ]
