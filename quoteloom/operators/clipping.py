"""Sigma clipping: per-key mean and variance after iterative outlier removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.keyed import union_all
from quoteloom.operators.moments import combine_moments, mean_price, price_moments
from quoteloom.operators.salting import broadcast_or_salted_join
from quoteloom.session import materialize

# If nine of ten prices are equal, the tenth is exactly three standard deviations from the mean.
# Rounding error must not push it over the threshold.
_ROUNDING_TOLERANCE = 1 + 1e-12


def clip_outliers(
    df: DataFrame, key: str, price_col: str, num_stddevs: float, max_passes: int
) -> DataFrame:
    """Return per-key moments of the retained prices, with ``dropped_count`` and ``passes``.

    Each pass drops prices more than ``num_stddevs`` standard deviations from the mean of those
    remaining. Retained prices always form a range, so the state between passes is one row per key.
    The input is read once: each pass scans only the distinct prices per key and their counts.
    """

    def is_outlier(value: Column) -> Column:
        threshold = num_stddevs * _ROUNDING_TOLERANCE * F.sqrt("price_variance")
        return F.abs(value - mean_price()) > threshold

    def compute_moments(inliers: DataFrame, pass_number: int) -> DataFrame:
        # Group prices by frequency: repeating every price equally leaves the variance unchanged.
        partial_moments = inliers.groupBy(key, "copies").agg(*price_moments(price_col))
        totals = {
            total: F.col(total) * F.col("copies")
            for total in ("quote_count", "price_sum")
        }
        weighted = partial_moments.withColumns(totals)
        stats = combine_moments(weighted, [key], F.lit(pass_number).alias("passes"))
        return materialize(stats, "clipping")

    low, high = F.col("price_min"), F.col("price_max")
    price_counts = materialize(
        df.groupBy(key, price_col).agg(F.count("*").alias("copies")), "prices"
    )
    history = [compute_moments(price_counts, 0)]
    for pass_number in range(1, max_passes + 1):
        unconverged = history[-1].filter(is_outlier(low) | is_outlier(high))
        key_count = unconverged.count()
        if not key_count:
            break
        joined = broadcast_or_salted_join(
            price_counts, unconverged, [key], price_col, key_count
        )
        inliers = joined.filter(
            F.col(price_col).between(low, high) & ~is_outlier(F.col(price_col))
        )
        history.append(compute_moments(inliers, pass_number))

    final_stats = F.max_by(F.struct(*history[0].drop(key).columns), "passes")
    dropped_count = F.max("quote_count") - F.min("quote_count")
    summary = (
        union_all(history)
        .groupBy(key)
        .agg(final_stats.alias("final"), dropped_count.alias("dropped_count"))
    )
    return summary.select(key, "final.*", "dropped_count")
