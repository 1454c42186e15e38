"""Stock price quality checks: outlier ticks and day-over-day discontinuities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quoteloom.analytics.closes import closes_with_reconciliation
from quoteloom.assets import STOCKS
from quoteloom.functions.numeric import array_median
from quoteloom.operators.neighbours import with_bounded_window_columns


def detect_spikes(
    quotes: DataFrame,
    window_radius: int = 5,
    min_neighbours: int = 4,
    tolerance: float = 0.2,
) -> DataFrame:
    """Find quotes that deviate from the median of the ``window_radius`` quotes on either side.

    ``tolerance`` is the maximum allowed deviation, as a fraction of that median.
    """

    def collect_neighbours(window: WindowSpec) -> dict[str, Column]:
        offsets = [
            offset for offset in range(-window_radius, window_radius + 1) if offset
        ]
        return {
            "around": F.array(
                *(F.lag("current_price", n).over(window) for n in offsets)
            )
        }

    prices = quotes.select(*STOCKS.key, "current_price")
    median = F.col("neighbour_median")
    return (
        with_bounded_window_columns(
            prices, ["symbol"], "fetched_at", window_radius, collect_neighbours
        )
        .withColumn("around", F.array_compact("around"))
        .select(
            *prices.columns,
            array_median(F.col("around")).alias("neighbour_median"),
            F.size("around").alias("neighbour_count"),
        )
        .filter(F.col("neighbour_count") >= min_neighbours)
        .filter(F.abs(F.col("current_price") - median) > tolerance * F.abs(median))
    )


def find_prev_close_mismatches(
    quotes: DataFrame, min_ratio: float = 0.9, max_ratio: float = 1.1
) -> DataFrame:
    """Find the days where the ratio of reported to recorded previous close is out of bounds."""
    mismatches = closes_with_reconciliation(quotes).filter(
        ~F.col("close_ratio").between(min_ratio, max_ratio)
    )
    return mismatches.select(
        "symbol",
        "market_day",
        "previous_day",
        "recorded_close",
        "reported_close",
        "close_ratio",
    )
