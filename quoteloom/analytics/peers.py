"""Stock peers and clusters based on the correlation of daily returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.components import find_connected_components
from quoteloom.operators.correlation import (
    collect_series,
    find_spanning_edges,
    find_top_correlated_peers,
)
from quoteloom.operators.salting import salted_join
from quoteloom.session import materialize

MIN_COMMON_DAYS = 20


def most_correlated_peers(
    returns: DataFrame, count: int = 5, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Return each stock's top ``count`` peers by signed correlation."""
    return find_top_correlated_peers(
        _return_series(returns, min_days), count, min_days
    ).select(
        F.col("name").alias("symbol"), "place", "peer", "correlation", "common_days"
    )


def correlation_groups(
    returns: DataFrame, threshold: float = 0.7, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Find connected components of highly correlated stocks, labelled by their smallest symbol."""
    series = _return_series(returns, min_days)
    components = find_connected_components(
        find_spanning_edges(series, threshold, min_days)
    )
    sizes = components.groupBy(F.col("root").alias("group_name")).agg(
        F.count("*").alias("others")
    )
    members = series.join(components, F.col("name") == F.col("node"), "left").select(
        F.col("name").alias("symbol"), F.coalesce("root", "name").alias("group_name")
    )
    return salted_join(members, sizes, ["group_name"], "symbol", "left").select(
        "symbol", "group_name", (F.coalesce("others", F.lit(0)) + 1).alias("group_size")
    )


def _return_series(returns: DataFrame, min_days: int) -> DataFrame:
    series = collect_series(returns, "symbol", "market_day", "daily_return")
    return materialize(series.filter(F.size("values") >= min_days), "return-series")
