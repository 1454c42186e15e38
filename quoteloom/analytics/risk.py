"""Tick-level risk metrics: maximum drawdown and volatility with outliers removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.assets import AssetClass
from quoteloom.functions.utc import utc_date
from quoteloom.operators.clipping import clip_outliers
from quoteloom.operators.keyed import first_per_key
from quoteloom.operators.moments import mean_price, volatility_columns
from quoteloom.operators.salting import broadcast_or_salted_join
from quoteloom.session import materialize


def max_drawdowns(quotes: DataFrame, asset: AssetClass) -> DataFrame:
    """Return each asset's maximum drawdown with its peak, trough and recovery time."""
    key_col = asset.name
    time = F.col("time")
    price = F.col("price")
    series = quotes.select(
        key_col, F.col(asset.time).alias("time"), F.col(asset.price).alias("price")
    )
    series = materialize(series.filter(price > 0), "prices")
    troughs = materialize(_troughs(series, key_col), "troughs")

    drawdowns = troughs.filter(F.col("max_drawdown") > 0)
    peak_and_recovery_times = (
        broadcast_or_salted_join(series, drawdowns, [key_col], "time", troughs.count())
        .filter(price >= F.col("peak_price"))
        .groupBy(key_col)
        .agg(
            F.min(time).alias("peak_time"),
            F.min(F.when(time > F.col("trough_time"), time)).alias("recovery_time"),
        )
    )
    detail_cols = [
        "peak_time",
        "peak_price",
        "trough_time",
        "trough_price",
        "recovery_time",
    ]
    return troughs.join(peak_and_recovery_times, key_col, "left").select(
        key_col,
        "max_drawdown",
        *(
            F.when(F.col("max_drawdown") > 0, F.col(column)).alias(column)
            for column in detail_cols
        ),
    )


def clipped_volatility(
    quotes: DataFrame, asset: AssetClass, num_stddevs: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute mean and volatility per asset after iterative sigma clipping at ``num_stddevs``."""
    return clip_outliers(
        quotes, asset.name, asset.price, num_stddevs, max_passes
    ).select(
        asset.name,
        F.col("quote_count").alias("kept_count"),
        "dropped_count",
        F.col("passes").alias("round_count"),
        mean_price().alias("mean_price"),
        *volatility_columns(),
    )


def _troughs(series: DataFrame, key_col: str) -> DataFrame:
    """Return the earliest quote at which each asset reaches its maximum drawdown.

    The running peak is the greater of the intraday running high and the high of all prior days,
    so no window partition holds more than one day of quotes.
    """
    series = series.withColumn("day", utc_date("time"))
    prior_window = (
        Window.partitionBy(key_col)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_highs = series.groupBy(key_col, "day").agg(
        F.max(F.max("price")).over(prior_window).alias("earlier")
    )

    day_window = (
        Window.partitionBy(key_col, "day")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    drawdowns = (
        series.join(prior_highs, [key_col, "day"])
        .select(
            key_col,
            F.col("time").alias("trough_time"),
            F.col("price").alias("trough_price"),
            F.greatest("earlier", F.max("price").over(day_window)).alias("peak_price"),
        )
        .withColumn("max_drawdown", 1 - F.col("trough_price") / F.col("peak_price"))
    )
    return first_per_key(drawdowns, [key_col], -F.col("max_drawdown"), "trough_time")
