"""Mergeable price statistics that can be stored per period and rolled up into longer periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.numeric import clamp, relative_spread

MOMENTS_SCHEMA = (
    "quote_count bigint, price_sum double, price_min double, price_max double, "
    "price_variance double"
)


def price_moments(price: Column | str) -> list[Column]:
    """Return the aggregate expressions for the columns of ``MOMENTS_SCHEMA``."""
    return [
        F.count(price).alias("quote_count"),
        F.sum(price).alias("price_sum"),
        F.min(price).alias("price_min"),
        F.max(price).alias("price_max"),
        F.var_pop(price).alias("price_variance"),
    ]


def combine_moments(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge the moments of disjoint subsets by ``key_cols``, also computing ``extra_aggs``.

    The variance is pooled around the combined mean. Raw sums of squares would avoid the window,
    but catastrophic cancellation would produce spurious volatility for near-constant prices.
    """
    window = Window.partitionBy(*key_cols)
    pooled_mean = F.sum("price_sum").over(window) / F.sum("quote_count").over(window)
    mean_squared_deviation = F.col("price_variance") + (mean_price() - pooled_mean) ** 2
    price_varies = F.min("price_min") < F.max("price_max")
    variance = F.when(price_varies, F.sum("_squares") / F.sum("quote_count")).otherwise(
        0.0
    )
    return (
        df.withColumn("_squares", F.col("quote_count") * mean_squared_deviation)
        .groupBy(*key_cols)
        .agg(
            F.sum("quote_count").alias("quote_count"),
            F.sum("price_sum").alias("price_sum"),
            F.min("price_min").alias("price_min"),
            F.max("price_max").alias("price_max"),
            variance.alias("price_variance"),
            *extra_aggs,
        )
    )


def mean_price() -> Column:
    """Return the mean price from the moment columns, clamped to the observed price range."""
    mean = F.col("price_sum") / F.col("quote_count")
    return clamp(mean, F.col("price_min"), F.col("price_max"))


def volatility_columns() -> list[Column]:
    """Return ``volatility`` (population standard deviation) and its ratio to the mean."""
    volatility = F.sqrt("price_variance")
    return [
        volatility.alias("volatility"),
        relative_spread(volatility, mean_price()).alias("relative_volatility"),
    ]
