"""Unrounded OHLC candles at multiple time grains, and daily time-weighted average prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.assets import AssetClass
from quoteloom.functions.numeric import clamp
from quoteloom.functions.utc import (
    DAY,
    HOUR,
    MINUTE,
    day_start,
    floor_time,
    seconds_between,
    utc_date,
)
from quoteloom.operators.ticks import closing_value, opening_value


def price_candles(quotes: DataFrame, asset: AssetClass) -> DataFrame:
    """Build one candle per asset and market day (``candle_time``) from quoted prices alone."""
    daily = _sums(quotes, asset, utc_date(asset.market_time).alias("candle_time"))
    return daily.select(asset.name, "candle_time", *_candle_columns())


def candle_rollups(quotes: DataFrame, asset: AssetClass) -> DataFrame:
    """Build candles at every ``grain`` from five minutes to one month.

    Quotes are aggregated once into five-minute buckets, which are then rolled up to each grain.
    """
    start = F.col("start")
    start_by_grain = {
        "5min": start,
        "hour": floor_time(start, HOUR),
        "day": floor_time(start, DAY),
        "week": day_start(F.trunc(utc_date(start), "week")),
        "month": day_start(F.trunc(utc_date(start), "month")),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), period_start.alias("period_start"))
        for grain, period_start in start_by_grain.items()
    ]
    group_keys = ["grain", asset.name, "period_start"]
    return (
        _sums(quotes, asset, floor_time(asset.market_time, 5 * MINUTE).alias("start"))
        .select("*", F.inline(F.array(*periods)))
        .groupBy(*group_keys)
        .agg(
            F.min_by("candle_open", start).alias("candle_open"),
            F.max_by("candle_close", start).alias("candle_close"),
            F.min("candle_low").alias("candle_low"),
            F.max("candle_high").alias("candle_high"),
            F.sum("price_sum").alias("price_sum"),
            F.sum("quote_count").alias("quote_count"),
        )
        .select(*group_keys, *_candle_columns())
    )


def time_weighted_prices(quotes: DataFrame, asset: AssetClass) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per asset and day, using market time.

    Quotes are pre-aggregated by market timestamp. A stalled timestamp can have any number of
    quotes, so this bounds each window partition by the number of seconds in a day.
    """
    prices_by_timestamp = (
        quotes.filter(F.col(asset.market_time).isNotNull())
        .groupBy(asset.name, asset.market_time)
        .agg(
            F.max_by(asset.price, asset.time).alias("standing"),
            F.sum(asset.price).alias("price_sum"),
            F.count("*").alias("quote_count"),
        )
        .withColumn("market_day", utc_date(asset.market_time))
    )
    day_window = Window.partitionBy(asset.name, "market_day").orderBy(asset.market_time)
    duration = seconds_between(
        asset.market_time, F.lead(asset.market_time).over(day_window)
    )
    weight = F.col("weight")
    return (
        prices_by_timestamp.withColumn("weight", F.coalesce(duration, F.lit(0)))
        .groupBy(asset.name, "market_day")
        .agg(
            F.sum(weight).alias("covered_seconds"),
            F.try_divide(F.sum(weight * F.col("standing")), F.sum(weight)).alias(
                "weighted_price"
            ),
            (F.sum("price_sum") / F.sum("quote_count")).alias("plain_mean"),
        )
    )


def _sums(quotes: DataFrame, asset: AssetClass, period: Column) -> DataFrame:
    return (
        quotes.filter(F.col(asset.market_time).isNotNull())
        .groupBy(asset.name, period)
        .agg(
            opening_value(asset, asset.price).alias("candle_open"),
            closing_value(asset, asset.price).alias("candle_close"),
            F.min(asset.price).alias("candle_low"),
            F.max(asset.price).alias("candle_high"),
            F.sum(asset.price).alias("price_sum"),
            F.count("*").alias("quote_count"),
        )
    )


def _candle_columns() -> list[Column]:
    low = F.col("candle_low")
    high = F.col("candle_high")
    count = F.col("quote_count")
    return [
        F.col("candle_open"),
        high,
        low,
        F.col("candle_close"),
        clamp(F.col("price_sum") / count, low, high).alias("trend_line"),
        count,
    ]
