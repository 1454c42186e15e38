"""Per-stock technical indicators from daily closes: rolling volatility and chart overlays."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.analytics.closes import with_returns
from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

ROLLING_DAYS = 12

_EMA_MACD_COLUMNS = ["ema_12", "ema_26", "macd", "macd_signal"]


def rolling_volatility(closes: DataFrame) -> DataFrame:
    """Compute daily returns and their 12-period rolling population standard deviation."""
    return with_returns(closes).select(
        "symbol",
        "market_day",
        "close_price",
        "daily_return",
        _full_window_aggregate(F.stddev_pop("daily_return"), "daily_return").alias(
            "volatility_12"
        ),
    )


def trend_indicators(closes: DataFrame) -> DataFrame:
    """Compute the SMA, Bollinger Bands, fast and slow EMAs, MACD and signal line for each close."""
    sma = _full_window_aggregate(F.avg("close_price"), "close_price")
    band_offset = 2 * _full_window_aggregate(F.stddev_pop("close_price"), "close_price")
    day_struct = F.struct(
        "market_day",
        "close_price",
        sma.alias("mean_12"),
        (sma - band_offset).alias("band_low"),
        (sma + band_offset).alias("band_high"),
    )
    macd_udf = F.pandas_udf(
        _compute_macd_per_stock,
        ", ".join(f"{column} array<double>" for column in _EMA_MACD_COLUMNS),
    )
    return (
        closes.select("symbol", day_struct.alias("day"))
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list("day")).alias("days"))
        .withColumn("lines", macd_udf("days.close_price"))
        .select("symbol", "days", "lines.*")
        .select("symbol", F.inline(F.arrays_zip("days", *_EMA_MACD_COLUMNS)))
        .select("symbol", "days.*", *_EMA_MACD_COLUMNS)
    )


def _full_window_aggregate(aggregate: Column, column: str) -> Column:
    """Apply a rolling aggregate per stock; null unless ``column`` has a full window of values."""
    window = (
        Window.partitionBy("symbol")
        .orderBy("market_day")
        .rowsBetween(1 - ROLLING_DAYS, 0)
    )
    return F.when(F.count(column).over(window) == ROLLING_DAYS, aggregate.over(window))


def _compute_macd_per_stock(closes: pd.Series) -> pd.DataFrame:
    """Compute EMAs and MACD, whose recurrence no window function can express in linear time."""
    return pd.DataFrame(map(_compute_macd, closes), columns=_EMA_MACD_COLUMNS)


def _compute_macd(closes: np.ndarray) -> tuple[np.ndarray, ...]:
    fast = _exponential_moving_average(closes, 12)
    slow = _exponential_moving_average(closes, 26)
    return fast, slow, fast - slow, _exponential_moving_average(fast - slow, 9)


def _exponential_moving_average(values: np.ndarray, span: int) -> np.ndarray:
    emas = accumulate(
        values.tolist(), lambda ema, value: ema + 2 / (span + 1) * (value - ema)
    )
    return np.fromiter(emas, float)
