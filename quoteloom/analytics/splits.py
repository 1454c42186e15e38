"""Split-adjusted stock candles, so that splits do not appear as price jumps on a chart.

The feed has no split events, but it restates the previous close on the day of a split. A real
price crash leaves the previous close unchanged, which distinguishes the two cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.analytics.closes import closes_with_reconciliation
from quoteloom.assets import STOCKS
from quoteloom.operators.ticks import opening_value

_PRICE_COLUMNS = ["candle_open", "candle_high", "candle_low", "candle_close"]
# Price ratios in this range are closer to 1 than to a 2:1 split or a 1:2 reverse split.
_SAME_LEVEL_RATIO_BOUNDS = (0.75, 1.5)
# Allowed smaller terms of a p:q split ratio. The larger term is capped unless the smaller is 1.
_SMALLER_SIDES, _LARGEST_SIDE = (1, 2, 3, 4), 7


def adjusted_candles(quotes: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Scale each daily stock candle by ``price_factor``, the product of all later split factors.

    A split is detected when the ratio of restated to recorded close matches a simple ratio such
    as 10:1 or 2:3. The previous day must also have opened at the pre-split level, which rules out
    a bad closing tick. ``split_factor`` is 0.5 for a 2-for-1 split.
    """
    daily_candles = closes_with_reconciliation(
        quotes,
        opening_value(STOCKS, "current_price").alias("candle_open"),
        F.max("current_price").alias("candle_high"),
        F.min("current_price").alias("candle_low"),
    ).withColumnRenamed("close_price", "candle_close")

    factor = F.coalesce(
        *(_match_split_factor(term, tolerance) for term in _SMALLER_SIDES)
    )
    desc_window = Window.partitionBy("symbol").orderBy(F.desc("market_day"))
    prev_open_ratio = F.lead("candle_open").over(desc_window) / F.col("recorded_close")
    cumulative_factor = F.product("split_factor").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_pre_split_level = prev_open_ratio.between(*_SAME_LEVEL_RATIO_BOUNDS) & (
        F.abs(prev_open_ratio - 1) < F.abs(prev_open_ratio - factor)
    )
    return (
        daily_candles.withColumn("split_factor", F.when(is_pre_split_level, factor))
        .withColumn("price_factor", F.coalesce(cumulative_factor, F.lit(1.0)))
        .withColumns(
            {column: F.col(column) * F.col("price_factor") for column in _PRICE_COLUMNS}
        )
        .select("symbol", "market_day", *_PRICE_COLUMNS, "split_factor", "price_factor")
    )


def _match_split_factor(smaller_term: int, tolerance: float) -> Column:
    """Match ``close_ratio`` to a split factor; tolerance tightens as ``smaller_term`` grows."""
    ratio = F.col("close_ratio")
    larger_term = F.rint(
        smaller_term * F.greatest(ratio, F.try_divide(F.lit(1), ratio), F.lit(1.0))
    )
    factor = F.when(ratio > 1, larger_term / smaller_term).otherwise(
        smaller_term / larger_term
    )
    is_valid_ratio = (larger_term > smaller_term) & (
        (larger_term <= _LARGEST_SIDE) | F.lit(smaller_term == 1)
    )
    return F.when(
        is_valid_ratio & (F.abs(ratio - factor) <= tolerance / smaller_term * factor),
        factor,
    )
