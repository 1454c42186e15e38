"""Append-only streams that bound their state with watermarks, at the cost of dropping late data.

Both first drop messages whose event time is far from their broker timestamp. The remaining rows
cannot advance the watermark prematurely, so if messages are read in broker order the result is
independent of micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.assets import CRYPTO, STOCKS
from quoteloom.functions.utc import MINUTE, shift
from quoteloom.operators.keyed import deduplicate_locally
from quoteloom.plans.records import parse_valid_messages


def distinct_coin_quotes(
    messages: DataFrame, horizon_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Return deduplicated coin quotes that arrived less than ``horizon_seconds`` from event time."""
    on_time_df = parse_valid_messages(messages, CRYPTO).filter(
        _is_on_time("last_updated_at", horizon_seconds)
    )
    return (
        deduplicate_locally(
            on_time_df.select(*CRYPTO.key, "usd", "usd_market_cap"), CRYPTO.key
        )
        .withWatermark("last_updated_at", f"{2 * horizon_seconds} seconds")
        .dropDuplicates(list(CRYPTO.key))
    )


def minute_candles(
    messages: DataFrame, lateness_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Emit one final OHLC candle per stock and market minute once the watermark closes its window.

    Duplicate quotes count once. They are deduplicated by a first aggregation rather than
    ``dropDuplicates``, which would shuffle every copy of a quote to a single task.
    """
    tick = F.struct("market_second", "fetched_at", "current_price")
    return (
        parse_valid_messages(messages, STOCKS)
        .filter(_is_on_time("market_timestamp", lateness_seconds))
        .select("symbol", "market_timestamp", "fetched_at", "current_price")
        .withWatermark("market_timestamp", f"{2 * lateness_seconds} seconds")
        .groupBy(
            "symbol",
            F.window("market_timestamp", "1 minute"),
            F.unix_seconds("market_timestamp").alias("market_second"),
            "fetched_at",
            "current_price",
        )
        .count()
        .groupBy("symbol", "window")
        .agg(
            F.col("window.start").alias("minute_start"),
            F.min(tick)["current_price"].alias("candle_open"),
            F.max("current_price").alias("candle_high"),
            F.min("current_price").alias("candle_low"),
            F.max(tick)["current_price"].alias("candle_close"),
            F.count("*").alias("quote_count"),
        )
        .drop("window")
    )


def _is_on_time(event_time_col: str, tolerance_seconds: int) -> Column:
    broker_time = F.col("broker_time")
    return (broker_time > shift(event_time_col, -tolerance_seconds)) & (
        broker_time < shift(event_time_col, tolerance_seconds)
    )
