"""The full candle history, partitioned by day so date ranges can be backfilled independently."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.assets import STOCKS
from quoteloom.functions.utc import day_start, utc_date
from quoteloom.plans.digest import build_digest
from quoteloom.plans.gold import build_daily_candles
from quoteloom.plans.lakehouse import CANDLE_SCHEMA
from quoteloom.plans.silver import build_silver_quotes
from quoteloom.sources.table import Table


def candle_history_table(spark: SparkSession, path: str) -> Table:
    """Return the stock candle history table; ``rebuilt`` flags rows written by a backfill."""
    schema = f"symbol string, {CANDLE_SCHEMA}, quote_count bigint, rebuilt boolean"
    return Table(spark, path, schema, ["symbol", "candle_time"], F.col("candle_time"))


def build_history(raw_df: DataFrame, history: Table) -> None:
    """Overwrite ``history`` with the candles for all days in a raw stock table."""
    history.replace(_build_candles(raw_df).withColumn("rebuilt", F.lit(False)))


def backfill(
    raw_df: DataFrame, history: Table, first_day: date, last_day: date
) -> None:
    """Rebuild only the market days from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(f"the range from {first_day} to {last_day} holds no day")
    days = [first_day + timedelta(n) for n in range((last_day - first_day).days + 1)]

    # A quote in the range may be superseded by a duplicate whose market time is outside it, so
    # deduplicate over each full day on which an in-range quote was fetched.
    market_time = F.col("market_timestamp")
    start = day_start(F.lit(first_day))
    end = day_start(F.lit(last_day + timedelta(1)))
    raw_df = raw_df.withColumn("fetch_day", utc_date("fetched_at"))
    fetch_days_df = raw_df.filter((market_time >= start) & (market_time < end)).select(
        "fetch_day"
    )
    min_fetch_time = fetch_days_df.select(day_start(F.min("fetch_day"))).scalar()
    quotes_df = raw_df.filter(F.col("fetched_at") >= min_fetch_time).join(
        fetch_days_df.distinct(), "fetch_day", "left_semi"
    )

    candles_df = _build_candles(quotes_df).filter(
        F.col("candle_time").between(first_day, last_day)
    )
    history.replace(
        candles_df.withColumn("rebuilt", F.lit(True)), {str(day) for day in days}
    )


def _build_candles(raw_df: DataFrame) -> DataFrame:
    return build_daily_candles(
        build_digest(build_silver_quotes(raw_df, STOCKS), STOCKS), STOCKS
    )
