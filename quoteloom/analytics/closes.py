"""Daily closes and returns, the shared input for daily analytics and models.

The output has one row per asset and day regardless of quote volume, so downstream windows
partitioned by asset are bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.assets import STOCKS, AssetClass
from quoteloom.functions.utc import utc_date
from quoteloom.operators.ticks import closing_value, opening_value
from quoteloom.plans.silver import read_quotes


def daily_closes(
    quotes: DataFrame, asset: AssetClass, *extra_aggs: Column
) -> DataFrame:
    """Return the last positive price and any ``extra_aggs`` per asset and ``market_day``."""
    return (
        quotes.filter((F.col(asset.price) > 0) & F.col(asset.market_time).isNotNull())
        .groupBy(asset.name, utc_date(asset.market_time).alias("market_day"))
        .agg(closing_value(asset, asset.price).alias("close_price"), *extra_aggs)
    )


def closes_with_reconciliation(quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return daily stock closes with both the recorded and the feed-reported previous close.

    ``close_ratio`` is ``reported_close`` divided by ``recorded_close`` (from ``previous_day``).
    """
    reported_close = opening_value(STOCKS, "prev_close", among=F.col("prev_close") > 0)
    window = Window.partitionBy("symbol").orderBy("market_day")
    return (
        daily_closes(
            quotes, STOCKS, reported_close.alias("reported_close"), *extra_aggs
        )
        .withColumn("previous_day", F.lag("market_day").over(window))
        .withColumn("recorded_close", F.lag("close_price").over(window))
        .withColumn("close_ratio", F.col("reported_close") / F.col("recorded_close"))
    )


def with_returns(closes: DataFrame) -> DataFrame:
    """Add each stock's ``previous_close`` and ``daily_return``, regardless of date gaps."""
    prev_close = F.lag("close_price").over(
        Window.partitionBy("symbol").orderBy("market_day")
    )
    ratio = F.col("close_price") / F.col("previous_close")
    return closes.withColumn("previous_close", prev_close).withColumn(
        "daily_return", ratio - 1
    )


def daily_returns(closes: DataFrame) -> DataFrame:
    """Compute daily returns, dropping each stock's first close because it has no return."""
    return with_returns(closes).filter(F.col("previous_close").isNotNull())


def previous_day_value(key_col: str, value_col: str) -> Column:
    """Return each key's ``value_col`` on the calendar day before ``market_day``, or null."""
    window = Window.partitionBy(key_col).orderBy("market_day")
    is_consecutive = F.datediff("market_day", F.lag("market_day").over(window)) == 1
    return F.when(is_consecutive, F.lag(value_col).over(window))


def read_stock_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stock quotes from ``data_dir`` and compute daily closes."""
    return daily_closes(read_quotes(spark, data_dir, STOCKS), STOCKS)


def read_stock_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stock quotes from ``data_dir`` and compute daily returns."""
    return daily_returns(read_stock_closes(spark, data_dir))
