"""Market analytics queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.analytics import (
    candles,
    indicators,
    market,
    peers,
    risk,
    sketches,
    timeline,
)
from quoteloom.analytics.closes import read_stock_closes, read_stock_returns
from quoteloom.analytics.splits import adjusted_candles
from quoteloom.assets import CRYPTO, STOCKS
from quoteloom.operators.intervals import find_value_runs
from quoteloom.operators.lookback import compute_rolling_24h_stats
from quoteloom.operators.steps import detect_step_events
from quoteloom.plans.gold import get_recent_candles
from quoteloom.plans.silver import read_quotes
from quoteloom.session import new_run_folder
from quoteloom.sources.datasets import read_raw


def crypto_candlestick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest 12 daily candles, unrounded to preserve very small prices."""
    daily_candles = candles.price_candles(read_quotes(spark, data_dir, CRYPTO), CRYPTO)
    price_cols = [
        "candle_low",
        "candle_high",
        "candle_open",
        "candle_close",
        "trend_line",
    ]
    return get_recent_candles(daily_candles, CRYPTO).select(
        "crypto", "candle_time", *price_cols
    )


def stocks_candle_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute, hourly, daily, weekly and monthly stock candles for the full history."""
    return candles.candle_rollups(read_quotes(spark, data_dir, STOCKS), STOCKS)


def stocks_split_adjusted_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily stock candles, back-adjusted to remove price jumps caused by splits."""
    return adjusted_candles(read_quotes(spark, data_dir, STOCKS))


def stocks_time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's daily TWAP, which is robust to uneven polling and after-hours repeats."""
    return candles.time_weighted_prices(read_quotes(spark, data_dir, STOCKS), STOCKS)


def stocks_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each stock's KPIs with its validity interval (SCD Type 2)."""
    kpi_cols = ["current_price", "change_amount", "change_percent"]
    versions = find_value_runs(
        read_quotes(spark, data_dir, STOCKS), ["symbol"], "fetched_at", kpi_cols
    )
    return versions.withColumnRenamed("row_count", "quote_count")


def stocks_kpi_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's point-in-time KPI price, using only data loaded by each day's end."""
    return timeline.point_in_time_prices(read_quotes(spark, data_dir, STOCKS), STOCKS)


def crypto_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample coin prices to an hourly grid, forward-filling prices less than a day old."""
    return timeline.hourly_grid(read_raw(spark, data_dir, CRYPTO), CRYPTO)


def stocks_trailing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stock quote with its trailing 24-hour low, high and mean price."""
    quotes = read_quotes(spark, data_dir, STOCKS)
    return compute_rolling_24h_stats(
        quotes, ["symbol"], "fetched_at", "current_price"
    ).withColumnsRenamed(
        {
            "count": "quote_count",
            "low": "low_24h",
            "high": "high_24h",
            "mean": "mean_24h",
        }
    )


def stocks_priced_in_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every stock quote to the most quoted coin, using the rate as of the quote time."""
    stocks = read_raw(spark, data_dir, STOCKS)
    coins = read_raw(spark, data_dir, CRYPTO)
    return timeline.priced_in_coin(stocks, coins, timeline.most_quoted_coin(coins))


def crypto_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each coin's reported 24-hour change with one recomputed from recorded prices."""
    return timeline.recomputed_changes(read_quotes(spark, data_dir, CRYPTO))


def stocks_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily stock returns and their 12-period rolling volatility."""
    return indicators.rolling_volatility(read_stock_closes(spark, data_dir))


def stocks_trend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chart overlays per stock and day: SMA, Bollinger Bands, EMAs and MACD."""
    return indicators.trend_indicators(read_stock_closes(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each market day."""
    return market.rank_movers(read_quotes(spark, data_dir, STOCKS))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of advancing and declining stocks, with the advance-decline line."""
    return market.daily_breadth(read_stock_returns(spark, data_dir))


def stocks_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's beta, alpha and correlation against the market."""
    return market.market_beta(read_stock_returns(spark, data_dir))


def crypto_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank coins by daily market cap, with their market share and volume-to-cap ratio."""
    return market.dominance(
        market.daily_market_caps(read_quotes(spark, data_dir, CRYPTO))
    )


def crypto_cap_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily cap-weighted index of all coins with a base level of 100."""
    return market.cap_index(
        market.daily_market_caps(read_quotes(spark, data_dir, CRYPTO))
    )


def stocks_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's maximum drawdown and recovery time."""
    return risk.max_drawdowns(read_quotes(spark, data_dir, STOCKS), STOCKS)


def robust_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's volatility after removing outliers by iterative 3-sigma clipping."""
    return risk.clipped_volatility(read_quotes(spark, data_dir, STOCKS), STOCKS)


def price_step_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes at which a stock's price has moved 2% since its previous event."""
    quotes = read_quotes(spark, data_dir, STOCKS).filter(F.col("current_price") > 0)
    return detect_step_events(quotes, *STOCKS.key, "current_price", up=1.02, down=0.98)


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's top five peers by correlation of daily returns."""
    return peers.most_correlated_peers(read_stock_returns(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks linked directly or transitively by highly correlated returns."""
    return peers.correlation_groups(read_stock_returns(spark, data_dir))


def approx_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stock quotes and symbols per day, week and overall from stored sketches."""
    table = sketches.daily_sketches(spark, new_run_folder(spark, "daily-sketches"))
    sketches.store_sketches(read_raw(spark, data_dir, STOCKS), table)
    return sketches.distinct_counts(table.read())
