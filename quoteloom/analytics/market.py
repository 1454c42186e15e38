"""Cross-sectional daily analytics: movers, breadth, dominance, a cap-weighted index and beta."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.analytics.closes import previous_day_value
from quoteloom.functions.numeric import clamp, is_finite
from quoteloom.functions.utc import utc_date
from quoteloom.operators.keyed import last_per_key, top_per_key
from quoteloom.operators.ranking import compute_medians, rank_values
from quoteloom.session import materialize


def rank_movers(quotes: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` gainers and losers per market day, by last reported change."""
    change = F.col("change_percent")
    valid_quotes = quotes.filter(
        F.col("market_timestamp").isNotNull() & change.isNotNull()
    ).select(
        utc_date("market_timestamp").alias("market_day"),
        "symbol",
        "current_price",
        "change_percent",
        "market_timestamp",
        "fetched_at",
    )
    latest_quotes = last_per_key(
        valid_quotes, ["symbol", "market_day"], "market_timestamp", "fetched_at"
    )
    side = F.when(change > 0, "gainer").otherwise("loser")
    movers = latest_quotes.filter(change != 0).withColumn("side", side)
    return top_per_key(
        movers, ["market_day", "side"], count, F.abs(change).desc(), "symbol"
    ).select("market_day", "side", "place", "symbol", "current_price", "change_percent")


def daily_breadth(returns: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, unchanged, median return and the advance-decline line."""
    returns = materialize(returns, "returns")
    close = F.col("close_price")
    prev_close = F.col("previous_close")
    counts = returns.groupBy("market_day").agg(
        F.count_if(close > prev_close).alias("advancers"),
        F.count_if(close < prev_close).alias("decliners"),
        F.count_if(close == prev_close).alias("unchanged"),
    )
    return (
        counts.join(
            compute_medians(returns, ["market_day"], "daily_return"), "market_day"
        )
        .withColumnRenamed("median", "median_return")
        .withColumn(
            "advance_line",
            _running_aggregate(F.sum(F.col("advancers") - F.col("decliners"))),
        )
    )


def market_beta(returns: DataFrame, min_days: int = 12) -> DataFrame:
    """Fit an OLS regression of each stock's returns on the equal-weighted market return."""
    returns = materialize(
        returns.select("symbol", "market_day", "daily_return"), "returns"
    )
    stock, market = "daily_return", "market_return"
    market_returns = returns.groupBy("market_day").agg(F.avg(stock).alias(market))

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    pearson = F.try_divide(
        F.covar_pop(stock, market), F.stddev_pop(stock) * F.stddev_pop(market)
    )
    return (
        returns.join(market_returns, "market_day")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("day_count"),
            F.when(has_variance(market), F.regr_slope(stock, market)).alias("beta"),
            F.when(has_variance(market), F.regr_intercept(stock, market)).alias(
                "alpha"
            ),
            F.when(
                has_variance(market) & has_variance(stock), clamp(pearson, -1.0, 1.0)
            ).alias("correlation"),
        )
        .filter(F.col("day_count") >= min_days)
    )


def daily_market_caps(coin_quotes: DataFrame) -> DataFrame:
    """Return the last quote with a positive price and market cap per coin and ``market_day``."""
    cap = F.col("usd_market_cap")
    valid_quotes = coin_quotes.filter(
        (F.col("usd") > 0) & (cap > 0) & is_finite(cap)
    ).select(
        utc_date("last_updated_at").alias("market_day"),
        "crypto",
        "last_updated_at",
        "usd",
        cap.alias("market_cap"),
        "usd_24h_vol",
    )
    return last_per_key(valid_quotes, ["crypto", "market_day"], "last_updated_at")


def dominance(caps: DataFrame) -> DataFrame:
    """Compute each coin's daily market cap share, market cap rank and volume-to-cap ratio."""
    caps = materialize(caps.drop("usd", "last_updated_at"), "caps")
    totals = caps.groupBy("market_day").agg(F.sum("market_cap").alias("total_cap"))
    return (
        caps.join(
            rank_values(caps, ["market_day"], "market_cap"),
            ["market_day", "market_cap"],
        )
        .join(totals, "market_day")
        .select(
            "market_day",
            "crypto",
            "market_cap",
            (F.col("market_cap") / F.col("total_cap")).alias("cap_share"),
            (F.col("above") + 1).cast("int").alias("cap_rank"),
            (F.col("usd_24h_vol") / F.col("market_cap")).alias("volume_ratio"),
        )
    )


def cap_index(caps: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute a chain-linked, cap-weighted daily index.

    Only coins priced on both the current and the previous day contribute, so the index does not
    jump when its constituents change.
    """
    weight = F.col("weight")
    gross_return = F.sum(weight * (F.col("usd") / F.col("earlier_usd"))) / F.sum(weight)
    return (
        caps.withColumn("weight", previous_day_value("crypto", "market_cap"))
        .withColumn("earlier_usd", previous_day_value("crypto", "usd"))
        .groupBy("market_day")
        .agg(
            F.count(weight).alias("member_count"),
            F.coalesce(gross_return - 1, F.lit(0.0)).alias("index_return"),
        )
        .withColumn(
            "index_level",
            base_level * _running_aggregate(F.product(1 + F.col("index_return"))),
        )
    )


def _running_aggregate(aggregate: Column) -> Column:
    """Apply a cumulative aggregate. The unpartitioned window is safe with one row per day."""
    return aggregate.over(
        Window.orderBy("market_day").rowsBetween(Window.unboundedPreceding, 0)
    )
