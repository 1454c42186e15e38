"""Per-coin AR(1) models of daily log returns, fitted using only aggregate functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.analytics.closes import previous_day_value


def coin_autoregressions(closes: DataFrame, min_pairs: int = 12) -> DataFrame:
    """Regress each coin's daily log return on the previous day's and forecast the next close."""
    lag_return = F.col("earlier")
    log_return = F.col("later")
    coin_window = Window.partitionBy("crypto")
    price_ratio = F.col("close_price") / previous_day_value("crypto", "close_price")
    fitted = (
        closes.withColumn("later", F.log(price_ratio))
        .filter(log_return.isNotNull())
        .withColumn("earlier", previous_day_value("crypto", "later"))
        .withColumn(
            "intercept", F.regr_intercept(log_return, lag_return).over(coin_window)
        )
        .withColumn("slope", F.regr_slope(log_return, lag_return).over(coin_window))
    )
    intercept = F.col("intercept")
    slope = F.col("slope")
    next_close = F.col("close_price") * F.exp(intercept + slope * log_return)
    models = fitted.groupBy("crypto", "intercept", "slope").agg(
        F.count(lag_return).alias("pair_count"),
        F.sqrt(F.avg((log_return - intercept - slope * lag_return) ** 2)).alias("rmse"),
        F.max("market_day").alias("last_day"),
        F.max_by(next_close, "market_day").alias("forecast_close"),
        (F.min(lag_return) < F.max(lag_return)).alias("varied"),
    )
    return models.filter((F.col("pair_count") >= min_pairs) & F.col("varied")).select(
        "crypto",
        "pair_count",
        "intercept",
        "slope",
        "rmse",
        "last_day",
        "forecast_close",
    )
