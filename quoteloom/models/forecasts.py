"""Next-day forecasts of each stock's high-low range and closing price direction.

Features are computed only from the stock's earlier days to avoid look-ahead bias.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteloom.assets import STOCKS
from quoteloom.functions.numeric import array_median, is_finite
from quoteloom.functions.utc import utc_date
from quoteloom.models.linear import LinearModel
from quoteloom.operators.ticks import closing_value

# Ranges are modelled as log(log(high / low) + offset). This is nearly linear for narrow ranges and
# compresses wide ones, limiting the influence of extreme highs and lows on the fit.
_RANGE_OFFSET = 0.01
# Returns saturate (via tanh) at about this size, limiting the effect of stock splits or bad closes.
_LARGE_RETURN = 0.03

# The priors are persistence baselines: each day is predicted to resemble the previous one.
_RANGE_PRIOR = LinearModel(
    0.0, {"last_range": 1.0, "week_range": 0.0, "month_range": 0.0}
)
_DIRECTION_PRIOR = LinearModel(
    0.0,
    {"last_move": 1.0, "week_move": 0.0, "month_balance": 0.0, "month_stillness": 0.0},
)


def build_range_examples(quotes: DataFrame) -> DataFrame:
    """Build daily examples per stock with ``actual_range`` (high / low - 1) and lagged ranges."""
    low, high = F.col("day_low"), F.col("day_high")
    is_valid = (
        F.col("market_timestamp").isNotNull()
        & (low > 0)
        & (low <= high)
        & is_finite(high)
    )
    daily_ranges = (
        quotes.filter(is_valid)
        .groupBy("symbol", utc_date("market_timestamp").alias("market_day"))
        .agg(
            closing_value(STOCKS, high / low - 1).alias("actual_range"),
            F.log(
                closing_value(STOCKS, F.log(high) - F.log(low)) + _RANGE_OFFSET
            ).alias("label"),
        )
    )

    def trailing_median(num_days: int) -> Column:
        return array_median(F.collect_list("label").over(_lookback_window(num_days)))

    examples = daily_ranges.withColumns(
        {
            "previous_range": F.last("actual_range").over(_lookback_window(1)),
            "last_range": trailing_median(1),
            "week_range": trailing_median(5),
            "month_range": trailing_median(20),
        }
    )
    return examples.filter(F.col("previous_range").isNotNull())


def train_range_model(examples: DataFrame) -> LinearModel:
    """Fit a ridge regression on the transformed scale, where the mean is close to the median."""
    return _RANGE_PRIOR.fit_least_squares(examples)


def forecast_ranges(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return each day's finite, non-negative ``predicted_range`` alongside the actual range."""
    uncapped_range = F.expm1(
        F.greatest(F.exp(model.score()) - _RANGE_OFFSET, F.lit(0.0))
    )
    predicted = F.least(uncapped_range, F.lit(sys.float_info.max))
    return examples.select(
        "symbol",
        "market_day",
        "previous_range",
        "actual_range",
        predicted.alias("predicted_range"),
    )


def build_direction_examples(returns: DataFrame) -> DataFrame:
    """Build daily examples per stock with the ``went_up`` outcome and lagged return features."""
    daily_return = F.col("daily_return")
    bounded_return = F.tanh(daily_return / _LARGE_RETURN)
    month_window = _lookback_window(20)
    examples = returns.select(
        "symbol",
        "market_day",
        F.last(daily_return).over(_lookback_window(1)).alias("previous_return"),
        (daily_return > 0).alias("went_up"),
        (daily_return > 0).cast("double").alias("label"),
        F.last(bounded_return).over(_lookback_window(1)).alias("last_move"),
        F.avg(bounded_return).over(_lookback_window(5)).alias("week_move"),
        (
            F.sum(F.sign(daily_return)).over(month_window)
            / (F.count("*").over(month_window) + 4)
        ).alias("month_balance"),
        F.avg((daily_return == 0).cast("double"))
        .over(month_window)
        .alias("month_stillness"),
    )
    return examples.filter(F.col("previous_return").isNotNull())


def train_direction_model(examples: DataFrame) -> LinearModel:
    """Fit a logistic regression regularised towards predicting the previous day's direction."""
    return _DIRECTION_PRIOR.fit_logistic(examples)


def forecast_directions(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return each day's ``up_probability`` alongside the actual outcome."""
    probability = model.probability().alias("up_probability")
    return examples.select(
        "symbol", "market_day", "previous_return", "went_up", probability
    )


def _lookback_window(num_days: int) -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("market_day").rowsBetween(-num_days, -1)
