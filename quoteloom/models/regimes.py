"""Calm and turbulent volatility regimes, from a two-state hidden Markov model per asset.

In each state the absolute daily log return follows a Lomax distribution, whose heavy tail keeps a
single bad close from dominating the scale estimate. Scales and transition probabilities are fitted
by expectation maximisation. Each task receives only an asset's daily closes, not its raw quotes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.plans.unified import ASSET
from quoteloom.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_TAIL = 6.0
_MAX_ITERATIONS = 500
# An asset whose two state scales differ by less than this factor has a single, calm regime.
_MIN_VOLATILITY_RATIO = 1.5
# Pseudocounts for staying in and leaving each state; they discourage rapid regime switching.
_PRIOR_STAYS, _PRIOR_SWITCHES = 9.0, 1.0
# Pseudo-observations of the asset class's median absolute return; they stabilise short histories.
_PRIOR_MOVES = 3

_FIT_SCHEMA = "chances array<double>, calm double, turbulent double, converged boolean"


def label_regimes(closes: DataFrame) -> DataFrame:
    """Label each daily close 'calm' or 'turbulent', using the asset's full history.

    ``regime_volatility`` is the root mean square of the asset's daily log returns in that regime.
    ``converged`` indicates whether the asset's fit converged within the iteration limit.
    """
    log_price = F.log("close_price")
    abs_return = F.abs(
        log_price
        - F.lag(log_price).over(Window.partitionBy(*ASSET).orderBy("market_day"))
    )
    returns = materialize(closes.withColumn("size", abs_return), "daily-moves")
    median_abs_return = F.percentile_approx("size", 0.5).alias("usual")
    class_medians = (
        returns.where("size > 0").groupBy("asset_class").agg(median_abs_return)
    )

    daily_close = F.struct("market_day", "close_price")
    fit_udf = F.pandas_udf(_fit_assets, _FIT_SCHEMA)
    scored = (
        returns.groupBy(*ASSET)
        .agg(F.sort_array(F.collect_list(daily_close)).alias("days"))
        .join(
            F.broadcast(class_medians), "asset_class", "left"
        )  # one row per asset class
        .select(*ASSET, "days", F.inline(F.array(fit_udf("days.close_price", "usual"))))
        .select(
            *ASSET,
            "calm",
            "turbulent",
            "converged",
            F.inline(F.arrays_zip("days", "chances")),
        )
    )
    is_turbulent = F.col("chances") > 0.5
    return scored.select(
        *ASSET,
        "days.*",
        F.when(is_turbulent, "turbulent").otherwise("calm").alias("regime"),
        F.col("chances").alias("turbulent_probability"),
        F.when(is_turbulent, F.col("turbulent"))
        .otherwise(F.col("calm"))
        .alias("regime_volatility"),
        "converged",
    )


def _fit_assets(closes: pd.Series, usual: pd.Series) -> pd.DataFrame:
    columns = ["chances", "calm", "turbulent", "converged"]
    return pd.DataFrame(map(_fit, closes, usual), columns=columns)


def _fit(closes: np.ndarray, usual: float) -> tuple[np.ndarray, float, float, bool]:
    """Return daily turbulence probabilities, both state volatilities and a convergence flag.

    ``usual`` is the median non-zero absolute log return of the asset's class.
    """
    abs_returns = np.abs(np.diff(np.log(closes)))
    if not abs_returns.any():
        return np.zeros(len(closes)), 0.0, 0.0, True

    prior_scale = np.median([*abs_returns[abs_returns > 0], *[usual] * _PRIOR_MOVES])
    scales = prior_scale * np.array([[0.8], [3.0]])
    stay_probs = np.array([0.9, 0.9])
    for _ in range(_MAX_ITERATIONS):
        calm_loglik, turbulent_loglik = -np.log(scales) - (_TAIL + 1) * np.log1p(
            abs_returns / (_TAIL * scales)
        )
        posteriors, stay_counts = _forward_backward(
            np.exp((turbulent_loglik - calm_loglik).clip(-30, 30)), *stay_probs.tolist()
        )
        weights = np.stack([1 - posteriors, posteriors])
        previous_scales = scales
        weighted_returns = (
            weights * abs_returns * (_TAIL + 1) / (_TAIL + abs_returns / scales)
        )
        scales = (
            (weighted_returns.sum(axis=1) + prior_scale) / (weights.sum(axis=1) + 1)
        )[:, None]
        state_counts = weights[:, :-1].sum(axis=1)
        stay_probs = (stay_counts + _PRIOR_STAYS) / (
            state_counts + _PRIOR_STAYS + _PRIOR_SWITCHES
        )
        if converged := bool(np.abs(scales / previous_scales - 1).max() < 1e-3):
            break

    if scales.max() < _MIN_VOLATILITY_RATIO * scales.min():
        overall_volatility = np.sqrt(np.mean(abs_returns**2))
        return np.zeros(len(closes)), overall_volatility, overall_volatility, converged
    weights = weights[np.argsort(scales[:, 0])].clip(np.finfo(float).eps, 1)
    volatilities = np.sqrt(weights @ abs_returns**2 / weights.sum(axis=1))
    return np.concatenate([weights[1, :1], weights[1]]), *volatilities, converged


def _forward_backward(
    likelihood_ratios: np.ndarray, p_stay_calm: float, p_stay_turbulent: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return smoothed daily turbulence probabilities and expected self-transitions per state."""
    predicted, filtered, prior = [], [], 0.5
    for ratio in likelihood_ratios.tolist():
        posterior = prior * ratio / (prior * ratio + 1 - prior)
        predicted.append(prior)
        filtered.append(posterior)
        prior = posterior * p_stay_turbulent + (1 - posterior) * (1 - p_stay_calm)

    smoothed = [filtered[-1]]
    calm_stays = 0.0
    turbulent_stays = 0.0
    for posterior, prior in zip(reversed(filtered[:-1]), reversed(predicted)):
        turbulent_ratio = smoothed[-1] / prior
        calm_ratio = (1 - smoothed[-1]) / (1 - prior)
        calm_stays += (1 - posterior) * p_stay_calm * calm_ratio
        turbulent_stays += posterior * p_stay_turbulent * turbulent_ratio
        smoothed.append(
            posterior
            * (p_stay_turbulent * turbulent_ratio + (1 - p_stay_turbulent) * calm_ratio)
        )
    return np.array(smoothed[::-1]), np.array([calm_stays, turbulent_stays])
