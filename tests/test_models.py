"""Test the ML models against NumPy references, holdout data, and synthetic patterns."""

from __future__ import annotations

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quoteloom import STOCKS
from quoteloom.analytics.closes import daily_closes, daily_returns
from quoteloom.models import forecasts, queries
from quoteloom.models.clusters import cluster_risk_profiles
from quoteloom.models.factors import compute_principal_factors
from quoteloom.models.regimes import label_regimes
from tests.compare import assert_rows, assert_same, run_reference_query, collect_rows
from tests.samples import make_timestamp, create_df, create_raw_df, make_stock_row

RETURNS_SCHEMA = "symbol string, market_day date, daily_return double"


def create_returns_df(spark, histories):
    rows = [
        (symbol, make_timestamp(n).date(), r)
        for symbol in histories
        for n, r in enumerate(histories[symbol])
    ]
    return create_df(spark, rows, RETURNS_SCHEMA)


def get_holdout_days(days: pd.DataFrame, value_col: str) -> pd.DataFrame:
    """Lag ``value_col`` into ``previous`` and return rows from the cutoff on where it is not null."""
    days = days.assign(
        previous=days.sort_values("market_day").groupby("symbol")[value_col].shift()
    )
    return days[days.previous.notna() & (days.market_day >= queries.TRAINING_CUTOFF)]


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_range_forecast_beats_naive_baseline_on_holdout(spark, data_dir):
    result_df = queries.range_forecast(spark, data_dir)
    holdout = get_holdout_days(
        run_reference_query(data_dir, "stock_ranges").to_pandas(), "actual_range"
    )
    expected = holdout[["symbol", "market_day", "previous", "actual_range"]].to_numpy()
    assert_rows(result_df.drop("predicted_range"), expected)

    predictions = result_df.toArrow().to_pandas()
    errors = (
        predictions[["predicted_range", "previous_range"]]
        .sub(predictions.actual_range, axis=0)
        .abs()
    )
    assert predictions.predicted_range.between(0, np.inf, inclusive="left").all()
    assert errors.predicted_range.mean() < errors.previous_range.mean()


def test_direction_forecast_holdout_auc_is_comparable_to_momentum(spark, market_dir):
    result_df = queries.direction_forecast(spark, market_dir)
    holdout = get_holdout_days(
        run_reference_query(market_dir, "stock_returns").to_pandas(), "daily_return"
    )
    expected = zip(
        holdout.symbol, holdout.market_day, holdout.previous, holdout.daily_return > 0
    )
    assert_rows(result_df.drop("up_probability"), expected)

    predictions = result_df.toArrow().to_pandas()
    momentum_auc = compute_roc_auc(predictions.previous_return, predictions.went_up)
    assert predictions.up_probability.between(0, 1).all()
    assert (
        compute_roc_auc(predictions.up_probability, predictions.went_up)
        >= momentum_auc - 0.03
    )


def test_features_do_not_leak_same_day_or_future_data(spark):
    def build_features_through_day_20(seed_offset):
        rows = []
        for day in range(30):
            price = Random(day if day < 20 else day + seed_offset).uniform(9, 11)
            rows.append(
                make_stock_row(
                    "A", make_timestamp(day), price, day_low=8.0, day_high=price
                )
            )
        quotes_df = create_raw_df(spark, STOCKS, rows)
        range_df = forecasts.build_range_examples(quotes_df).drop(
            "actual_range", "label"
        )
        direction_df = forecasts.build_direction_examples(
            daily_returns(daily_closes(quotes_df, STOCKS))
        )
        features_df = range_df.join(
            direction_df.drop("went_up", "label"), ["symbol", "market_day"]
        )
        return features_df.where(F.col("market_day") <= make_timestamp(20).date())

    assert_same(build_features_through_day_20(100), build_features_through_day_20(200))


def test_risk_clusters_converge_and_are_ordered_by_volatility(spark, data_dir):
    result_df = queries.risk_clusters(spark, data_dir)
    returns = (
        run_reference_query(data_dir, "stock_returns")
        .to_pandas()
        .groupby("symbol")
        .daily_return
    )
    expected = [
        (symbol, r.mean(), r.std(ddof=0)) for symbol, r in returns if len(r) >= 12
    ]
    assert_rows(result_df.drop("cluster_id"), expected)

    profiles = result_df.toArrow().to_pandas()
    features = profiles[["mean_return", "return_volatility"]]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(profiles.cluster_id).mean()
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.return_volatility.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == profiles.cluster_id).all()


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_identical_stocks_share_a_cluster_and_no_cluster_is_empty(spark, kinds):
    amplitudes = {f"s{n}": min(n, kinds - 1) for n in range(30)}
    returns_df = create_returns_df(
        spark, {symbol: [a / 8, -a / 8] * 6 for symbol, a in amplitudes.items()}
    )
    assert_rows(
        cluster_risk_profiles(returns_df).select("symbol", "cluster_id"),
        amplitudes.items(),
    )


def test_clustering_separates_extreme_feature_values(spark):
    amplitudes = {f"s{n}": n * 1e120 for n in range(4)}
    returns_df = create_returns_df(
        spark, {symbol: [a, 0.0] * 6 for symbol, a in amplitudes.items()}
    )
    assert_rows(
        cluster_risk_profiles(returns_df).select("symbol", "cluster_id"),
        zip(amplitudes, range(4)),
    )


def test_range_forecast_and_clustering_tolerate_extreme_price_outlier(spark):
    rows = [
        make_stock_row(
            symbol,
            make_timestamp(day),
            10.0 + day % period,
            day_low=9.0,
            day_high=10.0 + day % period,
        )
        for symbol, period in {"A": 2, "B": 3, "C": 5}.items()
        for day in range(15)
    ]
    rows[5] |= {"current_price": 5e-324, "day_low": 5e-324}
    quotes_df = create_raw_df(spark, STOCKS, rows)

    examples_df = forecasts.build_range_examples(quotes_df)
    predictions_df = forecasts.forecast_ranges(
        examples_df, forecasts.train_range_model(examples_df)
    )
    assert np.isfinite(collect_rows(predictions_df, "predicted_range")).all()
    profiles_df = cluster_risk_profiles(daily_returns(daily_closes(quotes_df, STOCKS)))
    assert collect_rows(profiles_df.orderBy("cluster_id"), "symbol")[-1] == ("A",)


def test_factors_match_numpy_svd(spark, data_dir):
    returns = run_reference_query(data_dir, "stock_returns").to_pandas()
    matrix = returns.pivot(index="market_day", columns="symbol", values="daily_return")
    matrix = matrix.loc[:, (matrix.count() >= 20) & (matrix.nunique() > 1)]
    standardized = (matrix - matrix.mean()) / matrix.std(ddof=0)
    _, singular_values, components = np.linalg.svd(standardized.fillna(0))
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    expected = [
        (factor + 1, symbol, loading, variance_ratios[factor])
        for factor, component in enumerate(components[:3])
        for symbol, loading in zip(matrix.columns, component * np.sign(component.sum()))
    ]
    assert_rows(queries.return_factors(spark, data_dir), expected)


def test_zero_variance_factors_are_excluded(spark):
    returns = [0.01, -0.02, 0.03, 0.0] * 5
    returns_df = create_returns_df(
        spark, {"a": returns, "b": [2 * r for r in returns], "flat": [0.1] * 20}
    )
    assert_rows(
        compute_principal_factors(returns_df),
        [(1, symbol, 0.5**0.5, 1.0) for symbol in "ab"],
    )


def test_regimes_detect_high_volatility_period_and_label_flat_assets_calm(spark):
    volatile_days = range(60, 100)
    log_returns = np.random.default_rng(1).normal(
        0, [0.05 if n in volatile_days else 0.005 for n in range(160)]
    )
    histories = {
        "stormy": np.exp(log_returns.cumsum()).tolist(),
        "flat": [1.0] * 30,
        "once": [1.0],
    }
    rows = [
        ("stocks", a, make_timestamp(n).date(), c)
        for a in histories
        for n, c in enumerate(histories[a])
    ]
    schema = "asset_class string, asset string, market_day date, close_price double"

    labels = collect_rows(
        label_regimes(create_df(spark, rows, schema)), "asset", "market_day", "regime"
    )
    turbulent = {(asset, day) for asset, day, regime in labels if regime == "turbulent"}
    assert len(labels) == len(rows)
    assert (
        len(turbulent ^ {("stormy", make_timestamp(n).date()) for n in volatile_days})
        <= 4
    )


def test_every_stock_close_is_assigned_a_regime(spark, data_dir):
    labels_df = queries.volatility_regimes(spark, data_dir).where(
        "asset_class = 'stocks'"
    )
    valid_df = labels_df.where(
        "turbulent_probability BETWEEN 0 AND 1 AND NOT isnan(regime_volatility)"
    )
    closes = run_reference_query(data_dir, "stock_closes").select(
        ["symbol", "market_day", "close_price"]
    )
    assert_same(
        valid_df.selectExpr("asset AS symbol", "market_day", "close_price"), closes
    )


def test_forecasts_generalize_from_small_training_set(spark):
    rng, rows = Random(3), []
    for n in range(12):
        price = 50.0
        daily_range = rng.uniform(0.01, 0.03)
        drift = rng.choice([-1, 1])
        for day in range(40):
            drift *= -1 if rng.random() < 0.15 else 1
            price *= 1 + drift * rng.uniform(0.001, 0.02)
            daily_range *= rng.gauss(1.03, 0.01)
            rows.append(
                make_stock_row(
                    f"s{n}",
                    make_timestamp(day),
                    price,
                    day_low=1.0,
                    day_high=1 + daily_range,
                )
            )
    quotes_df = create_raw_df(spark, STOCKS, rows)
    day = F.col("market_day")

    examples_df = forecasts.build_range_examples(quotes_df)
    is_train = day < make_timestamp(3).date()
    model = forecasts.train_range_model(examples_df.where(is_train))
    predictions = (
        forecasts.forecast_ranges(examples_df.where(~is_train), model)
        .toArrow()
        .to_pandas()
    )
    errors = (
        predictions[["predicted_range", "previous_range"]]
        .sub(predictions.actual_range, axis=0)
        .abs()
    )
    assert model.rows == 24 and len(predictions) > 400
    assert errors.predicted_range.mean() < errors.previous_range.mean()

    examples_df = forecasts.build_direction_examples(
        daily_returns(daily_closes(quotes_df, STOCKS))
    )
    is_train = day < make_timestamp(4).date()
    model = forecasts.train_direction_model(examples_df.where(is_train))
    predictions = (
        forecasts.forecast_directions(examples_df.where(~is_train), model)
        .toArrow()
        .to_pandas()
    )
    momentum_auc = compute_roc_auc(predictions.previous_return, predictions.went_up)
    assert model.rows == 24 and len(predictions) > 400
    assert (
        compute_roc_auc(predictions.up_probability, predictions.went_up)
        >= momentum_auc - 0.03
    )


def test_regimes_recover_turbulent_period_and_volatility_from_short_history(spark):
    log_returns = [
        0,
        0.002,
        -0.001,
        0.002,
        0.4,
        -0.4,
        0.4,
        -0.4,
        0.001,
        -0.002,
        0.001,
        0.002,
    ]
    closes = np.exp(np.cumsum(log_returns)).tolist()
    rows = [
        ("crypto", "c", make_timestamp(day).date(), close)
        for day, close in enumerate(closes)
    ]
    schema = "asset_class string, asset string, market_day date, close_price double"
    turbulent_df = label_regimes(create_df(spark, rows, schema)).where(
        "regime = 'turbulent' AND converged"
    )
    volatility = F.round("regime_volatility", 1)
    assert_rows(
        turbulent_df.select("market_day", volatility),
        [(make_timestamp(n).date(), 0.4) for n in range(4, 8)],
    )
