"""Queries that run the models against a data directory.

Queries with a train/test split save their model to the shared folder and reload it for scoring,
as separate training and scoring jobs would.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.analytics.closes import daily_closes, read_stock_returns
from quoteloom.assets import ASSET_CLASSES, CRYPTO, STOCKS
from quoteloom.models import forecasts
from quoteloom.models.anomalies import QuoteProfiles, extract_quote_features
from quoteloom.models.autoregression import coin_autoregressions
from quoteloom.models.clusters import cluster_risk_profiles
from quoteloom.models.factors import compute_principal_factors
from quoteloom.models.linear import LinearModel
from quoteloom.models.regimes import label_regimes
from quoteloom.operators.keyed import union_all
from quoteloom.plans.silver import read_quotes
from quoteloom.session import materialize, new_run_folder

# Models are trained on days before this date and score days on or after it.
TRAINING_CUTOFF = date(2026, 2, 16)


def range_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each stock's predicted and actual daily high-low range."""
    quotes = read_quotes(spark, data_dir, STOCKS)
    model_path = new_run_folder(spark, "range-model")
    train, test = _train_test_split(
        materialize(forecasts.build_range_examples(quotes), "examples"), cutoff
    )
    forecasts.train_range_model(train).save(spark, model_path)
    return forecasts.forecast_ranges(test, LinearModel.load(spark, model_path))


def direction_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the probability of a higher close and the actual outcome per stock and market day."""
    returns = read_stock_returns(spark, data_dir)
    model_path = new_run_folder(spark, "direction-model")
    train, test = _train_test_split(
        materialize(forecasts.build_direction_examples(returns), "examples"), cutoff
    )
    forecasts.train_direction_model(train).save(spark, model_path)
    return forecasts.forecast_directions(test, LinearModel.load(spark, model_path))


def crypto_return_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an autoregressive model for each coin and predict its next daily close."""
    return coin_autoregressions(
        daily_closes(read_quotes(spark, data_dir, CRYPTO), CRYPTO)
    )


def risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into four risk profiles by the mean and volatility of their daily returns."""
    return cluster_risk_profiles(read_stock_returns(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's loadings on the top three principal components of daily returns."""
    return compute_principal_factors(read_stock_returns(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day of each stock and coin calm or turbulent, relative to the asset's history."""
    closes = union_all(
        daily_closes(read_quotes(spark, data_dir, asset), asset)
        .withColumnRenamed(asset.name, "asset")
        .withColumn("asset_class", F.lit(asset.label))
        for asset in ASSET_CLASSES
    )
    return label_regimes(closes)


def _train_test_split(examples: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("market_day") < cutoff
    return examples.filter(is_train), examples.filter(~is_train)
