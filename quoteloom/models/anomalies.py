"""Anomaly detection for quotes, relative to a baseline for each stock or coin.

The model is a profile of each feature's median and 5th to 95th percentile range. Quantiles are
robust to outliers in the training data. An asset's profile is shrunk towards that of its asset
class, with stronger shrinkage for assets with less history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from quoteloom.functions.numeric import array_median, is_finite
from quoteloom.functions.utc import HOUR, MINUTE, seconds_between
from quoteloom.operators.neighbours import with_bounded_window_columns
from quoteloom.operators.salting import broadcast_or_salted_join
from quoteloom.plans.unified import ASSET, QUOTE

# Lower bound on each feature's scale, for assets where the feature is constant.
_MIN_FEATURE_SCALES = {
    "price_move": 0.005,
    "day_range": 0.02,
    "outside_range": 0.005,
    "turnover": 0.25,
    "pause": 1.0,
    "market_lag": 1.0,
    "load_delay": 1.0,
}
_QUANTILE_LEVELS = [0.05, 0.5, 0.95]
_QUANTILE_ACCURACY = 1_000
# Quote count at which an asset's profile and its class profile have equal weight.
_SHRINKAGE_PSEUDOCOUNT = 60

# Minimum score to flag a quote, as a distance from the median in units of the feature scale.
ANOMALY_THRESHOLD = 8.0


def extract_quote_features(quotes: DataFrame) -> DataFrame:
    """Compute features for each quote in the unified table; null where a feature does not apply.

    The price move is relative to the median of the previous three quotes, so that the quote after
    a spike is not flagged too. It is scaled down as the gap since the previous quote grows.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "before": F.array(
                *(F.lag("price", offset).over(window) for offset in (1, 2, 3))
            ),
            "waited": seconds_between(F.lag("quote_time").over(window), "quote_time"),
        }

    price = F.col("price")
    low = F.col("day_low")
    high = F.col("day_high")
    median_price = array_median(F.array_compact("before"))
    gap_seconds = F.col("waited")
    features = {
        "price_move": _relative_difference(price, median_price)
        / (1 + F.sqrt(gap_seconds / HOUR)),
        "day_range": _relative_difference(high, low),
        "outside_range": F.greatest(
            _relative_difference(price, high),
            _relative_difference(low, price),
            F.lit(0.0),
        ),
        "turnover": F.log(F.try_divide("volume_24h", "market_cap")),
        "pause": F.asinh(gap_seconds / MINUTE),
        "market_lag": F.asinh(seconds_between("market_time", "quote_time") / MINUTE),
        "load_delay": F.asinh(seconds_between("quote_time", "loaded_at") / MINUTE),
    }
    return with_bounded_window_columns(
        quotes, ASSET, "quote_time", 3, build_lag_columns
    ).select(
        *QUOTE,
        "price",
        *(
            F.when(is_finite(value), value).alias(name)
            for name, value in features.items()
        ),
    )


@dataclass(frozen=True)
class QuoteProfiles:
    """Fitted profiles: one row per asset class (with a null ``asset``) and one per known asset."""

    rows: DataFrame

    @classmethod
    def train(cls, features: DataFrame, path: str) -> None:
        """Fit profiles on historical quote features and write them to a new directory."""
        quantiles = [
            F.percentile_approx(c, _QUANTILE_LEVELS, _QUANTILE_ACCURACY).alias(c)
            for c in _MIN_FEATURE_SCALES
        ]
        profiles = features.groupingSets([ASSET, ["asset_class"]], *ASSET).agg(
            F.count("*").alias("quote_count"), F.struct(*quantiles).alias("profile")
        )
        profiles.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QuoteProfiles:
        return cls(spark.read.parquet(path))

    def score(
        self, features: DataFrame, threshold: float = ANOMALY_THRESHOLD
    ) -> DataFrame:
        """Return each quote's ``anomaly_score``, top feature (``oddest_trait``) and ``is_anomaly``.

        ``own_weight`` is the weight of the asset's profile when blended with its class profile.
        The other three columns are null for asset classes not seen in training.
        """
        is_class_row = F.col("asset").isNull()
        weight = 1 / (1 + (_SHRINKAGE_PSEUDOCOUNT / F.col("quote_count")) ** 2)
        classes = self.rows.filter(is_class_row).select(
            "asset_class",
            F.col("profile").alias("class_profile"),
            weight.alias("class_weight"),
        )
        assets = self.rows.filter(~is_class_row).select(
            *ASSET, "profile", weight.alias("own_weight")
        )
        feature_scores = (
            broadcast_or_salted_join(
                features, assets, ASSET, "quote_time", self.rows.count(), "left"
            )
            .join(
                F.broadcast(classes), "asset_class", "left"
            )  # one row per asset class
            .fillna({"own_weight": 0.0})
            .withColumns(
                {name: _feature_anomaly_score(name) for name in _MIN_FEATURE_SCALES}
            )
        )
        sum_of_squares = sum(F.col(name) * F.col(name) for name in _MIN_FEATURE_SCALES)
        score = F.when(F.col("class_profile").isNotNull(), F.sqrt(sum_of_squares))
        top_feature = F.greatest(
            *(
                F.struct(F.col(c).alias("size"), F.lit(c).alias("trait"))
                for c in _MIN_FEATURE_SCALES
            )
        )
        return feature_scores.select(
            *QUOTE,
            "price",
            score.alias("anomaly_score"),
            F.when(score > 0, top_feature["trait"]).alias("oddest_trait"),
            (score >= threshold).alias("is_anomaly"),
            "own_weight",
        )


def _relative_difference(value: Column, other: Column) -> Column:
    """Return the difference divided by the mean absolute value, in [-2, 2] regardless of signs."""
    return F.try_divide(2 * (value - other), F.abs(value) + F.abs(other))


def _blended_quantile(feature: str, index: int) -> Column:
    asset_q, class_q = (
        F.get(F.col(c)[feature], index) for c in ("profile", "class_profile")
    )
    return class_q + F.coalesce(F.col("own_weight") * (asset_q - class_q), F.lit(0.0))


def _feature_anomaly_score(feature: str) -> Column:
    """Return a feature's distance from its median, divided by the quantile spread on that side.

    One outlier can set the spread in a small sample, so it is shrunk for classes with few quotes.
    """
    value = F.col(feature)
    low, median, high = (
        _blended_quantile(feature, i) for i in range(len(_QUANTILE_LEVELS))
    )
    scale = F.when(value > median, high - median).otherwise(median - low) * F.col(
        "class_weight"
    )
    score = F.abs(value - median) / F.greatest(
        scale, F.lit(_MIN_FEATURE_SCALES[feature])
    )
    return F.coalesce(score, F.lit(0.0))
