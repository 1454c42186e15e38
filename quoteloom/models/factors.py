"""Principal component analysis (PCA) of daily stock returns.

The number of stocks is unbounded, while the number of days is limited by the calendar. PCA
therefore treats days as features, using a days-by-days covariance matrix aggregated over stocks.
Each stock's loading is its projection onto a component.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.columns import with_column_once
from quoteloom.operators.correlation import collect_series
from quoteloom.session import materialize

_SCHEMA = "factor int, symbol string, loading double, variance_share double"
_VARIANCE_EPSILON = 1e-12


def compute_principal_factors(
    returns: DataFrame, count: int = 3, min_days: int = 20
) -> DataFrame:
    """Return the ``loading`` for each factor and stock, with the factor's ``variance_share``.

    Returns are standardised per stock and missing days are filled with 0. Each factor's loadings
    have unit norm, with the sign chosen so that their sum is non-negative.
    """
    series = materialize(
        _build_standardized_series(returns, min_days), "standardized-returns"
    )
    calendar = sorted(
        day for (day,) in series.select(F.explode("days")).distinct().collect()
    )
    if not calendar:
        return returns.sparkSession.createDataFrame([], _SCHEMA)

    aligned_values = F.transform(
        F.lit(calendar),
        lambda day: F.coalesce(F.try_element_at("by_day", day), F.lit(0.0)),
    )
    vectors = with_column_once(
        series, "by_day", F.map_from_arrays("days", "values")
    ).select(F.col("name").alias("symbol"), aligned_values.alias("values"))
    # MLlib centres each day across stocks. Including each vector's negation makes that a no-op.
    signed_values = F.explode(
        F.array("values", F.transform("values", lambda value: -value))
    )
    augmented = vectors.select(signed_values.alias("image")).select(
        array_to_vector("image").alias("vector")
    )
    model = PCA(k=min(count, len(calendar)), inputCol="vector", outputCol="scores").fit(
        augmented
    )
    variance_shares = [
        share
        for share in model.explainedVariance.toArray().tolist()
        if share > _VARIANCE_EPSILON
    ]

    scored = model.transform(vectors.withColumn("vector", array_to_vector("values")))
    scores = [vector_to_array("scores")[index] for index in range(len(variance_shares))]
    signed_norms = scored.select(
        *(F.sqrt(F.sum(s * s)) * F.when(F.sum(s) < 0, -1).otherwise(1) for s in scores)
    ).first()
    factors = [
        F.struct(
            F.lit(factor_id).alias("factor"),
            "symbol",
            (score / norm).alias("loading"),
            F.lit(share).alias("variance_share"),
        )
        for factor_id, (score, norm, share) in enumerate(
            zip(scores, signed_norms, variance_shares), start=1
        )
    ]
    return scored.select(F.inline(F.array(*factors)))


def _build_standardized_series(returns: DataFrame, min_days: int) -> DataFrame:
    window = Window.partitionBy("symbol")
    daily_return = F.col("daily_return")
    is_eligible = (F.count("*").over(window) >= min_days) & (
        F.min(daily_return).over(window) < F.max(daily_return).over(window)
    )
    z_score = F.try_divide(
        daily_return - F.avg(daily_return).over(window),
        F.stddev_pop(daily_return).over(window),
    )
    standardized = returns.withColumn("score", F.when(is_eligible, z_score)).filter(
        F.col("score").isNotNull()
    )
    return collect_series(standardized, "symbol", "market_day", "score")
