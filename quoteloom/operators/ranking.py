"""Exact ranks and medians within groups that are too large for one task.

A group's values are split into narrow logarithmic buckets. Each bucket is ranked independently,
then offset by the cumulative size of the preceding buckets, of which there are few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_DOUBLING = 64
_BELOW_SMALLEST_EXPONENT = -1100


def rank_values(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows ``below``, ``tied`` and ``above`` for each distinct finite value per group."""
    counts_df = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("tied"))
    counts_df = counts_df.withColumn("band", _log_bucket(F.col(value_col)))

    window = Window.partitionBy(*group_cols)
    buckets_df = (
        counts_df.groupBy(*group_cols, "band")
        .agg(F.sum("tied").alias("size"))
        .withColumn(
            "before_band", F.sum("size").over(window.orderBy("band")) - F.col("size")
        )
        .withColumn("total", F.sum("size").over(window))
    )
    bucket_window = Window.partitionBy(*group_cols, "band").orderBy(value_col)
    cumulative_count = F.col("before_band") + F.sum("tied").over(bucket_window)
    return counts_df.join(buckets_df, [*group_cols, "band"]).select(
        *group_cols,
        value_col,
        (cumulative_count - F.col("tied")).alias("below"),
        "tied",
        (F.col("total") - cumulative_count).alias("above"),
    )


def compute_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact ``median``, averaging the middle two for an even row count."""
    is_middle = F.abs(F.col("below") - F.col("above")) <= F.col("tied")
    middle_df = rank_values(df, group_cols, value_col).filter(is_middle)
    return middle_df.groupBy(*group_cols).agg(F.avg(value_col).alias("median"))


def _log_bucket(value: Column) -> Column:
    """Return a bucket index that is non-decreasing in ``value``; each bucket is about 1% wide."""
    magnitude = F.floor(
        (F.log2(F.abs(value)) - _BELOW_SMALLEST_EXPONENT) * _BUCKETS_PER_DOUBLING
    )
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
