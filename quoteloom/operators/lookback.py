"""Time-series lookback operators: as-of joins and rolling 24-hour statistics.

Both partition by key and day, replicating the earlier rows that each day needs. Quotes are unique
per second, so partition size is bounded even for hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.numeric import clamp
from quoteloom.functions.utc import DAY, shift, utc_date
from quoteloom.operators.keyed import union_all


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    max_age_seconds: int,
) -> DataFrame:
    """Join each left row to the latest right row at or before it, within ``max_age_seconds``.

    Each side must be unique per key and time. Unmatched rows have null right columns.
    """
    combined_df = union_all(
        df.select(*key_cols, F.struct(*df.drop(*key_cols).columns).alias(side))
        for side, df in {"_left": left, "_right": right}.items()
    )
    return _match_latest(
        combined_df, key_cols, left_time_col, right_time_col, max_age_seconds
    )


def asof_self_join(
    df: DataFrame,
    right_cols: Mapping[str, str],
    key_cols: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    max_age_seconds: int,
) -> DataFrame:
    """As-of join ``df`` to a subset of its own columns, evaluating ``df`` only once.

    ``right_cols`` maps each right-side output name to its source column.
    """
    combined_df = df.select(
        *key_cols,
        F.struct(*df.drop(*key_cols).columns).alias("_left"),
        F.struct(*(F.col(col).alias(name) for name, col in right_cols.items())).alias(
            "_right"
        ),
    )
    return _match_latest(
        combined_df, key_cols, left_time_col, right_time_col, max_age_seconds
    )


def compute_rolling_24h_stats(
    df: DataFrame, key_cols: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Compute the rolling 24-hour ``count``, ``low``, ``high`` and ``mean`` of ``value_col``.

    The window covers the current row and rows with the same key less than 24 hours earlier. A
    sliding frame would re-aggregate them for every row, so this combines two running aggregates:
    the head of the current day and the tail of the previous day.
    """
    price = F.col(value_col)
    original = F.struct(F.col(time_col).alias("clock"), F.lit(True).alias("own"))
    shifted = F.struct(shift(time_col, DAY).alias("clock"), F.lit(False).alias("own"))
    exploded_df = df.select(*key_cols, value_col, F.inline(F.array(original, shifted)))

    window = Window.partitionBy(*key_cols, "day")
    head = window.orderBy("clock").rowsBetween(Window.unboundedPreceding, 0)
    tail = window.orderBy(F.desc("clock"), F.desc("own")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    current = F.when(F.col("own"), price)
    previous = F.when(~F.col("own"), price)
    stats_df = exploded_df.withColumn("day", utc_date("clock")).withColumns(
        {
            "count": F.count(current).over(head) + F.count(previous).over(tail),
            "low": F.least(F.min(current).over(head), F.min(previous).over(tail)),
            "high": F.greatest(F.max(current).over(head), F.max(previous).over(tail)),
            "sum": F.sum(current).over(head)
            + F.coalesce(F.sum(previous).over(tail), F.lit(0.0)),
        }
    )
    mean = clamp(F.col("sum") / F.col("count"), F.col("low"), F.col("high"))
    return stats_df.filter("own").select(
        *key_cols,
        F.col("clock").alias(time_col),
        value_col,
        "count",
        "low",
        "high",
        mean.alias("mean"),
    )


def _match_latest(
    df: DataFrame,
    key_cols: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    max_age_seconds: int,
) -> DataFrame:
    """Replicate each ``_right`` to every day it can match and pick the latest per ``_left``."""
    left_ts = F.col("_left")[left_time_col]
    right_ts = F.col("_right")[right_time_col]
    left_day, right_day, expiry_day = (
        F.unix_date(utc_date(ts))
        for ts in (left_ts, right_ts, shift(right_ts, max_age_seconds))
    )
    days = F.concat(
        F.array(left_day), F.coalesce(F.sequence(right_day, expiry_day), F.array())
    )
    is_left = F.col("_copy") == 0
    running_window = (
        Window.partitionBy(*key_cols, "_day")
        .orderBy(F.coalesce(left_ts, right_ts), is_left)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.select("*", F.posexplode(days).alias("_copy", "_day"))
        .filter(F.col("_day").isNotNull())
        .withColumn("_left", F.when(is_left, F.col("_left")))
        .withColumn("_right", F.when(~is_left, F.col("_right")))
        .withColumn("_right", F.last("_right", ignorenulls=True).over(running_window))
        .filter(is_left)
        .withColumn(
            "_right",
            F.when(right_ts >= shift(left_ts, -max_age_seconds), F.col("_right")),
        )
        .select(*key_cols, "_left.*", "_right.*")
    )
