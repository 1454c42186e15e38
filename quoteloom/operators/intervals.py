"""Time interval operators: sessionisation and runs of unchanged values (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.utc import shift, utc_date


def merge_intervals(
    intervals: DataFrame, key: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap_seconds`` apart.

    Input and output have ``start``, ``end`` and an ``events`` count. Intervals are merged within
    each day first, so the task handling a key's full history receives only a few sessions per day.
    """
    daily_sessions = _merge(
        intervals.withColumn("day", utc_date("start")), [*key, "day"], gap_seconds
    )
    return _merge(daily_sessions, key, gap_seconds)


def find_value_runs(
    df: DataFrame, key: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Find each key's maximal runs of equal ``value_cols``, ordered by a unique ``time_col``.

    Returns the values, ``valid_from``, ``valid_to`` (the next run's start) and ``row_count``.
    Comparisons are null-safe. Runs are found within each day, and only a day's first and last runs
    are then compared across days.
    """
    daily_runs = _find_daily_runs(df, key, time_col, value_cols)
    columns = [*key, "valid_from", "valid_to", "value.*", "row_count"]
    boundary_runs = _merge_runs(daily_runs.filter("at_border"), key).select(*columns)
    return (
        daily_runs.filter("NOT at_border").select(*columns).unionByName(boundary_runs)
    )


def _merge(
    intervals: DataFrame, group_cols: Sequence[str], gap_seconds: int
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", F.col("start") > shift(max_previous_end, gap_seconds)
        )
        .withColumn("number", F.count_if("opens").over(window))
        .groupBy(*group_cols, "number")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("events").alias("events"),
        )
        .drop("number")
    )


def _find_daily_runs(
    df: DataFrame, key: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row of each run, deriving run lengths from the rows remaining in the day."""
    day_window = Window.partitionBy(*key, "day").orderBy(time_col)
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_markers = {
        "opens": ~F.col("value").eqNullSafe(F.lag("value").over(day_window)),
        "left": F.count("*").over(full_day_window)
        - F.row_number().over(day_window)
        + 1,
    }
    df = df.withColumns({"day": utc_date(time_col), "value": F.struct(*value_cols)})
    run_starts = df.withColumns(run_markers).filter("opens")
    valid_to = F.lead(time_col).over(day_window)
    return run_starts.select(
        *key,
        "value",
        F.col(time_col).alias("valid_from"),
        valid_to.alias("valid_to"),
        (F.col("left") - F.lead("left", default=0).over(day_window)).alias("row_count"),
        (F.lag(time_col).over(day_window).isNull() | valid_to.isNull()).alias(
            "at_border"
        ),
    )


def _merge_runs(runs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each open-ended run with the next if values match, else end it at the next's start."""
    window = Window.partitionBy(*group_cols).orderBy("valid_from")
    same_value = F.col("value").eqNullSafe(F.lag("value").over(window))
    is_continuation = same_value & F.lag("valid_to").over(window).isNull()
    run_end = F.coalesce("valid_to", F.lead("valid_from").over(window))
    return (
        runs.withColumns({"opens": ~is_continuation, "ends": run_end})
        .withColumn("number", F.count_if("opens").over(window))
        .groupBy(*group_cols, "number", "value")
        .agg(
            F.max_by("ends", "valid_from").alias("valid_to"),
            F.min("valid_from").alias("valid_from"),
            F.sum("row_count").alias("row_count"),
        )
    )
