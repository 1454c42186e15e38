"""``lag`` and ``lead`` over a key's full history, without processing it in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteloom.functions.utc import utc_date
from quoteloom.session import get_parallelism


def with_bounded_window_columns(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    max_offset: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that look at most ``max_offset`` rows back or ahead.

    Rows are ordered by ``time_col``, which must be unique per key. A window per key and day is
    correct for all but the first and last ``max_offset`` rows. Those boundary rows are recomputed
    over the first and last ``2 * max_offset`` rows of each day, where they have the same
    neighbours as in the full series.
    """
    window = Window.partitionBy(*key_cols, "_day").orderBy(time_col)

    def is_near_boundary(n: int) -> Column:
        return (
            F.lag(time_col, n).over(window).isNull()
            | F.lead(time_col, n).over(window).isNull()
        )

    flagged_df = df.withColumn("_day", utc_date(time_col)).withColumns(
        {
            "_unsettled": is_near_boundary(max_offset),
            "_kept": is_near_boundary(2 * max_offset),
        }
    )
    interior_df = flagged_df.withColumns(dict(build_columns(window))).filter(
        "NOT _unsettled"
    )

    # Set the partition count explicitly, or Spark runs the smaller side of the union in one task.
    context_df = flagged_df.filter("_kept").repartition(
        get_parallelism(df.sparkSession), *key_cols
    )
    key_window = Window.partitionBy(*key_cols).orderBy(time_col)
    boundary_df = context_df.withColumns(dict(build_columns(key_window))).filter(
        "_unsettled"
    )
    return interior_df.unionByName(boundary_df).drop("_day", "_unsettled", "_kept")
