"""Gap detection in integer sequences, such as topic offsets or quote timestamps in seconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def profile_gaps(
    df: DataFrame,
    key: Sequence[str],
    position_col: str,
    block_bits: Sequence[int] = (18,),
) -> DataFrame:
    """Compute per-key gap statistics for the integer column ``position_col``.

    Returns ``row_count``, ``position_count`` (distinct), ``first``, ``last``, ``gap_count`` (steps
    greater than 1), ``widest_step`` and ``widest_from`` (the start of the earliest widest step).
    The last two are null for keys with a single position.

    Positions are merged hierarchically, into blocks of ``2 ** bits`` for each of the ascending
    ``block_bits`` and then into one row per key, so no task sorts all positions of a key.
    """
    spans = df.groupBy(*key, F.col(position_col).alias("first")).agg(
        F.count("*").alias("row_count")
    )
    spans = spans.withColumns(
        {
            "last": F.col("first"),
            "position_count": F.lit(1),
            "gap_count": F.lit(0),
            "widest": F.lit(None).cast("struct<minus_step: bigint, start: bigint>"),
        }
    )
    for bits in block_bits:
        block_col = f"block_of_{bits}_bits"
        spans = _merge(
            spans.withColumn(block_col, F.shiftright("first", bits)), [*key, block_col]
        )
    widest_cols = {
        "widest_step": -F.col("widest.minus_step"),
        "widest_from": F.col("widest.start"),
    }
    return _merge(spans, key).withColumns(widest_cols).drop("widest")


def _merge(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's disjoint spans into one, counting the gaps between them."""
    previous_end = F.col("before")
    step = F.col("first") - previous_end
    step_struct = F.when(
        step.isNotNull(),
        F.struct((-step).alias("minus_step"), previous_end.alias("start")),
    )
    return (
        spans.withColumn(
            "before",
            F.lag("last").over(Window.partitionBy(*group_cols).orderBy("first")),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("position_count").alias("position_count"),
            (F.sum("gap_count") + F.count_if(step > 1)).alias("gap_count"),
            F.min(F.least("widest", step_struct)).alias("widest"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
