"""Per-key deduplication and top-N selection."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Tied rows must be identical.

    Uses an aggregation instead of a window, so duplicate keys are combined before the shuffle.
    """
    return _select_per_key(F.min_by, df, key, order_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. Tied rows must be identical."""
    return _select_per_key(F.max_by, df, key, order_by)


def top_per_key(
    df: DataFrame, key: Sequence[str], count: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order_by``, with a 1-based rank in ``place``.

    Spark applies the limit both before and after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def deduplicate_locally(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication, so every duplicate of a hot key
    would otherwise be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "row", pa.array(range(len(batch)), pa.int32())
            )
            first_indices = indexed.group_by(list(key)).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _select_per_key(
    agg_func: Callable[..., Column],
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    columns = df.columns
    value_cols = [column for column in columns if column not in key]
    if len(order_by) == 1:
        # Aggregating each column separately allows hash aggregation of numbers and column pruning.
        selected = df.groupBy(*key).agg(
            *(agg_func(c, order_by[0]).alias(c) for c in value_cols)
        )
    else:
        row = agg_func(F.struct(*value_cols), F.struct(*order_by))
        selected = df.groupBy(*key).agg(row.alias("_row")).select(*key, "_row.*")
    return selected.select(*columns)
