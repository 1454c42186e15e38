"""Many-to-one joins on skewed keys.

Spark splits a skewed join automatically only if both sides come directly from a shuffle. A side
that was just aggregated by the join key does not, so the hot key ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.session import get_parallelism

# Maximum number of rows to broadcast: a few tens of megabytes for narrow rows.
BROADCAST_ROWS = 200_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using a salt. Reads ``df`` twice.

    Each key's rows are spread over one salt value per task by hashing ``salt_col``. Lookup rows
    are replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    num_salts = get_parallelism(df.sparkSession)
    salted_df = df.withColumn("_shard", F.pmod(F.xxhash64(salt_col), F.lit(num_salts)))
    replicated_df = (
        salted_df.select(*key_cols, "_shard").distinct().join(lookup_df, list(key_cols))
    )
    return salted_df.join(replicated_df, [*key_cols, "_shard"], how).drop("_shard")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    salt_col: str,
    key_count: int,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` (at most ``key_count`` rows) is small, else salt."""
    if key_count <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(key_cols), how)
    return salted_join(df, lookup_df, key_cols, salt_col, how)
