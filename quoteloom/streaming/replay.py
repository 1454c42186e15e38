"""Replay stored messages in broker-time order for order-sensitive streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteloom.session import new_run_folder
from quoteloom.sources.datasets import MESSAGE_SCHEMA, stream_parquet
from quoteloom.sources.files import Folder

_SLICE_ROWS_PER_CORE = 500_000
_FILES_PER_CORE = 2


def replay_in_order(
    spark: SparkSession,
    path: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    rows_per_slice: int | None = None,
) -> None:
    """Replay the messages at ``path`` through a query that processes available data and stops.

    The source files are not ordered by time. Unless all messages fit in one batch, they are
    range-partitioned into slices by broker time, and the query is resumed once per slice.
    """
    cores = spark.sparkContext.defaultParallelism
    rows_per_slice = rows_per_slice or cores * _SLICE_ROWS_PER_CORE
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    num_slices = math.ceil(messages.count() / rows_per_slice)
    if num_slices <= 1:
        start_query(
            stream_parquet(spark, path, MESSAGE_SCHEMA, paced=False)
        ).awaitTermination()
        return

    broker_micros = F.unix_micros("broker_time")
    percentiles = [i / num_slices for i in range(1, num_slices)]
    (boundaries,) = messages.select(
        F.percentile_approx(broker_micros, percentiles)
    ).first()
    slice_id = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < broker_micros)
    )

    # Write each slice as a few files per core; otherwise a single task would decode its batch.
    folder = Folder(spark, new_run_folder(spark, "replay"))
    num_files = cores * _FILES_PER_CORE
    sliced = messages.repartition(num_files).withColumn(
        "slice", F.format_string("%09d", slice_id)
    )
    sliced.write.partitionBy("slice").parquet(f"{folder.location}/held")
    folder.make("released")
    for name in folder.names("held"):
        if name.startswith("slice="):
            folder.move(f"held/{name}", f"released/{name.removeprefix('slice=')}")
            source_glob = f"{folder.location}/released/*"
            start_query(
                stream_parquet(spark, source_glob, MESSAGE_SCHEMA, paced=False)
            ).awaitTermination()
