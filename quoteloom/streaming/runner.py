"""Helpers for starting streaming queries with a checkpoint location and a trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that resumes from ``checkpoint_dir``.

    With a ``trigger_interval``, such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    return start(
        stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch)),
        checkpoint_dir,
        trigger_interval,
    )


def append_to_folder(
    stream: DataFrame,
    path: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics across restarts."""
    return start(
        stream.writeStream.format("parquet").option("path", path),
        checkpoint_dir,
        trigger_interval,
    )
