"""Bronze ingestion: store topic messages unvalidated, deduplicated by name and second."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteloom.assets import AssetClass
from quoteloom.functions.json_text import with_parsed_record
from quoteloom.operators.keyed import last_per_key
from quoteloom.plans.lakehouse import Branch
from quoteloom.plans.records import ARRIVAL_COLUMNS, arrived_later
from quoteloom.session import cached, run_concurrently
from quoteloom.streaming.runner import start_foreach_batch


def with_object_key(df: DataFrame, asset: AssetClass) -> DataFrame:
    """Add each message's name, ``ts`` and ``object_key``; the key is null for malformed messages.

    A missing name or time is defaulted in the key, not in the payload. The time defaults to the
    broker timestamp rather than the wall clock, so replays produce the same key.
    """
    record = F.col("record")
    name = F.coalesce(record[asset.name], F.lit(asset.unnamed))
    epoch_seconds = F.coalesce(record[asset.time], F.unix_seconds("broker_time"))
    key = F.concat(
        F.concat_ws("/", F.lit(asset.label), name, epoch_seconds), F.lit(".json")
    )
    return with_parsed_record(
        df, "payload", {asset.name: "string", asset.time: "bigint"}
    ).select(
        F.when(record.isNotNull(), key).alias("object_key"),
        name.alias(asset.name),
        epoch_seconds.alias("ts"),
        *df.columns,
    )


def store_messages(messages_df: DataFrame, branch: Branch) -> None:
    """Upsert the latest message per key into bronze and dead-letter malformed messages."""
    with cached(with_object_key(messages_df, branch.asset)) as df:
        valid_df = df.filter(F.col("object_key").isNotNull()).withColumnRenamed(
            "payload", "body"
        )
        invalid_df = df.filter(F.col("object_key").isNull()).withColumn(
            "reason", F.lit("malformed")
        )
        latest_df = last_per_key(valid_df, ["object_key"], *ARRIVAL_COLUMNS)
        store_and_dead_letter(
            partial(branch.bronze.upsert, latest_df, arrived_later), invalid_df, branch
        )


def store_and_dead_letter(
    store: Callable[[], None], invalid_df: DataFrame, branch: Branch
) -> None:
    """Run ``store`` and write ``invalid_df`` to the dead-letter table, deduplicating redeliveries.

    Both read the same cached batch. The count populates the cache first, so it is parsed only once.
    """
    tasks = [store]
    if invalid_df.count():
        dead_letters_df = invalid_df.select(
            *ARRIVAL_COLUMNS, "payload", "reason"
        ).distinct()
        tasks.append(partial(branch.dead_letters.insert_absent, dead_letters_df))
    run_concurrently(branch.spark, *tasks)


def read_records(branch: Branch, name: str) -> DataFrame:
    """Read the bronze records for ``name``. Files are sorted by key, enabling data skipping."""
    has_key_prefix = F.col("object_key").startswith(f"{branch.asset.label}/{name}/")
    return branch.bronze.read().filter(
        has_key_prefix & (F.col(branch.asset.name) == name)
    )


def ingest(
    stream_df: DataFrame, branch: Branch, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Stream messages into the branch's bronze table, resuming from ``checkpoint``."""
    return start_foreach_batch(
        stream_df, lambda df: store_messages(df, branch), checkpoint, interval
    )
