"""Polls to topics: publish each usable quote provider response as one JSON message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteloom.assets import STOCKS, AssetClass
from quoteloom.functions.columns import with_column_once
from quoteloom.functions.json_text import (
    get_nested_object,
    is_strict_object,
    set_fields,
)
from quoteloom.sources.topics import Topic
from quoteloom.streaming.runner import start


def is_http_success() -> Column:
    """Check whether a poll's ``http_status`` indicates success; null if there was no response."""
    return F.col("http_status").between(200, 399)


def filter_parseable_polls(polls: DataFrame) -> DataFrame:
    """Return the successful polls whose response body is a single strict JSON object."""
    return polls.filter(is_http_success() & is_strict_object(F.col("body")))


def build_poll_messages(polls: DataFrame, asset: AssetClass) -> DataFrame:
    """Build one message per usable poll, in batch or streaming mode. Prices are not validated.

    Stock responses lack the requested symbol and the poll time, so both are added. Crypto responses
    have their own timestamp and are nested under the coin name, which is moved into the record.
    """
    name = F.col(asset.name)
    if asset is STOCKS:
        record = F.col("body")
        tags = {asset.name: name, asset.time: F.unix_seconds("polled_at")}
    else:
        record = get_nested_object(F.col("body"), name)
        tags = {asset.name: name}
    return (
        with_column_once(filter_parseable_polls(polls), "record", record)
        .filter(F.col("record").isNotNull())
        .select(
            "poll_id",
            name.alias("asset"),
            "polled_at",
            set_fields(F.col("record"), tags).alias("payload"),
        )
    )


def publish(
    polls: DataFrame,
    asset: AssetClass,
    topic: Topic,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish a stream of polls to a topic."""
    return start(
        topic.sink(build_poll_messages(polls, asset)), checkpoint_dir, trigger_interval
    )
