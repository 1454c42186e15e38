"""Message topics backed by Kafka or by a directory of Parquet files.

Both provide ``msg_offset``, ``msg_partition``, ``broker_time`` and ``payload``, starting from the
earliest message. Each consumer tracks its offsets in its own checkpoint, not in the topic.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quoteloom.sources.datasets import MESSAGE_SCHEMA, stream_parquet

_BATCH_MESSAGES_PER_CORE = 1_000_000


class Topic(Protocol):
    def subscribe(self, spark: SparkSession, paced: bool = True) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame.

        ``paced`` limits the micro-batch size, so a backlog may be read out of broker-time order.
        """

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer for a stream of ``poll_id``, ``asset``, ``polled_at`` and ``payload``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed through.

    Delivery is at-least-once, which is safe because every consumer writes idempotently by key.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(self, spark: SparkSession, paced: bool = True) -> DataFrame:
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        if paced:
            cores = spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxOffsetsPerTrigger", cores * _BATCH_MESSAGES_PER_CORE
            )
        return from_kafka_records(
            reader.options(subscribe=self.name, **self._options()).load()
        )

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        writer = to_kafka_records(messages).writeStream.format("kafka")
        return writer.options(topic=self.name, **self._options())

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory, with exactly-once writes.

    Message offsets and timestamps are derived from the polls, so replays are deterministic.
    """

    path: str
    partitions: int = 8

    def subscribe(self, spark: SparkSession, paced: bool = True) -> DataFrame:
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, paced)

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        records = messages.select(
            F.col("poll_id").alias("msg_offset"),
            F.pmod(F.xxhash64("asset"), F.lit(self.partitions)).alias("msg_partition"),
            F.col("polled_at").alias("broker_time"),
            "payload",
        )
        return records.writeStream.format("parquet").option("path", self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages written so far as a batch DataFrame."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("timestamp").alias("broker_time"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records, unkeyed to avoid partition skew from hot assets."""
    return messages.select(F.col("payload").cast("binary").alias("value"))
