"""Readers for a data directory's input tables, each a ``<table>.parquet`` file or directory."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from quoteloom.assets import AssetClass
from quoteloom.sources.files import Folder

MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_partition bigint, broker_time timestamp, payload string"
)
OBJECT_SCHEMA = "object_key string, last_modified timestamp, body string"

# Limit each micro-batch to about one input split per core while processing a backlog.
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def read_polls(spark: SparkSession, data_dir: str, asset: AssetClass) -> DataFrame:
    """Read the poll table, with one row per request to a quote provider."""
    return spark.read.schema(poll_schema(asset)).parquet(
        table_path(data_dir, asset.polls)
    )


def read_messages(spark: SparkSession, data_dir: str, asset: AssetClass) -> DataFrame:
    """Read the message table, with one row per delivery from a topic."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(
        table_path(data_dir, asset.messages)
    )


def read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the object table, with one row per object in the bronze bucket."""
    return spark.read.schema(OBJECT_SCHEMA).parquet(
        table_path(data_dir, "bronze_objects")
    )


def read_raw(spark: SparkSession, data_dir: str, asset: AssetClass) -> DataFrame:
    """Read an append-only raw table, in which ``quote_id`` defines the load order."""
    return spark.read.schema(raw_table_schema(asset)).parquet(
        table_path(data_dir, asset.raw)
    )


def stream_polls(spark: SparkSession, data_dir: str, asset: AssetClass) -> DataFrame:
    """Read the poll table as a stream."""
    return stream_parquet(spark, table_path(data_dir, asset.polls), poll_schema(asset))


def stream_messages(
    spark: SparkSession, data_dir: str, asset: AssetClass, paced: bool = True
) -> DataFrame:
    """Read the message table as a stream, with no ordering guarantee."""
    return stream_parquet(
        spark, table_path(data_dir, asset.messages), MESSAGE_SCHEMA, paced
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, paced: bool = True
) -> DataFrame:
    """Stream a Parquet file or directory. Micro-batch size is limited only if ``paced`` is set."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if paced:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
    parent, name = posixpath.split(path.rstrip("/"))
    if Folder(spark, parent or ".").is_file(name):
        path = posixpath.join(
            parent, f"{{{name}}}"
        )  # streaming a single file requires a glob
    return reader.parquet(path)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def raw_table_schema(asset: AssetClass) -> str:
    return f"quote_id bigint, {asset.raw_schema}, loaded_at timestamp"


def poll_schema(asset: AssetClass) -> str:
    return f"poll_id bigint, {asset.name} string, polled_at timestamp, http_status int, body string"
