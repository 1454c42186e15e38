"""Compact single-record bronze objects into a few large files per asset class and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.assets import ASSET_CLASSES
from quoteloom.functions.utc import utc_date
from quoteloom.operators.salting import broadcast_or_salted_join
from quoteloom.plans.records import filter_record_objects
from quoteloom.session import cached, materialize
from quoteloom.sources.buckets import Bucket
from quoteloom.sources.datasets import OBJECT_SCHEMA
from quoteloom.sources.table import Table

# Uncompressed JSON bytes per compacted file; compresses to about a quarter of this size.
TARGET_FILE_BYTES = 512 * 1024 * 1024

_PARTITION_COLUMNS = ["asset_class", "stored_day"]


def compacted_objects_table(spark: SparkSession, path: str) -> Table:
    """Return the table of compacted objects, partitioned by asset class and write date."""
    schema = f"asset_class string, stored_day date, {OBJECT_SCHEMA}"
    key = [*_PARTITION_COLUMNS, "object_key", "last_modified"]
    return Table(
        spark,
        path,
        schema,
        key,
        F.concat_ws("-", *_PARTITION_COLUMNS),
        prearranged=True,
    )


def compact_bucket(bucket: Bucket, table: Table) -> None:
    """Compact a bucket's new objects. Only new objects are fetched, and each only once."""
    for asset in ASSET_CLASSES:
        listing = _with_stored_day(bucket.listing(asset.label))
        new_objects = listing.join(table.read(), table.key, "left_anti")
        with cached(bucket.fetch(new_objects)) as objects:
            compact_objects(objects, table)


def compact_objects(
    objects: DataFrame, table: Table, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the objects not yet in ``table``, leaving the source unchanged.

    A daily partition that receives new objects is rewritten, so its file count stays low no
    matter how many runs have added to it.
    """
    rows = _with_stored_day(objects)
    partitions = None
    if not table.is_empty():
        rows = rows.join(table.matching(rows), table.key, "left_anti")
        partitions = table.periods_of(rows)
        if not partitions:
            return
        rows = rows.unionByName(table.read(partitions))

    file_count = F.floor(F.sum(F.octet_length("body")) / file_bytes) + 1
    plan = materialize(
        rows.groupBy(*_PARTITION_COLUMNS).agg(file_count.alias("files")), "packing-plan"
    )
    file_number = F.pmod(F.xxhash64("object_key"), F.col("files"))
    planned_rows = broadcast_or_salted_join(
        rows, plan, _PARTITION_COLUMNS, "object_key", plan.count()
    )
    table.replace(
        planned_rows.repartition(*_PARTITION_COLUMNS, file_number), partitions
    )


def build_manifest(table: Table) -> DataFrame:
    """Summarize the contents of the compacted files per asset class and day."""
    file_stats = (
        table.read()
        .withColumn("file", F.input_file_name())
        .groupBy(*_PARTITION_COLUMNS, "file")
        .agg(
            F.count("*").alias("objects"),
            F.sum(F.octet_length("body")).alias("bytes"),
            F.min("object_key").alias("first_key"),
            F.max("object_key").alias("last_key"),
        )
    )
    return file_stats.groupBy(*_PARTITION_COLUMNS).agg(
        F.sum("objects").alias("object_count"),
        F.sum("bytes").alias("body_bytes"),
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
        F.count("*").alias("file_count"),
    )


def _with_stored_day(objects: DataFrame) -> DataFrame:
    return filter_record_objects(objects).withColumn(
        "stored_day", utc_date("last_modified")
    )
