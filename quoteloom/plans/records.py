"""Parse JSON quotes into typed columns, with a rejection reason for each invalid record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.assets import ASSET_CLASSES, AssetClass
from quoteloom.functions.json_text import with_parsed_record
from quoteloom.functions.numeric import is_finite
from quoteloom.functions.utc import MAX_EPOCH_SECONDS, from_epoch

# Sort columns that define message arrival order.
ARRIVAL_COLUMNS = ("broker_time", "msg_partition", "msg_offset")


def decode(df: DataFrame, text_column: str, asset: AssetClass) -> DataFrame:
    """Add the raw quote columns parsed from JSON, plus a ``reason`` that is null for valid records.

    A valid record is one strict JSON object with a string name, a non-zero numeric price and a
    non-zero time in epoch seconds. ``reason`` identifies the first of these checks that fails.
    """
    record = F.col("record")
    price = record[asset.wire_price]
    time = record[asset.time]
    reason = (
        F.when(record.isNull(), "malformed")
        .when(record[asset.name].isNull(), "no_name")
        .when(price.isNull() | (price == 0) | ~is_finite(price), "bad_price")
        .when(time.isNull() | ~time.between(1, MAX_EPOCH_SECONDS), "bad_time")
    )
    return with_parsed_record(df, text_column, asset.wire_fields).select(
        *df.columns,
        record[asset.name].alias(asset.name),
        *(record[field].alias(column) for field, column in asset.numbers.items()),
        *(
            from_epoch(record[field]).alias(column)
            for field, column in asset.times.items()
        ),
        reason.alias("reason"),
    )


def filter_valid_records(decoded: DataFrame) -> DataFrame:
    """Return the valid records, without their JSON text."""
    return decoded.filter(F.col("reason").isNull()).drop("reason", "body", "payload")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the rejected records, with their JSON text and rejection reason."""
    return decoded.filter(F.col("reason").isNotNull())


def keep_rejected_text(decoded: DataFrame, text_column: str) -> DataFrame:
    """Null out the JSON text of valid records, making a decoded batch much smaller to cache."""
    rejected_text = F.when(F.col("reason").isNotNull(), F.col(text_column))
    return decoded.withColumn(text_column, rejected_text)


def parse_valid_messages(messages: DataFrame, asset: AssetClass) -> DataFrame:
    """Parse messages and return the valid quotes with their arrival metadata."""
    return filter_valid_records(decode(messages, "payload", asset))


def is_record_key(asset: AssetClass) -> Column:
    """Check whether ``object_key`` is a JSON file under the asset class prefix, at any depth."""
    key = F.col("object_key")
    return key.startswith(f"{asset.label}/") & key.endswith(".json")


def filter_record_objects(objects: DataFrame) -> DataFrame:
    """Return the record objects of either asset class, adding an ``asset_class`` column."""
    label = F.coalesce(
        *(F.when(is_record_key(asset), asset.label) for asset in ASSET_CLASSES)
    )
    return objects.withColumn("asset_class", label).filter(
        F.col("asset_class").isNotNull()
    )


def arrived_earlier(one: Column, other: Column) -> Column:
    """Check whether message ``one`` arrived before message ``other``."""
    return F.struct(*(one[c] for c in ARRIVAL_COLUMNS)) < F.struct(
        *(other[c] for c in ARRIVAL_COLUMNS)
    )


def arrived_later(one: Column, other: Column) -> Column:
    """Check whether message ``one`` arrived after message ``other``."""
    return arrived_earlier(other, one)
