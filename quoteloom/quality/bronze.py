"""Bronze quality checks: rejected records, recoverable prices, schema drift and missing loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.assets import ASSET_CLASSES, AssetClass
from quoteloom.functions.json_text import (
    is_strict_object,
    json_type,
    parse_object_fields,
    with_parsed_record,
)
from quoteloom.functions.numeric import parse_number
from quoteloom.operators.salting import salted_join
from quoteloom.plans.records import (
    filter_valid_records,
    decode,
    is_record_key,
    filter_record_objects,
    rejected,
)
from quoteloom.session import materialize


def find_rejected_objects(objects: DataFrame, asset: AssetClass) -> DataFrame:
    """Return the objects that the raw load rejects, using the same validation rules."""
    return rejected(decode(objects.filter(is_record_key(asset)), "body", asset))


def find_string_prices(objects: DataFrame, asset: AssetClass) -> DataFrame:
    """Return the objects whose price is a JSON string, with the parsed value if it is numeric."""
    records = with_parsed_record(
        objects.filter(is_record_key(asset)), "body", {asset.wire_price: "string"}
    )
    price_text = F.col("record")[asset.wire_price]
    price = parse_number(price_text)
    return records.filter(price_text.isNotNull()).select(
        "object_key",
        F.lit(asset.label).alias("asset_class"),
        price_text.alias("price_text"),
        price.alias("price"),
        F.coalesce(price != 0, F.lit(False)).alias("usable"),
    )


def profile_fields(objects: DataFrame) -> DataFrame:
    """Profile each top-level field and JSON type: count, first and last seen, and known status."""
    fields = (
        filter_record_objects(objects)
        .filter(is_strict_object(F.col("body")))
        .select(
            "asset_class",
            "last_modified",
            F.explode(parse_object_fields(F.col("body"))),
        )
    )
    is_known_field = F.coalesce(
        *(
            F.when(
                F.col("asset_class") == asset.label,
                F.col("field_name").isin(*asset.wire_fields),
            )
            for asset in ASSET_CLASSES
        )
    )
    return (
        fields.groupBy(
            "asset_class",
            F.col("key").alias("field_name"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("object_count"),
            F.min("last_modified").alias("first_seen"),
            F.max("last_modified").alias("last_seen"),
        )
        .withColumn("known_field", is_known_field)
    )


def find_unloaded_objects(
    objects: DataFrame, raw: DataFrame, asset: AssetClass
) -> DataFrame:
    """Return the valid objects whose (name, time) key is missing from ``raw``.

    ``name_clash`` flags objects that share a file name with another object. Such collisions cause
    data loss in loaders that track file names rather than full paths.
    """
    decoded = decode(objects.filter(is_record_key(asset)), "body", asset)
    decoded_keys = materialize(
        decoded.select("object_key", *asset.key, "reason"), "decoded-keys"
    )
    loaded_keys = raw.select(*asset.key).distinct()
    missing = salted_join(
        filter_valid_records(decoded_keys),
        loaded_keys,
        asset.key,
        "object_key",
        "left_anti",
    )

    # Any number of objects may be named 0.json, so join only uniquely named objects to avoid skew.
    uniquely_named = (
        decoded_keys.groupBy(F.substring_index("object_key", "/", -1))
        .agg(F.count("*").alias("objects"), F.min("object_key").alias("object_key"))
        .filter(F.col("objects") == 1)
    )
    return missing.join(uniquely_named, "object_key", "left").select(
        "object_key",
        F.lit(asset.label).alias("asset_class"),
        F.col(asset.name).alias("asset"),
        F.col(asset.time).alias("quote_time"),
        F.col("objects").isNull().alias("name_clash"),
    )
