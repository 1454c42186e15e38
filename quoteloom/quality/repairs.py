"""Repair and load quarantined records that can be corrected unambiguously."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.assets import AssetClass
from quoteloom.functions.json_text import set_fields, with_parsed_record
from quoteloom.functions.numeric import parse_number
from quoteloom.functions.utc import DAY, MAX_EPOCH_SECONDS
from quoteloom.plans.lakehouse import Branch
from quoteloom.plans.records import filter_valid_records, decode
from quoteloom.plans.refresh import refresh_from_own_raw
from quoteloom.session import materialize

# A repaired timestamp is accepted only this far before or after its object's last_modified time.
_LONGEST_DELAY, _LONGEST_LEAD = 90 * DAY, DAY


def load_repairs(branch: Branch) -> DataFrame:
    """Load repairable quarantined records into raw and gold; return the ``repair_objects`` rows.

    Records are inserted into raw under their original keys, so the load is idempotent. The
    quarantine is left unchanged, and silver keeps any existing quote for the same asset and time.
    """
    repaired = materialize(
        repair_objects(branch.quarantine.read(), branch.asset), "repairs"
    )
    objects = repaired.select("object_key", "last_modified", "body")
    branch.raw.insert_absent(
        filter_valid_records(decode(objects, "body", branch.asset))
    )
    refresh_from_own_raw(branch)
    return repaired


def repair_objects(quarantined: DataFrame, asset: AssetClass) -> DataFrame:
    """Return the quarantined objects that can be repaired, each with a corrected ``body``.

    Handles prices sent as strings or in a field named ``price``, and timestamps sent as strings,
    in milliseconds or both. ``price_from`` and ``time_from`` record the source format. Missing
    values are never imputed.
    """
    price_field = asset.wire_price
    time_field = asset.time
    field_types = {asset.name: "string", price_field: "double", "price": "double"}
    objects = quarantined.select("object_key", "last_modified", "body")
    parsed = with_parsed_record(
        objects, "body", field_types | dict.fromkeys(asset.times, "bigint")
    )
    string_types = dict.fromkeys([price_field, *asset.times], "string")
    records = with_parsed_record(
        parsed.withColumnRenamed("record", "typed"), "body", string_types
    )

    typed, text = F.col("typed"), F.col("record")
    prices = {
        "number": typed[price_field],
        "text": parse_number(text[price_field]),
        "alias": typed["price"],
    }
    candidates = {
        field: _timestamp_candidates(typed[field], text[field]) for field in asset.times
    }
    times = {
        field: F.coalesce(*by_format.values())
        for field, by_format in candidates.items()
    }
    return (
        records.withColumns(
            {"price": F.coalesce(*prices.values()), "ts": times[time_field]}
        )
        .filter(
            typed[asset.name].isNotNull() & (F.col("price") != 0) & (F.col("ts") > 0)
        )
        .select(
            "object_key",
            F.lit(asset.label).alias("asset_class"),
            typed[asset.name].alias("asset"),
            F.timestamp_seconds("ts").alias("quote_time"),
            "price",
            _first_non_null_name(prices).alias("price_from"),
            _first_non_null_name(candidates[time_field]).alias("time_from"),
            "last_modified",
            set_fields(F.col("body"), {price_field: F.col("price"), **times}).alias(
                "body"
            ),
        )
    )


def _timestamp_candidates(number: Column, text: Column) -> dict[str, Column]:
    """Return a field's candidate values in epoch seconds, keyed by source format."""
    mtime = F.unix_seconds("last_modified")

    def null_if_out_of_range(seconds: Column) -> Column:
        return F.when(
            seconds.between(mtime - _LONGEST_DELAY, mtime + _LONGEST_LEAD), seconds
        )

    parsed_text = F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))
    return {
        "seconds": F.when(number <= MAX_EPOCH_SECONDS, number),
        "text": null_if_out_of_range(parsed_text),
        "milliseconds": null_if_out_of_range(
            F.floor(F.coalesce(number, parsed_text) / 1000)
        ),
    }


def _first_non_null_name(candidates: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(value.isNotNull(), name) for name, value in candidates.items())
    )
