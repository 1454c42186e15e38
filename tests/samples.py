"""Builders for small test datasets. All names and prices are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom import ASSET_CLASSES, AssetClass
from quoteloom.sources.buckets import TableBucket
from quoteloom.sources.datasets import (
    MESSAGE_SCHEMA,
    OBJECT_SCHEMA,
    poll_schema,
    raw_table_schema,
)

SCHEMAS = {
    "bronze_objects": OBJECT_SCHEMA,
    **{asset.polls: poll_schema(asset) for asset in ASSET_CLASSES},
    **{asset.messages: MESSAGE_SCHEMA for asset in ASSET_CLASSES},
    **{asset.raw: raw_table_schema(asset) for asset in ASSET_CLASSES},
}

# A Monday.
START = datetime(2026, 2, 2, tzinfo=UTC)

Row = tuple | dict


def make_timestamp(days: float = 0, **offset: float) -> datetime:
    """Return ``START`` plus an offset given as ``timedelta`` arguments."""
    return START + timedelta(days, **offset)


def to_epoch_seconds(timestamp: datetime) -> int:
    return int(timestamp.timestamp())


def stock_json(
    symbol: object, time: datetime, price: object = 10.0, **fields: object
) -> str:
    timestamps = {"t": to_epoch_seconds(time), "fetched_at": to_epoch_seconds(time)}
    return json.dumps(
        {"c": price, "h": price, "l": price, "symbol": symbol, **timestamps, **fields}
    )


def coin_json(
    crypto: object, time: datetime, price: object = 10.0, **fields: object
) -> str:
    return json.dumps(
        {
            "usd": price,
            "last_updated_at": to_epoch_seconds(time),
            "crypto": crypto,
            **fields,
        }
    )


def make_stock_object(
    symbol: str, time: datetime, price: object = 10.0, **fields: object
) -> tuple:
    return (
        f"stocks/{symbol}/{to_epoch_seconds(time)}.json",
        time,
        stock_json(symbol, time, price, **fields),
    )


def make_coin_object(
    crypto: str, time: datetime, price: object = 10.0, **fields: object
) -> tuple:
    return (
        f"crypto/{crypto}/{to_epoch_seconds(time)}.json",
        time,
        coin_json(crypto, time, price, **fields),
    )


def make_stock_row(
    symbol: str | None, time: datetime, price: float | None, **columns: object
) -> dict:
    timestamps = dict.fromkeys(["market_timestamp", "fetched_at", "loaded_at"], time)
    return {"symbol": symbol, "current_price": price, **timestamps, **columns}


def make_coin_row(
    crypto: str | None, time: datetime, price: float | None, **columns: object
) -> dict:
    return {
        "crypto": crypto,
        "usd": price,
        "last_updated_at": time,
        "loaded_at": time,
        **columns,
    }


def add_quote_ids(rows: Iterable[dict], first: int = 1) -> list[dict]:
    """Add a sequential ``quote_id`` to each raw row, in input order."""
    return [{"quote_id": quote_id, **row} for quote_id, row in enumerate(rows, first)]


def create_raw_df(
    spark: SparkSession, asset: AssetClass, rows: Iterable[dict]
) -> DataFrame:
    return create_df(spark, add_quote_ids(rows), raw_table_schema(asset))


def create_bucket(spark: SparkSession, objects: list[tuple]) -> TableBucket:
    """Create a bucket that reflects the contents of ``objects`` at read time."""
    return TableBucket(lambda: create_df(spark, objects, OBJECT_SCHEMA))


def create_df(spark: SparkSession, rows: Iterable[Row], schema: str) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Row]) -> str:
    """Append one Parquet file to each given table and create any other missing table empty."""
    for table, schema in SCHEMAS.items():
        path = data_dir / f"{table}.parquet"
        if table in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            part_file = path / f"part-{len(list(path.iterdir()))}.parquet"
            temp_file = part_file.with_name(f".{part_file.name}")
            pq.write_table(_to_arrow_table(tables.get(table, []), schema), temp_file)
            temp_file.rename(
                part_file
            )  # Atomic, so a running stream never reads a partial file
    return str(data_dir)


def _to_arrow_table(rows: Iterable[Row], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
