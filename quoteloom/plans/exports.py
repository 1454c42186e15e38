"""Export stock quotes as JSON Lines with ISO 8601 timestamps for external systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# UTC, without a zone offset or fractional seconds.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

_VALUE_TYPES = {
    "quote_id": "bigint",
    "symbol": "string",
    "current_price": "double",
    "change_amount": "double",
}
_TIMESTAMP_COLUMNS = ("market_timestamp", "fetched_at")


def export_quotes(quotes_df: DataFrame, path: str) -> None:
    """Write one JSON record per quote to a new directory, including null fields."""
    writer = quotes_df.select(*_VALUE_TYPES, *_TIMESTAMP_COLUMNS).write
    writer.options(
        ignoreNullFields=False, timestampFormat=ISO_FORMAT, timeZone="UTC"
    ).json(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read exported quotes, returning each timestamp as both a string and a parsed value."""
    fields = _VALUE_TYPES | dict.fromkeys(_TIMESTAMP_COLUMNS, "string")
    df = spark.read.schema(
        ", ".join(f"{col} {dtype}" for col, dtype in fields.items())
    ).json(path)
    return df.select(
        *_VALUE_TYPES,
        F.col("market_timestamp").alias("market_text"),
        F.col("fetched_at").alias("fetched_text"),
        *(_parse_iso_timestamp(col).alias(col) for col in _TIMESTAMP_COLUMNS),
    )


def _parse_iso_timestamp(col: str) -> Column:
    return F.try_to_timestamp(F.concat(col, F.lit("Z")))
