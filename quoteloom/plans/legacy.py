"""Migrate the raw tables of a legacy installation.

Legacy tables have no IDs or load times. Their timestamps are naive UTC, some stored as strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.assets import STOCKS, AssetClass
from quoteloom.plans.lakehouse import Branch
from quoteloom.plans.refresh import refresh_from_own_raw
from quoteloom.plans.silver import filter_priced_rows
from quoteloom.session import get_parallelism
from quoteloom.sources.database import Database

_KEY_PREFIX = "legacy/"
_RANK_DIGITS = 8
_COPIES_PER_TASK = 100_000


def read_legacy_table(database: Database, asset: AssetClass) -> DataFrame:
    """Read a legacy raw table, with timestamps as strings formatted by the database."""
    non_time_columns = [asset.name, *asset.numbers.values()]
    return database.read_zoneless(
        asset.raw, non_time_columns, list(asset.times.values())
    )


def import_legacy(legacy_rows: DataFrame, branch: Branch) -> None:
    """Append legacy rows to raw, including exact duplicates, then refresh silver and gold.

    Previously imported rows are identified by their values and duplicate counts. A rerun therefore
    adds only rows that are new in the legacy table, and later refreshes continue incrementally.
    """
    asset = branch.asset
    dtypes = dict(legacy_rows.dtypes)
    quotes = legacy_rows.select(
        F.col(asset.name).cast("string"),
        *(F.col(column).cast("double") for column in asset.numbers.values()),
        *(
            _parse_utc_timestamp(column, dtypes[column]).alias(column)
            for column in asset.times.values()
        ),
    )
    imported = branch.raw.read().filter(F.col("object_key").startswith(_KEY_PREFIX))
    if not imported.isEmpty():
        quotes = _find_unimported_quotes(
            quotes, imported.select(*quotes.columns), asset
        )
    object_key = _generate_object_key(asset, branch.raw.snapshot().version + 1)
    metadata_columns = {
        "object_key": object_key,
        "last_modified": F.current_timestamp(),
    }
    branch.raw.append(quotes.withColumns(metadata_columns))
    refresh_from_own_raw(branch)


def build_import_report(branch: Branch) -> DataFrame:
    """Report each silver quote's price with the count and price range of its raw source rows."""
    asset = branch.asset
    market_time = F.when(F.lit(asset is STOCKS), F.col(asset.market_time))
    raw_by_key = filter_priced_rows(branch.raw.read(), asset).groupBy(*asset.key)
    raw_stats = raw_by_key.agg(
        F.count("*").alias("row_count"),
        F.min(asset.price).alias("min_price"),
        F.max(asset.price).alias("max_price"),
        F.max(market_time).alias("last_market_time"),
    )
    return raw_stats.join(branch.silver.read(), list(asset.key)).select(
        F.lit(asset.label).alias("asset_class"),
        F.col(asset.name).alias("asset"),
        F.col(asset.time).alias("quote_time"),
        *raw_stats.drop(*asset.key).columns,
        F.col(asset.silver_price).alias("silver_price"),
    )


def _parse_utc_timestamp(column: str, kind: str) -> Column:
    if kind == "timestamp":
        return F.col(column)
    return F.concat(F.trim(F.col(column).cast("string")), F.lit("Z")).cast("timestamp")


def _generate_object_key(asset: AssetClass, version: int) -> Column:
    """Generate a unique key from the raw table's ``version`` and the row's ID within that write.

    Silver keeps the smallest key among duplicates of a name and time, so a short hash prefix
    breaks ties by row values rather than read order. A full hash does not compress and would be
    larger than the quote itself in every shuffle and file.
    """
    epoch_columns = [
        F.unix_micros(column).alias(column) for column in asset.times.values()
    ]
    row_hash = F.sha2(
        F.to_json(F.struct(asset.name, *asset.numbers.values(), *epoch_columns)), 224
    )
    hash_prefix = F.substring(row_hash, 1, _RANK_DIGITS)
    row_id = F.monotonically_increasing_id()
    key_format = f"{_KEY_PREFIX}%s.%s-{version}-%x.json"
    return F.format_string(key_format, F.unix_seconds(asset.time), hash_prefix, row_id)


def _find_unimported_quotes(
    quotes: DataFrame, imported: DataFrame, asset: AssetClass
) -> DataFrame:
    """Return the quotes not yet imported. Unlike ``exceptAll``, this preserves signed zeros.

    Duplicate rows are counted before the shuffle, then expanded again across many tasks.
    """
    numeric_columns = asset.numbers.values()
    zero_strings = {
        f"{c}_zero": F.when(F.col(c) == 0, F.col(c).cast("string"))
        for c in numeric_columns
    }
    signed_values = {
        c: F.coalesce(F.col(f"{c}_zero").cast("double"), c) for c in numeric_columns
    }
    deltas = quotes.withColumn("gain", F.lit(1)).unionByName(
        imported.withColumn("gain", F.lit(-1))
    )
    chunk_end = F.least("copies", F.col("first") + _COPIES_PER_TASK - 1)
    return (
        deltas.withColumns(zero_strings)
        .groupBy(*quotes.columns, *zero_strings)
        .agg(F.sum("gain").alias("copies"))
        .filter(F.col("copies") > 0)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), "copies", F.lit(_COPIES_PER_TASK)))
        )
        .repartition(get_parallelism(quotes.sparkSession), *quotes.columns, "first")
        .withColumn("copy", F.explode(F.sequence("first", chunk_end)))
        .withColumns(signed_values)
        .select(*quotes.columns)
    )
