"""Raw to silver: deduplicate and conform quotes, keeping the first loaded per name and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.assets import AssetClass
from quoteloom.functions.numeric import is_finite, round_decimal
from quoteloom.operators.keyed import first_per_key
from quoteloom.plans.lakehouse import Branch
from quoteloom.sources.datasets import read_raw
from quoteloom.sources.table import Table

# Sort columns that define raw load order: insertion ID, or the bronze object's modification time.
INSERTION_ORDER = ("quote_id",)
OBJECT_ORDER = ("last_modified", "object_key")


def filter_priced_rows(raw: DataFrame, asset: AssetClass) -> DataFrame:
    """Return the raw rows with a name and a finite price, including zero and negative prices."""
    return raw.filter(F.col(asset.name).isNotNull() & is_finite(F.col(asset.price)))


def deduplicate_quotes(
    raw: DataFrame, asset: AssetClass, load_order: Sequence[str] = INSERTION_ORDER
) -> DataFrame:
    """Return the first loaded row with a finite price for each name and time, without rounding."""
    return first_per_key(filter_priced_rows(raw, asset), asset.key, *load_order)


def read_quotes(spark: SparkSession, data_dir: str, asset: AssetClass) -> DataFrame:
    """Read deduplicated quotes from the raw table in a data directory."""
    return deduplicate_quotes(read_raw(spark, data_dir, asset), asset)


def get_latest_quotes(
    raw: DataFrame, asset: AssetClass, *period_columns: str
) -> DataFrame:
    """Return each asset's latest deduplicated quote, overall or per quote-time period.

    A single aggregation selects both the latest timestamp and its first loaded row, so duplicates
    at other timestamps are never shuffled.
    """
    key = [asset.name, *period_columns]
    return first_per_key(
        filter_priced_rows(raw, asset), key, newest_first(asset), *INSERTION_ORDER
    )


def newest_first(asset: AssetClass) -> Column:
    """Return a sort key that puts the latest quote first in ascending order."""
    return -F.unix_micros(asset.time)


def conform(quotes: DataFrame, asset: AssetClass) -> DataFrame:
    """Rename and round the measures of raw quotes; other columns pass through."""
    source_columns = {measure.source for measure in asset.silver_measures}
    measures = [
        (
            F.col(source)
            if decimals is None
            else round_decimal(F.col(source), decimals)
        ).alias(name)
        for name, source, decimals in asset.silver_measures
    ]
    return quotes.select(
        *(c for c in quotes.columns if c not in source_columns), *measures
    )


def build_silver_quotes(
    raw: DataFrame, asset: AssetClass, load_order: Sequence[str] = INSERTION_ORDER
) -> DataFrame:
    """Deduplicate and conform raw rows into silver rows."""
    return conform(deduplicate_quotes(raw, asset, load_order), asset)


def exclude_retracted(quotes: DataFrame, branch: Branch) -> DataFrame:
    """Filter out retracted quotes so they are not loaded into silver."""
    if branch.withdrawn.is_empty():
        return quotes
    return quotes.join(branch.withdrawn.read(), branch.withdrawn.key, "left_anti")


def load_silver(raw: DataFrame, branch: Branch) -> None:
    """Insert missing quotes into silver from an external raw table with a ``quote_id`` column."""
    branch.silver.insert_absent(
        exclude_retracted(build_silver_quotes(raw, branch.asset), branch)
    )


def update_silver(branch: Branch, raw: Table, load_order: Sequence[str]) -> None:
    """Insert missing quotes into silver from the rows added to ``raw`` since the last run."""
    changes = raw.changes_for(branch.silver)
    if changes:
        quotes = build_silver_quotes(changes.rows, branch.asset, load_order)
        branch.silver.insert_absent(exclude_retracted(quotes, branch), changes.version)


def compute_daily_totals(branch: Branch) -> DataFrame:
    """Summarize silver per ``period``: quote and asset counts, mean price, first and last time."""
    asset = branch.asset
    quotes_by_day = branch.silver.read().groupBy(branch.silver.period().alias("period"))
    return quotes_by_day.agg(
        F.count("*").alias("quote_count"),
        F.count_distinct(asset.name).alias("asset_count"),
        F.avg(asset.silver_price).alias("mean_price"),
        F.min(asset.time).alias("first_time"),
        F.max(asset.time).alias("last_time"),
    )
