"""Data quality report queries that run against a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.assets import ASSET_CLASSES, STOCKS
from quoteloom.operators.keyed import union_all
from quoteloom.plans.lakehouse import Branch
from quoteloom.plans.raw import load_raw
from quoteloom.plans.silver import filter_priced_rows, read_quotes
from quoteloom.quality import bronze, feeds, prices, raw, repairs
from quoteloom.session import new_run_folder, run_concurrently
from quoteloom.sources.buckets import TableBucket
from quoteloom.sources.datasets import read_messages, read_objects, read_polls, read_raw


def text_price_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze records with a string price and whether it parses to a valid number."""
    objects = read_objects(spark, data_dir)
    return union_all(
        bronze.find_string_prices(objects, asset) for asset in ASSET_CLASSES
    )


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in bronze records and when each was first seen."""
    return bronze.profile_fields(read_objects(spark, data_dir))


def bronze_raw_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid bronze records missing from the raw tables, flagging file name collisions."""
    objects = read_objects(spark, data_dir)
    return union_all(
        bronze.find_unloaded_objects(objects, read_raw(spark, data_dir, asset), asset)
        for asset in ASSET_CLASSES
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost and redelivered messages per topic partition."""
    return union_all(
        feeds.find_offset_gaps(read_messages(spark, data_dir, asset), asset)
        for asset in ASSET_CLASSES
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed and rejected provider requests per hour."""
    return union_all(
        feeds.count_hourly_poll_outcomes(read_polls(spark, data_dir, asset), asset)
        for asset in ASSET_CLASSES
    )


def quote_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of the latest quote and the longest feed gap for each stock and coin."""
    return union_all(
        feeds.compute_freshness(read_raw(spark, data_dir, asset), asset)
        for asset in ASSET_CLASSES
    )


def raw_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, inconsistent and duplicate raw stock quotes per load day."""
    return raw.count_daily_check_failures(read_raw(spark, data_dir, STOCKS))


def late_candle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how quotes loaded more than an hour late changed each daily stock candle."""
    return raw.compute_candle_revisions(read_quotes(spark, data_dir, STOCKS))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stock ticks that deviate over 20% from the median of the ten surrounding ticks."""
    return prices.detect_spikes(read_quotes(spark, data_dir, STOCKS))


def prev_close_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find splits and feed errors: days where reported and computed previous close differ >10%."""
    return prices.find_prev_close_mismatches(read_quotes(spark, data_dir, STOCKS))
