"""Feed quality checks: provider responses, message loss in topics and quote freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.assets import AssetClass
from quoteloom.functions.utc import HOUR, MINUTE, floor_time, seconds_between, utc_date
from quoteloom.operators.gaps import profile_gaps
from quoteloom.plans.publish import is_http_success
from quoteloom.plans.silver import filter_priced_rows

TOO_MANY_REQUESTS = 429


def count_hourly_poll_outcomes(polls: DataFrame, asset: AssetClass) -> DataFrame:
    """Count polls by outcome, assets polled and assets with no successful response, per hour."""
    status = F.col("http_status")
    outcomes = {
        "poll_count": F.lit(True),
        "answered": is_http_success(),
        "rate_limited": status == TOO_MANY_REQUESTS,
        "no_answer": status.isNull(),
        "failed": ~is_http_success() & (status != TOO_MANY_REQUESTS),
    }
    asset_counts = polls.groupBy(
        floor_time("polled_at", HOUR).alias("hour_start"), asset.name
    ).agg(
        *(
            F.count_if(condition).alias(outcome)
            for outcome, condition in outcomes.items()
        )
    )
    return asset_counts.groupBy(
        F.lit(asset.label).alias("asset_class"), "hour_start"
    ).agg(
        *(F.sum(outcome).alias(outcome) for outcome in outcomes),
        F.count("*").alias("asset_count"),
        F.count_if(asset_counts["answered"] == 0).alias("unserved_assets"),
    )


def find_offset_gaps(messages: DataFrame, asset: AssetClass) -> DataFrame:
    """Count redelivered messages and missing offsets per topic partition."""
    profile = profile_gaps(
        messages, ["msg_partition"], "msg_offset", block_bits=(18, 36)
    )
    offset_count = F.col("position_count")
    return profile.select(
        F.lit(asset.topic).alias("topic"),
        "msg_partition",
        offset_count.alias("message_count"),
        (F.col("row_count") - offset_count).alias("redelivered_count"),
        F.col("first").alias("first_offset"),
        F.col("last").alias("last_offset"),
        "gap_count",
        (F.col("last") - F.col("first") - (offset_count - 1)).alias("missing_count"),
        F.coalesce(F.col("widest_step") - 1, F.lit(0)).alias("largest_gap"),
    )


def compute_freshness(
    raw: DataFrame, asset: AssetClass, stale_seconds: int = HOUR
) -> DataFrame:
    """Compute the age of each asset's latest quote and its longest gap between quotes.

    Age is measured against the latest quote of the asset class, so the report is reproducible.
    """
    quotes = filter_priced_rows(raw, asset).select(
        asset.name, F.unix_seconds(asset.time).alias("second")
    )
    return (
        profile_gaps(quotes, [asset.name], "second")
        .withColumn(
            "age_seconds", quotes.select(F.max("second")).scalar() - F.col("last")
        )
        .select(
            F.lit(asset.label).alias("asset_class"),
            F.col(asset.name).alias("asset"),
            F.col("position_count").alias("quote_count"),
            F.timestamp_seconds("last").alias("last_quote_time"),
            "age_seconds",
            (F.col("age_seconds") > stale_seconds).alias("stale"),
            F.col("widest_step").alias("longest_gap_seconds"),
            F.timestamp_seconds("widest_from").alias("gap_start"),
        )
    )


def detect_outages(rows: DataFrame, threshold_seconds: int = HOUR) -> DataFrame:
    """Find gaps with no quotes for an entire asset class, which suggest a poller outage.

    A gap longer than the threshold cannot fit in a time bucket of that length, so each bucket is
    first aggregated to its first and last quote. An ongoing outage has a null ``back_at`` and is
    measured up to the latest quote of any asset class.
    """
    buckets = rows.groupBy(
        "asset_class", floor_time("quote_time", threshold_seconds)
    ).agg(F.min("quote_time").alias("first"), F.max("quote_time").alias("last"))
    resumed_at = F.lead("first").over(
        Window.partitionBy("asset_class").orderBy("first")
    )
    gap_end = F.coalesce("back_at", buckets.select(F.max("last")).scalar())
    return (
        buckets.select(
            "asset_class",
            F.col("last").alias("silent_from"),
            resumed_at.alias("back_at"),
        )
        .withColumn("silent_seconds", seconds_between("silent_from", gap_end))
        .filter(F.col("silent_seconds") > threshold_seconds)
    )


def compute_load_latency(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the latency from quote time to raw load time, per asset class and load day.

    Quantiles are approximate, with a relative rank error of at most ``1 / accuracy``.
    """
    latency = seconds_between("quote_time", "loaded_at")
    percentiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    daily_stats = rows.groupBy(
        "asset_class", utc_date("loaded_at").alias("load_day")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(latency <= MINUTE).alias("within_minute"),
        F.max(latency).alias("max_seconds"),
        F.percentile_approx(latency, list(percentiles.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(percentiles)
    }
    return daily_stats.withColumns(quantile_columns).drop("quantiles")
