"""Raw table quality checks: invalid rows, conflicting duplicates and late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.assets import STOCKS
from quoteloom.functions.numeric import bounded_mean, is_finite
from quoteloom.functions.utc import HOUR, shift, utc_date
from quoteloom.operators.ticks import closing_value
from quoteloom.plans.unified import ASSET, QUOTE


def count_daily_check_failures(raw: DataFrame) -> DataFrame:
    """Count the raw stock rows that fail each check per load day. A row may fail several."""
    rows = raw.withColumn("load_day", utc_date("loaded_at"))
    failure_counts = rows.groupBy("load_day").agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(check)
            for check, condition in _failure_conditions().items()
        ),
    )
    # Duplicates are the rows with a symbol, minus the first occurrence of each key.
    new_key_counts = (
        rows.filter(F.col("symbol").isNotNull())
        .groupBy(*STOCKS.key)
        .agg(F.min_by("load_day", "quote_id").alias("load_day"))
        .groupBy("load_day")
        .agg(F.count("*").alias("firsts"))
    )
    duplicate_count = (
        F.col("row_count") - F.col("no_symbol") - F.coalesce("firsts", F.lit(0))
    )
    daily_counts = failure_counts.join(new_key_counts, "load_day", "left")
    return daily_counts.withColumn("repeated_key", duplicate_count).drop("firsts")


def find_price_conflicts(rows: DataFrame) -> DataFrame:
    """Return quotes whose raw rows have conflicting prices, with the price retained in silver."""
    price_stats = rows.groupBy(*QUOTE).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("price").alias("price_count"),
        F.min_by("price", "quote_id").alias("kept_price"),
        F.max_by("price", "quote_id").alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return price_stats.filter(F.col("price_count") > 1)


def find_spelling_variants(rows: DataFrame) -> DataFrame:
    """Return asset names that differ from a more frequent name only in case or surrounding spaces.

    Each variant counts as a separate asset, so charts for the most frequent name omit its quotes.
    """
    name_counts = rows.filter(F.col("asset").isNotNull()).groupBy(*ASSET).count()
    name_window = Window.partitionBy("asset_class", F.lower(F.trim("asset")))
    frequency_window = name_window.orderBy(F.desc("count"), "asset")
    return name_counts.select(
        *ASSET,
        F.col("count").alias("row_count"),
        F.first("asset").over(frequency_window).alias("usual_name"),
        F.first("count").over(frequency_window).alias("usual_row_count"),
    ).filter(F.col("asset") != F.col("usual_name"))


def compute_candle_revisions(quotes: DataFrame, late_seconds: int = HOUR) -> DataFrame:
    """For each stock candle with late quotes, compute close and trend with and without them."""
    is_late = F.col("loaded_at") > shift("fetched_at", late_seconds)
    price = F.col("current_price")
    candles = (
        quotes.filter(F.col("market_timestamp").isNotNull())
        .groupBy("symbol", utc_date("market_timestamp").alias("candle_time"))
        .agg(
            F.count("*").alias("quote_count"),
            F.count_if(is_late).alias("late_count"),
            closing_value(STOCKS, price, among=~is_late).alias("timely_close"),
            closing_value(STOCKS, price).alias("final_close"),
            bounded_mean(F.when(~is_late, price)).alias("timely_trend"),
            bounded_mean(price).alias("final_trend"),
        )
    )
    return candles.filter(F.col("late_count") > 0)


def _failure_conditions() -> dict[str, Column]:
    """Return the failure condition for each check. A comparison with null is not a failure."""
    price = F.col("current_price")
    market_time = F.col("market_timestamp")
    return {
        "no_symbol": F.col("symbol").isNull(),
        "bad_price": price.isNull() | ~is_finite(price) | (price <= 0),
        "bad_market_time": (
            market_time.isNull()
            | (F.unix_micros(market_time) <= 0)
            | (market_time > F.col("fetched_at"))
        ),
        "outside_range": (price < F.col("day_low")) | (price > F.col("day_high")),
        "change_mismatch": F.abs(price - F.col("prev_close") - F.col("change_amount"))
        > 0.01,
    }
