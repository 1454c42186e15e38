"""As-of price lookups: daily snapshots, hourly resampling, 24-hour changes and coin conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.assets import CRYPTO, STOCKS, AssetClass
from quoteloom.functions.utc import (
    DAY,
    HOUR,
    ceil_time,
    seconds_between,
    shift,
    utc_date,
)
from quoteloom.operators.keyed import last_per_key
from quoteloom.operators.lookback import asof_join, asof_self_join
from quoteloom.plans.silver import (
    deduplicate_quotes,
    get_latest_quotes,
    filter_priced_rows,
)
from quoteloom.session import materialize


def point_in_time_prices(quotes: DataFrame, asset: AssetClass) -> DataFrame:
    """Return each asset's latest quote among those loaded by the end of each ``as_of_day``."""
    loads = quotes.select(
        *asset.key, asset.price, utc_date("loaded_at").alias("load_day")
    )
    loads = materialize(
        last_per_key(loads, [asset.name, "load_day"], asset.time), "daily-loads"
    )

    window = Window.partitionBy(asset.name).orderBy("load_day")
    latest_quote = F.max(F.struct(asset.time, asset.price)).over(window)
    max_load_day = loads.select(F.max("load_day")).scalar()
    valid_days = F.sequence(
        "load_day", F.coalesce(F.date_sub("next_load_day", 1), max_load_day)
    )
    return (
        loads.withColumns(
            {"known": latest_quote, "next_load_day": F.lead("load_day").over(window)}
        )
        .withColumn("held", valid_days)
        .select(asset.name, F.explode("held").alias("as_of_day"), "known.*")
    )


def hourly_grid(
    raw: DataFrame, asset: AssetClass, max_fill_hours: int = 24
) -> DataFrame:
    """Resample each asset hourly, forward-filling prices less than ``max_fill_hours`` old."""
    first_hour = F.unix_seconds(ceil_time(asset.time, HOUR)).alias("hour")
    quotes = raw.select(*asset.key, asset.price, "quote_id", first_hour)

    hour = F.col("hour")
    next_quote_hour = F.lead(hour).over(Window.partitionBy(asset.name).orderBy(hour))
    end_of_data = (
        filter_priced_rows(raw, asset)
        .select(F.unix_seconds(F.max(asset.time)))
        .scalar()
    )
    last_hour = F.least(
        F.col("replaced") - HOUR, hour + (max_fill_hours - 1) * HOUR, end_of_data
    )
    hours = F.when(
        hour <= F.col("last_hour"), F.sequence(hour, "last_hour", F.lit(HOUR))
    )
    return (
        get_latest_quotes(quotes, asset, "hour")
        .withColumn("replaced", next_quote_hour)
        .withColumn("last_hour", last_hour)
        .withColumn("hours", hours)
        .withColumn("grid_time", F.explode("hours"))
        .withColumn("grid_time", F.timestamp_seconds("grid_time"))
        .select(
            asset.name,
            "grid_time",
            asset.price,
            seconds_between(asset.time, "grid_time").alias("age_seconds"),
        )
    )


def most_quoted_coin(raw_coins: DataFrame) -> str | None:
    """Return the coin with the most quotes, breaking ties by name, or None if there are none."""
    counts = (
        filter_priced_rows(raw_coins, CRYPTO)
        .select(*CRYPTO.key)
        .distinct()
        .groupBy("crypto")
        .count()
    )
    top_row = counts.orderBy(F.desc("count"), "crypto").first()
    return top_row["crypto"] if top_row else None


def priced_in_coin(
    raw_stocks: DataFrame,
    raw_coins: DataFrame,
    coin: str | None,
    max_age_seconds: int = HOUR,
) -> DataFrame:
    """Convert stock quotes to ``coin`` using an as-of join to its latest positive price.

    The rate is looked up once per distinct poll time rather than once per quote. Quotes are
    deduplicated before joining on poll time, so each join key has at most one quote per stock.
    """
    rates = (
        deduplicate_quotes(raw_coins.filter(F.col("crypto") == coin), CRYPTO)
        .filter(F.col("usd") > 0)
        .select(F.col("last_updated_at").alias("rate_time"), "usd")
    )
    poll_times = raw_stocks.select("fetched_at").distinct()
    asof_rates = asof_join(
        poll_times, rates, [], "fetched_at", "rate_time", max_age_seconds
    )
    return (
        deduplicate_quotes(raw_stocks, STOCKS)
        .join(asof_rates.filter(F.col("rate_time").isNotNull()), "fetched_at", "left")
        .select(
            *STOCKS.key,
            "current_price",
            F.lit(coin).cast("string").alias("crypto"),
            "rate_time",
            "usd",
            (F.col("current_price") / F.col("usd")).alias("price_in_coin"),
        )
    )


def recomputed_changes(
    coin_quotes: DataFrame, tolerance_seconds: int = HOUR
) -> DataFrame:
    """Return each coin quote's reported 24-hour change and one recomputed from recorded prices."""
    quotes = coin_quotes.filter(F.col("usd") > 0).select(
        *CRYPTO.key,
        "usd",
        "usd_24h_change",
        shift("last_updated_at", -DAY).alias("day_ago"),
    )
    base_cols = {"base_time": "last_updated_at", "base_usd": "usd"}
    return asof_self_join(
        quotes, base_cols, ["crypto"], "day_ago", "base_time", tolerance_seconds
    ).select(
        *CRYPTO.key,
        F.col("usd_24h_change").alias("reported_change"),
        "base_time",
        "base_usd",
        (100 * (F.col("usd") / F.col("base_usd") - 1)).alias("computed_change"),
    )
