"""Gold datasets for the dashboards: KPI cards, treemaps and candlesticks."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.assets import STOCKS, AssetClass
from quoteloom.functions.numeric import round_decimal
from quoteloom.operators.keyed import last_per_key, top_per_key
from quoteloom.operators.moments import combine_moments, mean_price, volatility_columns
from quoteloom.plans.digest import update_digest, combine
from quoteloom.plans.lakehouse import Branch
from quoteloom.plans.silver import conform, get_latest_quotes
from quoteloom.session import cached, run_concurrently
from quoteloom.sources.table import UNDATED, Changes, Snapshot, Table

# Number of recent market days shown per name on a candlestick chart.
CHART_DAYS = 12

# The monthly rollup is refreshed once the digest is this many versions ahead of it.
MONTHLY_ROLLUP_VERSION_LAG = 8

GoldUpdate = Callable[[Branch, Changes], None]
"""Applies digest changes to one gold table and records the processed digest version."""


def card_columns(asset: AssetClass) -> list[Column | str]:
    """Return the KPI card columns to select from a silver quote."""
    if asset is STOCKS:
        return [*asset.key, "current_price", "change_amount", "change_percent"]
    volume = round_decimal(F.col("usd_24h_vol"), 2)
    return [
        *asset.key,
        F.col("usd_price").alias("current_price"),
        "market_cap",
        volume.alias("trading_volume_24h"),
        F.try_divide(volume, "market_cap").alias("market_cap_ratio"),
    ]


def build_kpi_cards(silver_df: DataFrame, asset: AssetClass) -> DataFrame:
    """Build a KPI card from each name's latest silver quote, without forward-filling nulls."""
    return last_per_key(silver_df, [asset.name], asset.time).select(
        *card_columns(asset)
    )


def build_daily_candles(digest: DataFrame, asset: AssetClass) -> DataFrame:
    """Build one candle per name and market day, with the daily mean price as its trend line."""
    return _aggregate_by_market_day(
        digest.filter(F.col("market_day").isNotNull()), asset
    ).select(
        asset.name,
        F.col("market_day").alias("candle_time"),
        F.col("low").alias("candle_low"),
        F.col("high").alias("candle_high"),
        F.col("opening.price").alias("candle_open"),
        F.col("closing.price").alias("candle_close"),
        mean_price().alias("trend_line"),
        "quote_count",
    )


def get_recent_candles(
    df: DataFrame, asset: AssetClass, num_days: int = CHART_DAYS
) -> DataFrame:
    """Return the latest ``num_days`` candles for each name."""
    return top_per_key(df, [asset.name], num_days, F.desc("candle_time")).drop("place")


def build_treemap_tiles(digest: DataFrame, asset: AssetClass) -> DataFrame:
    """Compute each name's all-time volatility and mean price on its latest day, ``price_day``."""
    return _build_tiles(_compute_daily_avg_prices(digest, asset), asset)


def read_treemap_tiles(branch: Branch) -> DataFrame:
    """Build treemap tiles from the monthly rollup, reading the digest only for changed months."""
    asset = branch.asset
    changes = branch.digest.changes_for(branch.months)
    changed_months = changes.periods if changes else set()
    stats_df = _compute_daily_avg_prices(branch.digest.read(changed_months), asset)
    if unchanged_months := branch.months.snapshot().periods - changed_months:
        monthly_df = branch.months.read(unchanged_months)
        stats_df = monthly_df.unionByName(stats_df.select(*monthly_df.columns))
    return _build_tiles(stats_df, asset)


def update_monthly_rollup(
    branch: Branch, lag: int = MONTHLY_ROLLUP_VERSION_LAG
) -> None:
    """Recompute the rollup's changed months if the digest is at least ``lag`` versions ahead."""
    asset = branch.asset
    digest = branch.digest
    rollup = branch.months
    if digest.snapshot().version - rollup.snapshot().position < lag:
        return
    changes = digest.changes_for(rollup)
    daily_df = _compute_daily_avg_prices(
        digest.read(changes.periods, changes.version), asset
    )
    rollup_df = _combine_spans(
        daily_df.withColumn("month", rollup.period()), [asset.name, "month"]
    )
    rollup.replace(rollup_df, changes.periods, changes.version)


def filter_latest_day(tiles_df: DataFrame) -> DataFrame:
    """Keep the tiles of names that were quoted on the latest market day overall."""
    return tiles_df.filter(
        F.col("price_day") == tiles_df.select(F.max("price_day")).scalar()
    )


def write_treemap(
    tiles_df: DataFrame, branch: Branch, position: int | None = None
) -> None:
    """Upsert the latest day's tiles. Names that are no longer quoted keep their last tile."""
    with cached(tiles_df):
        branch.treemap.upsert(filter_latest_day(tiles_df), position=position)


def write_candlestick(
    digest: DataFrame, branch: Branch, position: int | None = None
) -> None:
    """Upsert the candles in the chart window. Older stored candles are retained."""
    candles_df = get_recent_candles(
        build_daily_candles(digest, branch.asset), branch.asset
    )
    branch.candlestick.upsert(candles_df, position=position)


def stage_kpi_from_raw(raw_df: DataFrame, branch: Branch) -> Snapshot:
    """Stage a KPI upsert from an external raw table; only a newer quote replaces a card."""
    asset = branch.asset
    cards_df = conform(get_latest_quotes(raw_df, asset), asset).select(
        *card_columns(asset)
    )
    return branch.kpi.stage_upsert(
        cards_df, lambda new, old: new[asset.time] > old[asset.time]
    )


def update_kpi(branch: Branch, changes: Changes) -> None:
    """Upsert KPI cards from the changed digest months, skipping older or unchanged cards."""
    time_col = branch.asset.time
    latest_df = branch.digest.read(changes.periods, changes.version).select("latest.*")
    branch.kpi.upsert(
        build_kpi_cards(latest_df, branch.asset),
        precedence=lambda new, old: (new[time_col] >= old[time_col])
        & ~new.eqNullSafe(old),
        position=changes.version,
    )


def update_treemap(branch: Branch, changes: Changes) -> None:
    """Refresh the treemap, the only gold table that needs every month (for all-time volatility)."""
    write_treemap(read_treemap_tiles(branch), branch, changes.version)


def update_candlestick(branch: Branch, changes: Changes) -> None:
    """Refresh candles from the earliest changed month onwards.

    Earlier months are skipped because only later days determine whether a day is on the chart.
    """
    start = min(changes.periods, default=UNDATED)
    months = {
        month
        for month in branch.digest.snapshot(changes.version).periods
        if month >= start
    }
    write_candlestick(
        branch.digest.read(months, changes.version), branch, changes.version
    )


def update_gold(
    branch: Branch, updates: Mapping[Table, GoldUpdate] | None = None
) -> None:
    """Incrementally refresh the digest and the gold tables from silver.

    Each table commits independently and records its digest version, so a failed table catches up
    on the next run. ``updates`` overrides the default tables and their update functions.
    """
    if updates is None:
        updates = {branch.kpi: update_kpi, branch.treemap: update_treemap}
        if branch.keeps_candles:
            updates[branch.candlestick] = update_candlestick

    update_digest(branch)
    if branch.treemap in updates:
        update_monthly_rollup(branch)
    tasks = [
        partial(update, branch, changes)
        for table, update in updates.items()
        if (changes := branch.digest.changes_for(table))
    ]
    if tasks:
        run_concurrently(branch.spark, *tasks)


def mirror(
    rows: DataFrame, table: Table, position: int, periods: set[str] | None = None
) -> None:
    """Upsert ``rows`` and delete keys missing from them, within ``periods`` (all by default)."""
    deletes_df = table.read(periods).join(rows, table.key, "left_anti")
    table.upsert(rows, drop=deletes_df, position=position)


def read_sorted(table: Table) -> DataFrame:
    """Read a gold table sorted by its key."""
    return table.read().orderBy(*table.key)


def build_dashboard(branch: Branch) -> DataFrame:
    """Join a branch's gold tables by name, using only the latest day's treemap tiles."""
    join_key = branch.asset.name
    df = branch.kpi.read().drop(branch.asset.time)
    if branch.keeps_candles:
        df = branch.candlestick.read().join(df, join_key)
    return df.join(
        filter_latest_day(branch.treemap.read()).drop("price_day"), join_key, "left"
    )


def _build_tiles(stats_df: DataFrame, asset: AssetClass) -> DataFrame:
    totals_df = _combine_spans(stats_df, [asset.name])
    return totals_df.select(asset.name, "avg_price", *volatility_columns(), "price_day")


def _combine_spans(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Roll up period statistics by ``key_cols``, keeping the latest day's mean price."""
    last_day = F.max("price_day")
    price = F.max_by("avg_price", "price_day")
    return combine_moments(
        df, key_cols, price.alias("avg_price"), last_day.alias("price_day")
    )


def _compute_daily_avg_prices(digest: DataFrame, asset: AssetClass) -> DataFrame:
    daily_df = _aggregate_by_market_day(digest, asset).withColumnRenamed(
        "market_day", "price_day"
    )
    return daily_df.withColumn("avg_price", mean_price())


def _aggregate_by_market_day(digest: DataFrame, asset: AssetClass) -> DataFrame:
    """Aggregate by market day. Each name has few rows per day, so one shuffle by name suffices."""
    return combine(digest.repartition(asset.name), asset, ["market_day"])
