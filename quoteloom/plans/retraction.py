"""Retract quotes that were found to be invalid after loading."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.plans import gold
from quoteloom.plans.digest import update_digest
from quoteloom.plans.lakehouse import Branch
from quoteloom.session import cached, materialize, run_concurrently


def find_implausible_stock_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes whose price is non-positive or outside their own daily low-high range."""
    price = F.col("current_price")
    return quotes.filter(
        (price <= 0) | (price < F.col("day_low")) | (price > F.col("day_high"))
    )


def retract_quotes(keys: DataFrame, branch: Branch) -> None:
    """Permanently delete the quotes with these (name, time) keys from silver, and correct gold.

    Raw is unchanged. The keys are recorded as tombstones first, so an intervening load cannot
    reinsert them. Rerun after an interruption; once it has succeeded, further runs are no-ops.
    """
    keys = materialize(
        keys.select(*branch.asset.key).dropna().distinct(), "withdrawn-keys"
    )
    branch.withdrawn.insert_absent(keys)
    branch.silver.upsert(branch.silver.read([]), drop=keys)
    update_digest(branch)
    _correct_gold(branch)


def _correct_gold(branch: Branch) -> None:
    """Recompute gold. Unlike a refresh, revert cards to older quotes and delete orphaned rows."""
    asset = branch.asset
    version = branch.digest.snapshot().version
    digest = branch.digest.read(version=version)
    with (
        cached(gold.build_kpi_cards(digest.select("latest.*"), asset)) as cards,
        cached(gold.build_treemap_tiles(digest, asset)) as tiles,
        cached(gold.build_daily_candles(digest, asset)) as candles,
    ):
        rows_by_table = {
            branch.kpi: cards,
            branch.treemap: gold.filter_latest_day(tiles),
        }
        if branch.keeps_candles:
            join_key = branch.candlestick.key
            recent_keys = gold.get_recent_candles(candles, asset).select(*join_key)
            retained_keys = recent_keys.union(
                branch.candlestick.read().select(*join_key)
            )
            rows_by_table[branch.candlestick] = candles.join(
                retained_keys, join_key, "left_semi"
            )
        steps = [
            partial(gold.mirror, rows, table, version)
            for table, rows in rows_by_table.items()
        ]
        run_concurrently(branch.spark, *steps)
