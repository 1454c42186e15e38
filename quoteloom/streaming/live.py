"""Stream messages from a topic directly into the silver and gold tables.

Messages are deduplicated by asset name and timestamp, keeping the one that reached the broker
first regardless of read order. All state is stored in the tables, so there is no watermark and
late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteloom.operators.keyed import first_per_key
from quoteloom.plans import gold
from quoteloom.plans.bronze import store_and_dead_letter
from quoteloom.plans.lakehouse import ARRIVAL_SCHEMA, Branch, LiveBranch
from quoteloom.plans.records import (
    ARRIVAL_COLUMNS,
    filter_valid_records,
    arrived_earlier,
    decode,
    keep_rejected_text,
    rejected,
)
from quoteloom.plans.silver import conform, newest_first, exclude_retracted
from quoteloom.session import cached
from quoteloom.sources.table import Changes, Table
from quoteloom.streaming.runner import start_foreach_batch


def keep_live(
    messages: DataFrame,
    branch: LiveBranch,
    progress: str,
    every: str | None = None,
    gold_tables: Sequence[Table] | None = None,
) -> StreamingQuery:
    """Stream into silver and ``gold_tables`` (default: all), dead-lettering invalid messages."""
    asset = branch.asset
    all_updaters = {
        branch.kpi: gold.update_kpi,
        branch.treemap: _sync_treemap,
        branch.candlestick: _sync_candles,
    }
    updaters = {
        t: all_updaters[t]
        for t in (branch.gold_tables if gold_tables is None else gold_tables)
    }

    def upsert_quotes(quotes: DataFrame) -> None:
        deduplicated = exclude_retracted(
            first_per_key(quotes, asset.key, *ARRIVAL_COLUMNS), branch
        )
        branch.silver.upsert(conform(deduplicated, asset), precedence=arrived_earlier)
        if updaters:
            gold.update_gold(branch, updaters)

    return start_foreach_batch(
        messages,
        lambda batch: _route_batch(batch, branch, upsert_quotes),
        progress,
        every,
    )


def live_cards_table(branch: LiveBranch) -> Table:
    """Return the KPI table extended with the arrival metadata that ``keep_cards`` writes."""
    return branch.kpi.extended(ARRIVAL_SCHEMA)


def keep_cards(
    messages: DataFrame, branch: LiveBranch, progress: str, every: str | None = None
) -> StreamingQuery:
    """Stream into the KPI table only, storing one row per asset and bypassing silver."""
    asset = branch.asset
    cards = live_cards_table(branch)

    def supersedes(incoming: Column, stored: Column) -> Column:
        same_quote = incoming[asset.time] == stored[asset.time]
        return (incoming[asset.time] > stored[asset.time]) | (
            same_quote & arrived_earlier(incoming, stored)
        )

    def upsert_cards(quotes: DataFrame) -> None:
        latest = conform(
            first_per_key(quotes, [asset.name], newest_first(asset), *ARRIVAL_COLUMNS),
            asset,
        )
        cards.upsert(
            latest.select(*gold.card_columns(asset), *ARRIVAL_COLUMNS),
            precedence=supersedes,
        )

    return start_foreach_batch(
        messages,
        lambda batch: _route_batch(batch, branch, upsert_cards),
        progress,
        every,
    )


def dead_letters(branch: Branch) -> DataFrame:
    """Return the branch's dead-letter messages, tagged with their topic name."""
    topic = F.lit(branch.asset.topic).alias("topic")
    columns = ["msg_partition", "msg_offset", "broker_time", "reason", "payload"]
    return branch.dead_letters.read().select(topic, *columns)


def _route_batch(
    batch: DataFrame, branch: LiveBranch, write_valid: Callable[[DataFrame], None]
) -> None:
    with cached(
        keep_rejected_text(decode(batch, "payload", branch.asset), "payload")
    ) as decoded:
        store_and_dead_letter(
            lambda: write_valid(filter_valid_records(decoded)),
            rejected(decoded),
            branch,
        )


def _sync_treemap(branch: Branch, changes: Changes) -> None:
    with cached(gold.read_treemap_tiles(branch)) as tiles:
        gold.mirror(gold.filter_latest_day(tiles), branch.treemap, changes.version)


def _sync_candles(branch: Branch, changes: Changes) -> None:
    digest = branch.digest.read(changes.periods, changes.version)
    with cached(gold.build_daily_candles(digest, branch.asset)) as candles:
        gold.mirror(candles, branch.candlestick, changes.version, changes.periods)
