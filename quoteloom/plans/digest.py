"""The digest: silver quotes aggregated by name and day.

Every gold metric can be derived from digest rows, which are themselves mergeable. A refresh
therefore reads only the new quotes and the digest, never the full silver history.

A digest row covers one ``quote_day``, which partitions silver, and one ``market_day``, which the
dashboards report on. The two differ while a market is closed and its timestamp stops advancing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.assets import AssetClass
from quoteloom.functions.utc import utc_date
from quoteloom.operators.moments import combine_moments, price_moments
from quoteloom.operators.ticks import closing_value, opening_value, tick_order
from quoteloom.session import cached

if TYPE_CHECKING:
    from quoteloom.plans.lakehouse import Branch


def build_digest(silver_df: DataFrame, asset: AssetClass) -> DataFrame:
    """Aggregate silver quotes into digest rows; ``market_day`` is null without a market time."""
    price = asset.silver_price
    order = tick_order(asset)
    value_cols = [
        *(measure.name for measure in asset.silver_measures),
        *asset.times.values(),
    ]
    opening = F.struct(
        F.min(order).alias("tick"), opening_value(asset, price).alias("price")
    )
    closing = F.struct(
        F.max(order).alias("tick"), closing_value(asset, price).alias("price")
    )
    latest = F.struct(
        asset.name, *(F.max_by(col, asset.time).alias(col) for col in value_cols)
    )
    return silver_df.groupBy(
        asset.name,
        utc_date(asset.time).alias("quote_day"),
        utc_date(asset.market_time).alias("market_day"),
    ).agg(
        *price_moments(price),
        F.min(asset.silver_low).alias("low"),
        F.max(asset.silver_high).alias("high"),
        opening.alias("opening"),
        closing.alias("closing"),
        latest.alias("latest"),
    )


def combine(
    digest: DataFrame,
    asset: AssetClass,
    days: Sequence[str] = ("quote_day", "market_day"),
) -> DataFrame:
    """Merge digest rows covering disjoint quotes, grouping by name and the ``days`` columns."""
    return combine_moments(
        digest,
        [asset.name, *days],
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
        F.max_by("latest", f"latest.{asset.time}").alias("latest"),
    )


def update_digest(branch: Branch) -> None:
    """Incrementally apply silver changes to the digest table.

    New quotes are appended as partial aggregates, which compaction later merges by day. Only days
    in which a quote was replaced are recomputed from silver.
    """
    changes = branch.silver.changes_for(branch.digest)
    if not changes:
        return
    asset, digest = branch.asset, branch.digest
    revised_days = [date.fromisoformat(day) for day in changes.revised]
    added_df = changes.rows.filter(~utc_date(asset.time).isin(revised_days))
    quotes_df = added_df.unionByName(
        branch.silver.read(changes.revised, changes.version)
    )
    if digest.is_empty() or not revised_days:
        digest.append(build_digest(quotes_df, asset), changes.version)
        return

    is_stale = F.col("quote_day").isin(revised_days)
    with cached(build_digest(quotes_df, asset)) as updates_df:
        months = digest.periods_of(
            updates_df.unionByName(digest.read().filter(is_stale))
        )
        partials_df = updates_df.unionByName(digest.read(months).filter(~is_stale))
        digest.replace(combine(partials_df, asset), months, changes.version)
