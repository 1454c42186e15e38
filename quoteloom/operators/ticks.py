"""Aggregate expressions for the opening and closing values of a market day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteloom.assets import AssetClass
from quoteloom.functions.utc import DAY

# Exceeds the difference, in seconds, between any two timestamps.
_TIME_SPAN_SECONDS = 2**45


def tick_order(asset: AssetClass) -> Column:
    """Return a sort key within a market day: market time, which often ties, then quote time.

    Both are whole seconds and can be packed into one integer. A struct key would make Spark sort
    all quotes, whereas an integer key allows a hash aggregate.
    """
    second_of_day = F.pmod(F.unix_seconds(asset.market_time), F.lit(DAY))
    return second_of_day * _TIME_SPAN_SECONDS + F.unix_seconds(asset.time)


def opening_value(
    asset: AssetClass, value: Column | str, among: Column | None = None
) -> Column:
    """Return ``value`` from the first quote, considering only those matching ``among`` if given."""
    return F.min_by(value, _filtered_tick_order(asset, among))


def closing_value(
    asset: AssetClass, value: Column | str, among: Column | None = None
) -> Column:
    """Return ``value`` from the last quote, considering only those matching ``among`` if given."""
    return F.max_by(value, _filtered_tick_order(asset, among))


def _filtered_tick_order(asset: AssetClass, among: Column | None) -> Column:
    return tick_order(asset) if among is None else F.when(among, tick_order(asset))
