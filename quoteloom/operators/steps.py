"""Step event detection: prices that reach a threshold relative to the previous event's price.

Each event depends on the previous one, so a naive scan processes a key's full history in one task.
However, a day's first event must be a new intraday high or low, and it determines all later events.
This allows three phases:

1. compute each day's outcome for every candidate first event, in parallel;
2. scan those summaries once per key to resolve each day's actual first event;
3. emit each day's events from that starting point, again in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.utc import utc_date
from quoteloom.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_OUTCOMES = {
    "entries": "array<bigint>",
    "entry_prices": "array<double>",
    "exit_prices": "array<double>",
    "event_counts": "array<bigint>",
}
_DAY_SCHEMA = "key string, day int, times array<bigint>, prices array<double>"
_START_SCHEMA = "key string, day int, entry bigint, event_number bigint, anchor double"
_EVENT_SCHEMA = (
    "key string, event_number bigint, time bigint, price double, anchor double"
)


def detect_step_events(
    df: DataFrame, key_col: str, time_col: str, price_col: str, up: float, down: float
) -> DataFrame:
    """Return each key's step events, with a zero-based ``event_number`` and a ``direction``.

    The first row is an event, as is each row whose price reaches ``up`` or ``down`` times the
    previous event's price. Prices must be positive and timestamps unique per key.
    """
    point = F.struct(
        F.unix_micros(time_col).alias("time"), F.col(price_col).alias("price")
    )
    daily_df = (
        df.groupBy(
            F.col(key_col).alias("key"), F.unix_date(utc_date(time_col)).alias("day")
        )
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .selectExpr("key", "day", "points.time AS times", "points.price AS prices")
    )
    outcome_schema = ", ".join(f"{name} {dtype}" for name, dtype in _OUTCOMES.items())
    schema = f"{_DAY_SCHEMA}, following array<bigint>, {outcome_schema}"
    daily_df = materialize(
        daily_df.mapInPandas(partial(_prepare_days, up=up, down=down), schema), "steps"
    )

    first_events_df = (
        daily_df.select("key", "day", *_OUTCOMES)
        .repartition("key")
        .sortWithinPartitions("key", "day")
        .mapInPandas(partial(_resolve_first_events, up=up, down=down), _START_SCHEMA)
    )
    resolved_df = daily_df.drop(*_OUTCOMES).join(first_events_df, ["key", "day"])
    direction = (
        F.when(F.col("event_number") == 0, "start")
        .when(F.col("price") > F.col("anchor"), "up")
        .otherwise("down")
    )
    return resolved_df.mapInPandas(_emit_events, _EVENT_SCHEMA).select(
        F.col("key").alias(key_col),
        "event_number",
        F.timestamp_micros("time").alias(time_col),
        F.col("price").alias(price_col),
        direction.alias("direction"),
    )


def _prepare_days(batches: Iterator[pd.DataFrame], up: float, down: float):
    for batch in batches:
        outcomes = [
            _compute_day_outcomes(prices, up, down) for prices in batch["prices"]
        ]
        yield batch.join(pd.DataFrame(outcomes, batch.index, ["following", *_OUTCOMES]))


def _compute_day_outcomes(
    prices: np.ndarray, up: float, down: float
) -> tuple[np.ndarray, ...]:
    """Return next-event indices, plus the exit price and event count per candidate first event."""
    next_idx = _find_next_event_indices(prices, up, down)
    has_next = next_idx < len(prices)
    last = np.where(has_next, next_idx, np.arange(len(prices)))
    hops = has_next.astype(np.int64)
    while (last[last] != last).any():
        last, hops = last[last], hops + hops[last]

    highs = np.maximum.accumulate(prices)[:-1]
    lows = np.minimum.accumulate(prices)[:-1]
    is_new_extreme = (prices[1:] > highs) | (prices[1:] < lows)
    # Once the day's range is well over one step up plus one step down, an event must have occurred.
    can_be_first = highs * down * down < lows * up
    entries = np.flatnonzero(np.concatenate([[True], is_new_extreme & can_be_first]))
    return next_idx, entries, prices[entries], prices[last[entries]], hops[entries] + 1


def _find_next_event_indices(prices: np.ndarray, up: float, down: float) -> np.ndarray:
    """For each price, return the next index at least a step away, or ``len(prices)`` if none."""
    size, width = len(prices), 1
    sparse_table = [(width, prices, prices)]
    while 2 * width < size:
        _, highs, lows = sparse_table[-1]
        highs = np.maximum(highs[:-width], highs[width:])
        lows = np.minimum(lows[:-width], lows[width:])
        width *= 2
        sparse_table.append((width, highs, lows))

    next_idx = np.arange(1, size + 1)
    for width, highs, lows in reversed(sparse_table):
        in_bounds = next_idx + width <= size
        start = np.where(in_bounds, next_idx, 0)
        can_skip = (
            in_bounds & (highs[start] < prices * up) & (lows[start] > prices * down)
        )
        next_idx += width * can_skip
    return next_idx


def _resolve_first_events(batches: Iterator[pd.DataFrame], up: float, down: float):
    """Yield each day's first event from daily summaries sorted by key and day."""
    key, anchor, event_num = None, 0.0, 0
    for batch in batches:
        first_events = []
        for day in batch.itertuples():
            if day.key != key:
                key, anchor, event_num = (
                    day.key,
                    0.0,
                    0,
                )  # Any first price is a step up from 0.
            triggered = (day.entry_prices >= anchor * up) | (
                day.entry_prices <= anchor * down
            )
            if triggered.any():
                idx = triggered.argmax()
                first_events.append((key, day.day, day.entries[idx], event_num, anchor))
                anchor = day.exit_prices[idx]
                event_num = event_num + day.event_counts[idx]
        if first_events:
            yield pd.DataFrame(first_events)


def _emit_events(batches: Iterator[pd.DataFrame]):
    for batch in batches:
        columns = zip(*map(_build_day_events, batch.itertuples()))
        yield pd.DataFrame(dict(enumerate(map(np.concatenate, columns))))


def _build_day_events(day: tuple) -> tuple[np.ndarray, ...]:
    """Build the ``_EVENT_SCHEMA`` columns for one day whose first event is known."""
    indices = _follow_pointers(day.following, day.entry)
    prices = day.prices[indices]
    keys = np.repeat(np.array([day.key], object), len(prices))
    event_nums = day.event_number + np.arange(len(prices))
    return (
        keys,
        event_nums,
        day.times[indices],
        prices,
        np.append(day.anchor, prices[:-1]),
    )


def _follow_pointers(next_idx: np.ndarray, start: int) -> np.ndarray:
    """Return the indices reachable from ``start``, using pointer doubling."""
    end = len(next_idx)
    indices = np.array([start])
    jumps = np.append(next_idx, end)
    while indices[-1] < end:
        indices = np.append(indices, jumps[indices])
        jumps = jumps[jumps]
    return indices[indices < end]
