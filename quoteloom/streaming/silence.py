"""Raise inactivity alerts for stocks and coins, and clear them when messages resume.

Each asset has a processing-time timeout, so an alert is raised even when no input arrives.
Silences that began and ended during job downtime are detected from the backlog's broker timestamps.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quoteloom.assets import AssetClass
from quoteloom.functions.json_text import with_parsed_record
from quoteloom.functions.utc import MINUTE
from quoteloom.operators.keyed import union_all
from quoteloom.plans.unified import ASSET
from quoteloom.session import register_pickle_by_value
from quoteloom.streaming.runner import append_to_folder

register_pickle_by_value(__name__)

SILENCE_SECONDS = 15 * MINUTE

_EVENT_SCHEMA = (
    "asset_class string, asset string, event string, last_seen bigint, at bigint"
)
_STATE_SCHEMA = "last_seen bigint, alerted boolean"


def detect_silence_events(
    topics: Mapping[AssetClass, DataFrame],
    silence_seconds: float = SILENCE_SECONDS,
    grace_seconds: float = MINUTE,
) -> DataFrame:
    """Return a stream in which ``event`` alternates between 'raised' and 'cleared' per asset.

    Any parseable message with the asset's name counts as activity. ``last_seen`` is the broker
    timestamp of the last message before the silence. ``event_time`` is when the silence exceeded
    the threshold, or when it ended. After reading old messages, the job waits ``grace_seconds``
    for newer ones before raising an alert, to avoid false alerts while processing a backlog.
    """
    threshold_ms = round(silence_seconds * 1000)
    grace_ms = max(1, round(grace_seconds * 1000))
    activity_df = union_all(
        with_parsed_record(messages, "payload", {asset.name: "string"}).select(
            F.lit(asset.label).alias("asset_class"),
            F.col("record")[asset.name].alias("asset"),
            F.unix_millis("broker_time").alias("seen"),
        )
        for asset, messages in topics.items()
    )
    spans_df = activity_df.dropna().mapInPandas(
        partial(_preaggregate_activity, limit=threshold_ms),
        "asset_class string, asset string, min bigint, max bigint",
    )
    events_df = spans_df.groupBy(*ASSET).applyInPandasWithState(
        partial(_update_silence_state, limit=threshold_ms, grace=grace_ms),
        _EVENT_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    return events_df.select(
        *ASSET,
        "event",
        F.timestamp_millis("last_seen").alias("last_seen"),
        F.timestamp_millis("at").alias("event_time"),
        ((F.col("at") - F.col("last_seen")) / 1000).alias("silent_seconds"),
    )


def monitor_silences(
    topics: Mapping[AssetClass, DataFrame],
    path: str,
    checkpoint_location: str,
    trigger_interval: str | None = None,
    silence_seconds: float = SILENCE_SECONDS,
) -> StreamingQuery:
    """Append silence events to ``path``, on a trigger interval or until the topics are drained."""
    if trigger_interval:
        return append_to_folder(
            detect_silence_events(topics, silence_seconds),
            path,
            checkpoint_location,
            trigger_interval,
        )
    events_df = detect_silence_events(topics, silence_seconds, grace_seconds=0)
    return _stop_when_idle(
        append_to_folder(events_df, path, checkpoint_location, "0 seconds")
    )


def _stop_when_idle(query: StreamingQuery) -> StreamingQuery:
    """Stop the query after its first empty micro-batch; timeouts would keep it running forever."""
    while query.isActive and not any(
        progress.numInputRows == 0 and "addBatch" in progress.durationMs
        for progress in query.recentProgress
    ):
        time.sleep(0.05)
    query.stop()
    return query


def _preaggregate_activity(
    batches: Iterator[pd.DataFrame], limit: int
) -> Iterator[pd.DataFrame]:
    """Reduce activity to the min and max timestamp per asset and time bucket before the shuffle.

    Buckets are ``limit`` milliseconds wide, so a silence cannot fit inside one.
    """
    for pdf in batches:
        grouped = pdf.assign(span=pdf["seen"] // limit).groupby(
            [*ASSET, "span"], as_index=False
        )
        yield grouped["seen"].agg(["min", "max"]).drop(columns="span")


def _merge_activity_spans(
    batches: Iterator[pd.DataFrame], limit: int
) -> list[tuple[int, int]]:
    """Return an asset's sorted activity spans, one per time bucket.

    Spans are merged incrementally, so memory use grows with the time range, not the row count.
    """
    spans = {}
    for pdf in batches:
        for start, end in zip(pdf["min"], pdf["max"]):
            earliest, latest = spans.get(start // limit, (start, end))
            spans[start // limit] = min(start, earliest), max(end, latest)
    return sorted(spans.values())


def _update_silence_state(
    asset: tuple[str, str],
    batches: Iterator[pd.DataFrame],
    state: GroupState,
    limit: int,
    grace: int,
) -> Iterator[pd.DataFrame]:
    spans = [] if state.hasTimedOut else _merge_activity_spans(batches, limit)
    last_seen, alerted = state.get if state.exists else (spans[0][0], False)
    events = []
    for start, end in spans:
        if end <= last_seen:
            continue
        if start - last_seen > limit and not alerted:
            events.append(("raised", last_seen, last_seen + limit))
        if start - last_seen > limit or alerted:
            events.append(("cleared", last_seen, max(start, last_seen + limit)))
        last_seen, alerted = end, False

    if state.hasTimedOut:
        events.append(("raised", last_seen, last_seen + limit))
        alerted = True
    state.update((last_seen, alerted))
    if not alerted:
        state.setTimeoutDuration(
            max(last_seen + limit - state.getCurrentProcessingTimeMs(), grace)
        )
    if events:
        rows = [(*asset, *event) for event in events]
        yield pd.DataFrame(rows, columns=[*ASSET, "event", "last_seen", "at"])
