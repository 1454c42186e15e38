"""Incremental aggregates that count each event exactly once, even if it is late or duplicated.

Events are deduplicated into a ledger table. Only new ledger rows are merged into the aggregates,
which are committed atomically with the last processed ledger version.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteloom.assets import CRYPTO, STOCKS, AssetClass
from quoteloom.functions.utc import HOUR, MINUTE, floor_time, shift, utc_date
from quoteloom.operators.intervals import merge_intervals
from quoteloom.operators.keyed import union_all
from quoteloom.operators.moments import (
    MOMENTS_SCHEMA,
    combine_moments,
    mean_price,
    price_moments,
    volatility_columns,
)
from quoteloom.plans.lakehouse import ARRIVAL_SCHEMA, month_of
from quoteloom.plans.records import ARRIVAL_COLUMNS, decode, parse_valid_messages
from quoteloom.session import cached
from quoteloom.sources.layered import MergeOnReadTable
from quoteloom.sources.table import Table
from quoteloom.streaming.runner import start_foreach_batch

_STOCK_DAY_KEY = ["symbol", "poll_day"]


class _IncrementalAggregator(ABC):
    """Base class for streams that write events to ``ledger`` and merge new ones into ``figures``."""

    root: str
    ledger: Table
    figures: Table

    def _start(
        self, events_df: DataFrame, trigger_interval: str | None
    ) -> StreamingQuery:
        return start_foreach_batch(
            events_df, self._take, f"{self.root}/progress", trigger_interval
        )

    def _take(self, batch_df: DataFrame) -> None:
        self.ledger.insert_absent(batch_df.distinct())
        changes = self.ledger.changes_for(self.figures)
        if changes:
            with cached(self._summarize(changes.rows)) as updates_df:
                self._fold(updates_df, changes.version)

    @abstractmethod
    def _summarize(self, events_df: DataFrame) -> DataFrame:
        """Compute partial aggregates from the new events only."""

    @abstractmethod
    def _fold(self, updates_df: DataFrame, ledger_version: int) -> None:
        """Merge partial aggregates into the stored aggregates."""


class SlidingVolatility(_IncrementalAggregator):
    """Compute each coin's mean price and volatility over 1-hour windows with a 15-minute slide."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self.ledger = Table(
            spark,
            f"{root}/quotes",
            "crypto string, last_updated_at timestamp, usd double",
            [*CRYPTO.key, "usd"],
            utc_date("last_updated_at"),
        )
        self.figures = MergeOnReadTable(
            spark,
            f"{root}/windows",
            f"crypto string, window_start timestamp, {MOMENTS_SCHEMA}",
            ["crypto", "window_start"],
            utc_date("window_start"),
        )

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return self._start(
            parse_valid_messages(messages, CRYPTO).select(*self.ledger.key),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self.figures.read().select(
            *self.figures.key,
            "quote_count",
            mean_price().alias("avg_price"),
            *volatility_columns(),
        )

    def _summarize(self, events_df: DataFrame) -> DataFrame:
        grouped = events_df.groupBy(
            "crypto", F.window("last_updated_at", "1 hour", "15 minutes")
        )
        moments_df = grouped.agg(*price_moments("usd"))
        return moments_df.withColumn("window_start", F.col("window.start")).drop(
            "window"
        )

    def _fold(self, updates_df: DataFrame, ledger_version: int) -> None:
        partials_df = updates_df.unionByName(self.figures.matching(updates_df))
        self.figures.upsert(
            combine_moments(partials_df, self.figures.key), position=ledger_version
        )


class IngestMonitor(_IncrementalAggregator):
    """Count valid, invalid, malformed and delayed messages per topic and hour."""

    _COUNTS = (
        "message_count",
        "valid_count",
        "invalid_count",
        "malformed_count",
        "delayed_count",
    )

    def __init__(
        self, spark: SparkSession, root: str, delay_seconds: int = MINUTE
    ) -> None:
        self.root = root
        self.delay_seconds = delay_seconds
        self.ledger = Table(
            spark,
            f"{root}/messages",
            f"topic string, {ARRIVAL_SCHEMA}, reason string, delayed boolean",
            ["topic", *ARRIVAL_COLUMNS],
            utc_date("broker_time"),
        )
        counts_schema = ", ".join(f"{column} bigint" for column in self._COUNTS)
        self.figures = Table(
            spark,
            f"{root}/hours",
            f"topic string, hour_start timestamp, {counts_schema}",
            ["topic", "hour_start"],
            month_of(utc_date("hour_start")),
        )

    def start(
        self,
        topics: Mapping[AssetClass, DataFrame],
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        validation_df = union_all(
            decode(messages, "payload", asset).select(
                F.lit(asset.topic).alias("topic"),
                *ARRIVAL_COLUMNS,
                "reason",
                (F.col("broker_time") > shift(asset.time, self.delay_seconds)).alias(
                    "delayed"
                ),
            )
            for asset, messages in topics.items()
        )
        return self._start(validation_df, trigger_interval)

    def read(self) -> DataFrame:
        return self.figures.read()

    def _summarize(self, events_df: DataFrame) -> DataFrame:
        reason = F.col("reason")
        return events_df.groupBy(
            "topic", floor_time("broker_time", HOUR).alias("hour_start")
        ).agg(
            F.count("*").alias("message_count"),
            F.count_if(reason.isNull()).alias("valid_count"),
            F.count_if(reason != "malformed").alias("invalid_count"),
            F.count_if(reason == "malformed").alias("malformed_count"),
            F.count_if(reason.isNull() & F.col("delayed")).alias("delayed_count"),
        )

    def _fold(self, updates_df: DataFrame, ledger_version: int) -> None:
        grouped = updates_df.unionByName(self.figures.matching(updates_df)).groupBy(
            *self.figures.key
        )
        totals_df = grouped.agg(
            *(F.sum(column).alias(column) for column in self._COUNTS)
        )
        self.figures.upsert(totals_df, position=ledger_version)


class FeedSessions(_IncrementalAggregator):
    """Sessionize each stock's polls, allowing up to ``gap_seconds`` between consecutive polls.

    A late poll may extend a session or merge two; the superseded sessions are deleted.
    Sessions are stored per day and merged across midnight on read, so a batch only updates
    the (symbol, day) pairs it contains.
    """

    def __init__(
        self, spark: SparkSession, root: str, gap_seconds: int = 5 * MINUTE
    ) -> None:
        self.root = root
        self.gap_seconds = gap_seconds
        self.ledger = Table(
            spark,
            f"{root}/polls",
            "symbol string, fetched_at timestamp",
            STOCKS.key,
            utc_date("fetched_at"),
        )
        self.figures = MergeOnReadTable(
            spark,
            f"{root}/daily-sessions",
            "symbol string, start timestamp, end timestamp, events bigint",
            ["symbol", "start"],
            utc_date("start"),
        )

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return self._start(
            parse_valid_messages(messages, STOCKS).select(*STOCKS.key), trigger_interval
        )

    def read(self) -> DataFrame:
        sessions_df = merge_intervals(self.figures.read(), ["symbol"], self.gap_seconds)
        return sessions_df.toDF("symbol", "session_start", "session_end", "poll_count")

    def _summarize(self, events_df: DataFrame) -> DataFrame:
        fetched_at = F.col("fetched_at")
        polls_df = events_df.withColumns(
            {"start": fetched_at, "end": fetched_at, "events": F.lit(1)}
        )
        return merge_intervals(
            _with_poll_day(polls_df), _STOCK_DAY_KEY, self.gap_seconds
        )

    def _fold(self, updates_df: DataFrame, ledger_version: int) -> None:
        if self.figures.is_empty():
            self.figures.upsert(updates_df, position=ledger_version)
            return
        existing_df = _with_poll_day(
            self.figures.read(self.figures.periods_of(updates_df))
        )
        with cached(
            existing_df.join(updates_df, _STOCK_DAY_KEY, "left_semi")
        ) as affected_df:
            sessions_df = merge_intervals(
                updates_df.unionByName(affected_df), _STOCK_DAY_KEY, self.gap_seconds
            )
            with cached(sessions_df):
                superseded_df = affected_df.join(
                    sessions_df, self.figures.key, "left_anti"
                )
                self.figures.upsert(
                    sessions_df, drop=superseded_df, position=ledger_version
                )


def _with_poll_day(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.withColumn("poll_day", utc_date("start"))
