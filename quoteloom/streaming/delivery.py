"""Audit whether each published stock poll reached the topic on time.

A watermarked stream-stream join would delay results for the latest polls and miss messages that
are read late. Instead, each poll gets a delivery status immediately, and later messages update it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteloom.assets import STOCKS
from quoteloom.functions.json_text import with_parsed_record
from quoteloom.functions.utc import MINUTE, floor_time, shift, utc_date
from quoteloom.operators.keyed import union_all
from quoteloom.operators.salting import salted_join
from quoteloom.plans.lakehouse import ARRIVAL_SCHEMA
from quoteloom.plans.publish import filter_parseable_polls
from quoteloom.plans.records import ARRIVAL_COLUMNS
from quoteloom.session import cached
from quoteloom.sources.layered import MergeOnReadTable
from quoteloom.sources.table import Table
from quoteloom.streaming.runner import start_foreach_batch

_POLL_COLUMNS = ["poll_id", "symbol", "polled_at"]
_QUOTE_KEY = list(STOCKS.key)


class DeliveryAudit:
    """Track the delivery status of each poll in tables under ``root``.

    A message matches a poll if it has the same symbol and timestamp, truncated to the second, and
    reached the broker within ``limit_seconds`` before or after the poll.
    """

    def __init__(
        self, spark: SparkSession, root: str, limit_seconds: int = 5 * MINUTE
    ) -> None:
        self.root = root
        self.limit_seconds = limit_seconds
        self.arrivals = Table(
            spark,
            f"{root}/arrivals",
            f"symbol string, fetched_at timestamp, {ARRIVAL_SCHEMA}",
            [*_QUOTE_KEY, *ARRIVAL_COLUMNS],
            utc_date("fetched_at"),
        )
        self.verdicts = MergeOnReadTable(
            spark,
            f"{root}/verdicts",
            "poll_id bigint, symbol string, polled_at timestamp, message_count bigint, "
            "first_broker_time timestamp, delivered boolean",
            ["poll_id", "polled_at"],
            utc_date("polled_at"),
        )

    def start(
        self, polls: DataFrame, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Consume both streams in one query so that they share a checkpoint."""
        events = union_all(
            [
                filter_parseable_polls(polls).select(*_POLL_COLUMNS),
                self._candidates(messages),
            ]
        )
        return start_foreach_batch(
            events, self._take, f"{self.root}/progress", trigger_interval
        )

    def _candidates(self, messages: DataFrame) -> DataFrame:
        """Return the messages whose broker time is close enough to ``fetched_at`` to match a poll."""
        records = with_parsed_record(
            messages, "payload", {"symbol": "string", "fetched_at": "bigint"}
        )
        fetched_epoch = F.col("record.fetched_at")
        broker_epoch = F.unix_seconds("broker_time")
        within_limit = fetched_epoch.between(
            broker_epoch - self.limit_seconds, broker_epoch + self.limit_seconds
        )
        fetched_at = F.when(within_limit, F.timestamp_seconds(fetched_epoch)).alias(
            "fetched_at"
        )
        return records.select("record.symbol", fetched_at, *ARRIVAL_COLUMNS).dropna(
            subset=_QUOTE_KEY
        )

    def _take(self, events: DataFrame) -> None:
        with cached(events):
            polls = _with_fetched_at(events.filter(F.col("poll_id").isNotNull()))
            new_arrivals = (
                events.filter(F.col("poll_id").isNull())
                .select(*self.arrivals.key)
                .distinct()
            )
            self.arrivals.insert_absent(new_arrivals)
            if not self.verdicts.is_empty():
                audited_polls = _with_fetched_at(
                    self.verdicts.read(self.arrivals.periods_of(new_arrivals))
                )
                affected_polls = audited_polls.join(
                    new_arrivals.select(*_QUOTE_KEY).distinct(), _QUOTE_KEY, "left_semi"
                )
                polls = polls.unionByName(affected_polls).distinct()
            with cached(polls):
                stored_arrivals = self.arrivals.read(self.arrivals.periods_of(polls))
                matched_arrivals = stored_arrivals.join(
                    polls.select(*_QUOTE_KEY), _QUOTE_KEY, "left_semi"
                )
                self.verdicts.upsert(self._match(polls, matched_arrivals))

    def _match(self, polls: DataFrame, arrivals: DataFrame) -> DataFrame:
        """Count each poll's matching messages without a many-to-many join.

        Messages in the interior of the time window match every poll with the same join key, so
        they are pre-aggregated into one group. Only those in the window's first and last second
        are grouped by exact broker time.
        """
        broker_time = F.col("broker_time")
        limit = self.limit_seconds
        matches_all_polls = broker_time.between(
            shift("fetched_at", 1 - limit), shift("fetched_at", limit)
        )
        arrival_groups = (
            arrivals.groupBy(*_QUOTE_KEY, F.when(~matches_all_polls, broker_time))
            .agg(
                F.struct(
                    F.min(broker_time).alias("time"), F.count("*").alias("count")
                ).alias("group")
            )
            .groupBy(*_QUOTE_KEY)
            .agg(F.collect_list("group").alias("groups"))
        )

        def is_within_limit(group: Column) -> Column:
            return group["time"].between(
                shift("polled_at", -limit), shift("polled_at", limit)
            )

        zero = F.lit(0).cast("bigint")
        count = F.coalesce(
            F.aggregate("matches.count", zero, lambda acc, x: acc + x), zero
        )
        return (
            salted_join(polls, arrival_groups, _QUOTE_KEY, "poll_id", "left")
            .withColumn("matches", F.filter("groups", is_within_limit))
            .withColumns(
                {
                    "message_count": count,
                    "first_broker_time": F.array_min("matches.time"),
                }
            )
            .withColumn("delivered", F.col("message_count") > 0)
        )


def _with_fetched_at(polls: DataFrame) -> DataFrame:
    return polls.select(*_POLL_COLUMNS, floor_time("polled_at", 1).alias("fetched_at"))
