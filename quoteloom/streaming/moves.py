"""Alerts for stocks whose price change from the previous close reaches a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteloom.assets import STOCKS
from quoteloom.functions.utc import utc_date
from quoteloom.operators.keyed import first_per_key
from quoteloom.plans.lakehouse import ARRIVAL_SCHEMA, month_of
from quoteloom.plans.records import (
    ARRIVAL_COLUMNS,
    arrived_earlier,
    parse_valid_messages,
)
from quoteloom.sources.table import Table
from quoteloom.streaming.runner import start_foreach_batch


class MoveAlerts:
    """Alert once per stock, market day and direction, on the first move of at least ``percent``."""

    def __init__(self, spark: SparkSession, root: str, percent: float = 5.0) -> None:
        self.root = root
        self.percent = percent
        self.alerts = Table(
            spark,
            f"{root}/alerts",
            "symbol string, market_day date, direction string, fetched_at timestamp, "
            f"current_price double, change_percent double, {ARRIVAL_SCHEMA}",
            ["symbol", "market_day", "direction"],
            month_of("market_day"),
        )

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        change = F.col("change_percent")
        direction = F.when(change >= self.percent, "up").when(
            change <= -self.percent, "down"
        )
        candidates = parse_valid_messages(messages, STOCKS).select(
            "symbol",
            utc_date("market_timestamp").alias("market_day"),
            direction.alias("direction"),
            "fetched_at",
            "current_price",
            "change_percent",
            *ARRIVAL_COLUMNS,
        )
        candidates = candidates.dropna(subset=self.alerts.key)
        return start_foreach_batch(
            candidates, self._raise, f"{self.root}/progress", trigger_interval
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop(*ARRIVAL_COLUMNS)

    def _raise(self, candidates: DataFrame) -> None:
        earliest_alerts = first_per_key(candidates, self.alerts.key, *ARRIVAL_COLUMNS)
        self.alerts.upsert(earliest_alerts, precedence=arrived_earlier)
