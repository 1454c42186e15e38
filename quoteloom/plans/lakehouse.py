"""Table definitions for an asset class: paths, schemas, keys and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quoteloom.assets import CRYPTO, STOCKS, AssetClass
from quoteloom.functions.utc import from_epoch, utc_date
from quoteloom.operators.moments import MOMENTS_SCHEMA
from quoteloom.plans.digest import combine
from quoteloom.sources.datasets import MESSAGE_SCHEMA, OBJECT_SCHEMA, raw_table_schema
from quoteloom.sources.layered import MergeOnReadTable
from quoteloom.sources.table import Table

ARRIVAL_SCHEMA = "broker_time timestamp, msg_partition bigint, msg_offset bigint"
CANDLE_SCHEMA = (
    "candle_time date, candle_low double, candle_high double, candle_open double, "
    "candle_close double, trend_line double"
)

_TICK_TYPE = "struct<tick: bigint, price: double>"
_TREEMAP_SCHEMA = (
    "avg_price double, volatility double, relative_volatility double, price_day date"
)
_CARD_SCHEMAS = {
    STOCKS: "current_price double, change_amount double, change_percent double",
    CRYPTO: (
        "current_price double, market_cap double, trading_volume_24h double, "
        "market_cap_ratio double"
    ),
}


class Branch:
    """The tables of one asset class under ``root``. Stocks and crypto may share a root."""

    def __init__(self, spark: SparkSession, root: str, asset: AssetClass) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.asset = asset

    @cached_property
    def bronze(self) -> Table:
        """The latest parseable message per name and second, stored unmodified."""
        schema = f"object_key string, {self.asset.name} string, ts bigint, {ARRIVAL_SCHEMA}, body string"
        path = f"{self.root}/bronze/{self.asset.label}"
        return MergeOnReadTable(
            self.spark, path, schema, ["object_key"], _day_from_object_key()
        )

    @cached_property
    def dead_letters(self) -> Table:
        """Rejected messages, keyed by partition, offset and broker time."""
        name = f"dead_letters/{self.asset.label}"
        schema = f"{MESSAGE_SCHEMA}, reason string"
        key = ["msg_partition", "msg_offset", "broker_time"]
        return self._table(name, schema, key, month_of(utc_date("broker_time")))

    @cached_property
    def quarantine(self) -> Table:
        """Bronze objects rejected by the raw load."""
        name = f"quarantine/{self.asset.label}"
        schema = f"{OBJECT_SCHEMA}, reason string"
        return self._table(
            name, schema, ["object_key"], month_of(_day_from_object_key())
        )

    @cached_property
    def raw(self) -> Table:
        """One typed, unrounded row per valid bronze object."""
        schema = f"object_key string, {self.asset.raw_schema}, last_modified timestamp"
        return self._table(
            self.asset.raw, schema, ["object_key"], _day_from_object_key()
        )

    @cached_property
    def imported(self) -> Table:
        """A copy of a raw table from a database; ``import_run`` is the import's sequence number."""
        schema = f"{raw_table_schema(self.asset)}, import_run int"
        path = f"{self.root}/imported/{self.asset.raw}"
        return Table(self.spark, path, schema, ["quote_id"], prearranged=True)

    @cached_property
    def silver(self) -> Table:
        """One conformed row per name and timestamp."""
        asset = self.asset
        name = f"silver_{asset.label}"
        return self._table(name, asset.silver_schema, asset.key, utc_date(asset.time))

    @cached_property
    def withdrawn(self) -> Table:
        """Tombstones for quotes that were deleted from silver and must not be reinserted."""
        asset = self.asset
        name = f"withdrawn/{asset.label}"
        schema = f"{asset.name} string, {asset.time} timestamp"
        return self._table(name, schema, asset.key, month_of(utc_date(asset.time)))

    @cached_property
    def digest(self) -> Table:
        """Silver aggregated by name and day; the only input the gold tables need."""
        asset = self.asset
        schema = (
            f"{asset.name} string, quote_day date, market_day date, {MOMENTS_SCHEMA}, "
            f"low double, high double, opening {_TICK_TYPE}, closing {_TICK_TYPE}, "
            f"latest struct<{asset.silver_schema}>"
        )
        path = f"{self.root}/digest_{asset.label}"
        merge = partial(combine, asset=asset)
        return Table(self.spark, path, schema, [], month_of("market_day"), merge=merge)

    @cached_property
    def months(self) -> Table:
        """Digest moments rolled up by name and market month, with the latest day's mean price."""
        schema = f"{self.asset.name} string, {MOMENTS_SCHEMA}, price_day date, avg_price double"
        return self._table(
            f"months_{self.asset.label}", schema, [], month_of("price_day")
        )

    @cached_property
    def kpi(self) -> Table:
        """The latest KPI metrics for each name."""
        asset = self.asset
        schema = f"{asset.name} string, {asset.time} timestamp, {_CARD_SCHEMAS[asset]}"
        return self._table(f"gold_{asset.label}_kpi", schema, [asset.name])

    @cached_property
    def treemap(self) -> Table:
        """Each name's mean price on ``price_day`` and its all-time volatility."""
        asset = self.asset
        schema = f"{asset.name} string, {_TREEMAP_SCHEMA}"
        return self._table(f"gold_{asset.label}_treechart", schema, [asset.name])

    @cached_property
    def candlestick(self) -> Table:
        """Daily OHLC candles."""
        asset = self.asset
        schema = f"{asset.name} string, {CANDLE_SCHEMA}"
        key = [asset.name, "candle_time"]
        return self._table(
            f"gold_{asset.label}_candlestick", schema, key, month_of("candle_time")
        )

    @property
    def keeps_candles(self) -> bool:
        """Whether the dashboard has a candlestick chart (stocks only)."""
        return self.asset is STOCKS

    @property
    def gold_tables(self) -> list[Table]:
        """The tables that feed the dashboard."""
        return [
            self.kpi,
            self.treemap,
            *([self.candlestick] if self.keeps_candles else []),
        ]

    @property
    def published_tables(self) -> list[Table]:
        """The raw, silver and gold tables, which other teams read."""
        return [self.raw, self.silver, *self.gold_tables]

    @property
    def tables(self) -> list[Table]:
        internal = [
            self.bronze,
            self.dead_letters,
            self.quarantine,
            self.imported,
            self.digest,
        ]
        return [*internal, self.months, self.withdrawn, *self.published_tables]

    def register_views(self) -> None:
        """Register each published table's current snapshot as a temp view of the same name."""
        for table in self.published_tables:
            table.read().createOrReplaceTempView(table.name)

    def _table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        partition_expr: Column | None = None,
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, key, partition_expr)


class LiveBranch(Branch):
    """A branch that ingests directly from a topic, bypassing the bronze and raw layers."""

    @cached_property
    def silver(self) -> Table:
        """Silver with arrival metadata, so an earlier message processed late can replace a row."""
        return super().silver.extended(ARRIVAL_SCHEMA)


def month_of(day: Column | str) -> Column:
    """Return the month partition, e.g. ``2026-02``, for tables too small to partition by day."""
    day = F.col(day) if isinstance(day, str) else day
    return F.substring(day.cast("string"), 1, 7)


def _day_from_object_key() -> Column:
    """Parse the UTC date from the epoch-seconds file name in ``object_key``; null if invalid."""
    stem = F.substring_index(F.substring_index("object_key", "/", -1), ".", 1)
    return utc_date(from_epoch(stem.try_cast("bigint")))
