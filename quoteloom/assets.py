"""What differs between stocks and coins, so that every job is written once for both."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple


class SilverMeasure(NamedTuple):
    """A numeric silver column, the raw column it comes from and the decimals it keeps."""

    name: str
    source: str
    decimals: int | None = None


@dataclass(frozen=True, eq=False)
class AssetClass:
    """The names under which one kind of quote travels through the layers.

    Attributes:
        label: prefix of its bronze keys, and its value in ``asset_class`` columns.
        topic: the topic that carries its messages.
        polls, messages, raw: the tables that hold its poll responses, deliveries and raw quotes.
        name: the field and column that names the stock or coin.
        unnamed: what stands in a bronze key when a record has no name.
        time: the field and column that, with the name, identifies a quote.
        market_time: the column that places a quote on a market day.
        wire_price, price, silver_price: the price in the JSON record, in raw and in silver.
        silver_low, silver_high: the silver columns from which candles take their extremes.
        numbers, times: raw column by JSON field, for numbers and for epoch seconds.
        silver_measures: the numeric columns of the silver table.
    """

    label: str
    topic: str
    polls: str
    messages: str
    raw: str
    name: str
    unnamed: str
    time: str
    market_time: str
    wire_price: str
    price: str
    silver_price: str
    silver_low: str
    silver_high: str
    numbers: Mapping[str, str]
    times: Mapping[str, str]
    silver_measures: tuple[SilverMeasure, ...]

    @property
    def key(self) -> tuple[str, str]:
        """The columns that identify a quote."""
        return self.name, self.time

    @property
    def wire_fields(self) -> dict[str, str]:
        """The type of each known field of a JSON record."""
        return {
            self.name: "string",
            **dict.fromkeys(self.numbers, "double"),
            **dict.fromkeys(self.times, "bigint"),
        }

    @property
    def raw_schema(self) -> str:
        """The columns of a decoded quote, as DDL."""
        return self._schema(list(self.numbers.values()))

    @property
    def silver_schema(self) -> str:
        """The columns of a conformed quote, as DDL."""
        return self._schema([measure.name for measure in self.silver_measures])

    def _schema(self, measures: list[str]) -> str:
        numbers = [f"{column} double" for column in measures]
        times = [f"{column} timestamp" for column in self.times.values()]
        return ", ".join([f"{self.name} string", *numbers, *times])


# Topic, field and column names of the stock feed, and the decimals its dashboards show.
STOCKS = AssetClass(
    label="stocks",
    topic="stocks-quotes",
    polls="stock_polls",
    messages="stock_messages",
    raw="stock_quotes",
    name="symbol",
    unnamed="UNKNOWN",
    time="fetched_at",
    market_time="market_timestamp",
    wire_price="c",
    price="current_price",
    silver_price="current_price",
    silver_low="day_low",
    silver_high="day_high",
    numbers={
        "c": "current_price",
        "d": "change_amount",
        "dp": "change_percent",
        "h": "day_high",
        "l": "day_low",
        "o": "day_open",
        "pc": "prev_close",
    },
    times={"t": "market_timestamp", "fetched_at": "fetched_at"},
    silver_measures=(
        SilverMeasure("current_price", "current_price"),
        SilverMeasure("day_high", "day_high", 2),
        SilverMeasure("day_low", "day_low", 2),
        SilverMeasure("day_open", "day_open", 2),
        SilverMeasure("prev_close", "prev_close", 2),
        SilverMeasure("change_amount", "change_amount"),
        SilverMeasure("change_percent", "change_percent", 4),
    ),
)

# Topic, field and column names of the coin feed, and the decimals its dashboards show.
CRYPTO = AssetClass(
    label="crypto",
    topic="crypto-quotes",
    polls="crypto_polls",
    messages="crypto_messages",
    raw="crypto_quotes",
    name="crypto",
    unnamed="None",
    time="last_updated_at",
    market_time="last_updated_at",
    wire_price="usd",
    price="usd",
    silver_price="usd_price",
    silver_low="usd_price",
    silver_high="usd_price",
    numbers={
        "usd": "usd",
        "usd_market_cap": "usd_market_cap",
        "usd_24h_vol": "usd_24h_vol",
        "usd_24h_change": "usd_24h_change",
    },
    times={"last_updated_at": "last_updated_at"},
    silver_measures=(
        SilverMeasure("usd_price", "usd", 5),
        SilverMeasure("market_cap", "usd_market_cap", 5),
        SilverMeasure("usd_24h_vol", "usd_24h_vol"),
        SilverMeasure("change_24hr", "usd_24h_change", 2),
    ),
)

ASSET_CLASSES = (STOCKS, CRYPTO)
