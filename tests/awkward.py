"""Generate a small market dataset that covers feed errors and edge cases.

All data is synthetic, and the malformed JSON is intentional. Every table is skewed: one quote and
its duplicates make up about a third of the rows.
"""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta
from random import Random

from quoteloom import ASSET_CLASSES, STOCKS, AssetClass
from tests.samples import (
    make_timestamp,
    make_coin_row,
    to_epoch_seconds,
    add_quote_ids,
    make_stock_row,
)

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [
    "AAA",
    "aaa",
    "AAA ",
    "B/C",
    "^D.E=F:G",
    'q"\\',
    "",
    "123",
    "X" * 100,
    "～",
    "\U0001f4c8",
]
_DAY_OFFSETS = range(-12, 24)
_SECONDS_OF_DAY = [0, 1, 300, 601, 3599, 3600, 43_200, 43_212, 86_399]
_UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EDGE_CASE_VALUES = [
    None,
    0,
    -1.5,
    41,
    "12.5",
    " 7e1 ",
    "n/a",
    "",
    True,
    [1],
    {"c": 1},
    10**12,
]
_INVALID_PAYLOADS = ["", "{}", "null", "42", '"text"', "<html>busy</html>"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Return the rows of all seven input tables, keyed by table name."""
    rng, tables = Random(seed), {"bronze_objects": []}
    for asset in ASSET_CLASSES:
        quotes = _generate_quotes(rng, asset)
        tables[asset.raw] = _generate_raw_rows(rng, asset, quotes)
        tables[asset.messages] = _generate_messages(
            rng, asset, _with_duplicates(rng, quotes[::2])
        )
        tables[asset.polls] = _generate_polls(
            rng, asset, _with_duplicates(rng, quotes[::5])
        )
        tables["bronze_objects"] += _generate_objects(
            rng, asset, _with_duplicates(rng, quotes[::3])
        )
    return tables


def _generate_quotes(rng: Random, asset: AssetClass) -> list[dict]:
    """Generate random walks in two sectors, plus degenerate series.

    Some of the walks start late or end early.
    """
    sector_returns = [[rng.gauss(0, 0.03) for _ in _DAY_OFFSETS] for _ in range(2)]
    series = [("AAA", make_timestamp(3, hours=5), 20.0)]
    for index, name in enumerate(NAMES):
        price = 10.0 * (index + 1) if asset is STOCKS else 10.0 ** (index - 6)
        for day, sector_return in zip(_DAY_OFFSETS, sector_returns[index % 2]):
            price *= math.exp(sector_return + rng.gauss(0, 0.003 * (index + 1)))
            price /= 4 if (index, day) == (3, 9) else 1
            if (
                (index == 1 and day < 0)
                or (index == 2 and day > 15)
                or rng.random() < 0.1
            ):
                continue
            for second in rng.sample(_SECONDS_OF_DAY, rng.randint(1, 7)):
                tick_price = price * rng.choice([1, 1, 1.001, 0.979, 1.021])
                series.append(
                    (
                        name,
                        make_timestamp(day, seconds=second),
                        float(f"{tick_price:.5g}"),
                    )
                )
    series += [
        ("FLAT", make_timestamp(day, hours=hour), 0.1)
        for day in _DAY_OFFSETS
        for hour in (9, 10)
    ]
    series += [
        ("NIL", make_timestamp(_DAY_OFFSETS[-1], hours=h), p)
        for h, p in enumerate([0.1, 0.2, -0.3, 0.0])
    ]
    series += [("ONCE", make_timestamp(_DAY_OFFSETS[-1]), 1.005)]
    return [_make_quote(rng, asset, *point) for point in series]


def _make_quote(
    rng: Random, asset: AssetClass, name: str, timestamp: datetime, price: float
) -> dict:
    change = rng.choice([0.0, 0.125, 1.005, -2.67555, 5.0, -5.0, 7.25])
    if asset is not STOCKS:
        market_cap = rng.choice([0.0, 5e9, 5e9, price * 1e6 + 0.000005])
        metrics = {
            "usd_market_cap": market_cap,
            "usd_24h_vol": 1234.565,
            "usd_24h_change": change,
        }
        return make_coin_row(name, timestamp, price, **metrics)
    stale_timestamp = timestamp.replace(minute=0, second=0)
    return make_stock_row(
        name,
        timestamp,
        price,
        market_timestamp=rng.choice(
            [timestamp, timestamp, stale_timestamp, timestamp - timedelta(minutes=10)]
        ),
        change_amount=change,
        change_percent=change,
        day_high=round(price * 1.03, 3),
        day_low=round(price * rng.choice([0, 0.9, 0.95, 0.99, 1.05]), 3),
        day_open=price,
        prev_close=round(price - change, 3),
    )


def _with_duplicates(rng: Random, quotes: list[dict]) -> list[dict]:
    return (
        quotes + rng.sample(quotes, len(quotes) // 10) + quotes[:1] * (len(quotes) // 2)
    )


def _perturb_quote(rng: Random, asset: AssetClass, quote: dict) -> dict:
    """Copy the quote, occasionally injecting a price change, spike or invalid market timestamp."""
    factor = rng.choices([1, 1.01, 10, -1], [90, 8, 1, 1])[0]
    perturbed = {**quote, asset.price: quote[asset.price] * factor}
    if asset is STOCKS and rng.random() < 0.01:
        perturbed["market_timestamp"] = _UNIX_EPOCH - timedelta(
            seconds=rng.randint(0, 1)
        )
    return perturbed if quote[asset.name] in NAMES else dict(quote)


def _random_delay(rng: Random) -> timedelta:
    """Return an arrival delay: usually short, otherwise a boundary value, negative or very long."""
    edge_case_delays = [
        -600,
        -300,
        -299.999,
        60,
        60.001,
        300,
        300.5,
        599.999,
        600,
        1800,
        3600,
        3601,
        1e6,
    ]
    return timedelta(
        seconds=rng.choice(edge_case_delays if rng.random() < 0.25 else [0, 0.25, 2])
    )


def _generate_raw_rows(
    rng: Random, asset: AssetClass, quotes: list[dict]
) -> list[dict]:
    rows = []
    for quote in _with_duplicates(
        rng, [q for i, q in enumerate(quotes) if i % 50 != 3]
    ):
        row = _perturb_quote(rng, asset, quote)
        row["loaded_at"] = (row[asset.time] + _random_delay(rng)).replace(microsecond=0)
        if row[asset.name] in NAMES and rng.random() < 0.15:
            row[rng.choice([c for c in row if c not in (asset.time, "loaded_at")])] = (
                None
            )
        rows.append(row)
    rows = add_quote_ids(sorted(rows, key=lambda row: row["loaded_at"]), first=-5)
    return rng.sample(rows, len(rows))


def _make_record(rng: Random, asset: AssetClass, quote: dict) -> dict:
    quote = _perturb_quote(rng, asset, quote)
    record = {field: quote[column] for field, column in asset.numbers.items()}
    record |= {
        field: to_epoch_seconds(quote[column]) for field, column in asset.times.items()
    }
    record[asset.name] = quote[asset.name]
    field = rng.choice(list(record))
    random_value = rng.random()
    if random_value < 0.15:
        record[field] = rng.choice(_EDGE_CASE_VALUES)
    elif random_value < 0.18:
        record[field.upper()] = record.pop(field)
    elif random_value < 0.21:
        record = {"meta": {field: 1, "note": "} {"}, **record}
    return record


def _make_payload(rng: Random, record: object) -> str:
    text = json.dumps(
        record, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    malformed = [
        text[:-1],
        f"[{text}]",
        text + text,
        text + " x",
        text.replace('"', "'"),
    ]
    malformed += [text[:-1] + ', "x": NaN}', *_INVALID_PAYLOADS]
    return rng.choice(malformed) if rng.random() < 0.08 else text


def _generate_messages(
    rng: Random, asset: AssetClass, quotes: list[dict]
) -> list[tuple]:
    offsets, rows = [0, 2**18 - 50, 2**36 - 50], []
    for quote in quotes:
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choices([1, 2, 2**19], [95, 4, 1])[0]
        payload = (
            _make_payload(rng, _make_record(rng, asset, quote))
            if rng.random() < 0.99
            else None
        )
        rows.append(
            (
                offsets[partition],
                partition,
                quote[asset.time] + _random_delay(rng),
                payload,
            )
        )
    rows += rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_polls(rng: Random, asset: AssetClass, quotes: list[dict]) -> list[tuple]:
    rows = []
    for index, quote in enumerate(quotes):
        name, response = quote[asset.name], _make_record(rng, asset, quote)
        if rng.random() < 0.8:
            response = {
                f: response[f] for f in response if f not in (asset.name, "fetched_at")
            }
        if asset is not STOCKS:
            edge_case_responses = [
                {name: {}},
                {name: json.dumps(response)},
                {"x": response},
                {"x": {}, name: response},
            ]
            response = (
                rng.choice(edge_case_responses)
                if rng.random() < 0.2
                else {name: response}
            )
        status = rng.choices(
            [200, 199, 399, 400, 429, 500, None], [14, 1, 1, 1, 1, 1, 1]
        )[0]
        polled_at = quote[asset.time] + timedelta(
            milliseconds=rng.choice([0, 500, 999])
        )
        rows.append(
            (
                index,
                name,
                polled_at,
                status,
                _make_payload(rng, response) if status else None,
            )
        )
    return rows


def _generate_objects(
    rng: Random, asset: AssetClass, quotes: list[dict]
) -> list[tuple]:
    rows = {}
    for index, quote in enumerate(quotes):
        prefix = f"{asset.label}/{quote[asset.name]}"
        epoch_seconds = to_epoch_seconds(quote[asset.time])
        key = f"{prefix}/{epoch_seconds}.json"
        if rng.random() < 0.1:
            edge_case_keys = [
                f"{key}.tmp",
                f"archive/{key}",
                f"{prefix}/{epoch_seconds}.JSON",
                f"{prefix}/None.json",
            ]
            key = rng.choice([*edge_case_keys, f"{prefix}/", f"{prefix}/0.json"])
        key = f"{prefix}/retry/{index}/{epoch_seconds}.json" if key in rows else key
        written_at = (quote[asset.time] + _random_delay(rng)).replace(microsecond=0)
        rows[key] = (
            key,
            written_at,
            _make_payload(rng, _make_record(rng, asset, quote)),
        )
    return list(rows.values())
