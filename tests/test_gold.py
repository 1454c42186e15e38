"""Tests for the silver and gold layers, using inputs small enough to verify by hand."""

from __future__ import annotations

import json
import math

import pytest

from quoteloom import CRYPTO, STOCKS
from quoteloom.plans import exports, gold, history
from quoteloom.plans.digest import build_digest
from quoteloom.plans.lakehouse import Branch
from quoteloom.plans.silver import load_silver, build_silver_quotes
from tests.compare import assert_rows, collect_rows
from tests.samples import make_timestamp, make_coin_row, create_raw_df, make_stock_row


def summarize_stock_rows(spark, rows):
    return build_digest(
        build_silver_quotes(create_raw_df(spark, STOCKS, rows), STOCKS), STOCKS
    )


def test_silver_keeps_first_valid_price_across_loads(spark, tmp_path):
    branch = Branch(spark, str(tmp_path), STOCKS)
    first_batch = [
        make_stock_row("A", make_timestamp(), price, day_high=1.005)
        for price in (None, math.nan, 0, 2)
    ]
    second_batch = [
        make_stock_row("A", make_timestamp(), 3),
        make_stock_row("A", make_timestamp(-400), -4),
        make_stock_row(None, make_timestamp(), 5),
    ]
    for rows in (first_batch, second_batch):
        load_silver(create_raw_df(spark, STOCKS, rows), branch)
    silver_df = branch.silver.read().select("fetched_at", "current_price", "day_high")
    assert_rows(
        silver_df, [(make_timestamp(), 0.0, 1.01), (make_timestamp(-400), -4.0, None)]
    )


def test_late_arriving_quote_does_not_overwrite_newer_kpi(spark, tmp_path):
    branch = Branch(spark, str(tmp_path), STOCKS)
    for row in (
        make_stock_row("A", make_timestamp(2), 20.0),
        make_stock_row("A", make_timestamp(1), 10.0, change_amount=1.0),
    ):
        branch.kpi.commit(
            gold.stage_kpi_from_raw(create_raw_df(spark, STOCKS, [row]), branch)
        )
    assert_rows(branch.kpi.read(), [("A", make_timestamp(2), 20.0, None, None)])


def test_crypto_kpi_ratio_uses_rounded_values(spark):
    rows = [
        make_coin_row(
            "dust", make_timestamp(), 1e-7, usd_market_cap=4e-6, usd_24h_vol=1.0
        ),
        make_coin_row(
            "small",
            make_timestamp(),
            2.000005,
            usd_market_cap=0.500004,
            usd_24h_vol=1.005,
        ),
    ]
    kpi_df = gold.build_kpi_cards(
        build_silver_quotes(create_raw_df(spark, CRYPTO, rows), CRYPTO), CRYPTO
    )
    expected = [
        ("dust", make_timestamp(), 0.0, 0.0, 1.0, None),
        ("small", make_timestamp(), 2.00001, 0.5, 1.01, 2.02),
    ]
    assert_rows(kpi_df, expected)


def test_candles_split_at_utc_midnight_and_break_ties_by_poll_time(spark):
    close_time = make_timestamp(seconds=86_399)
    rows = [
        make_stock_row(
            "A", make_timestamp(3), 9.0, market_timestamp=close_time, day_low=0.125
        ),
        make_stock_row("A", close_time, 1.0, day_high=20.0),
        make_stock_row("A", make_timestamp(2), 5.0, market_timestamp=close_time),
        make_stock_row("A", make_timestamp(1), 7.0),
        make_stock_row("A", make_timestamp(4), 100.0, market_timestamp=None),
    ]
    expected = [
        ("A", make_timestamp().date(), 0.13, 20.0, 1.0, 9.0, 5.0, 3),
        ("A", make_timestamp(1).date(), None, None, 7.0, 7.0, 7.0, 1),
    ]
    assert_rows(
        gold.build_daily_candles(summarize_stock_rows(spark, rows), STOCKS), expected
    )


def test_treemap_uses_global_latest_day_and_all_time_volatility(spark):
    rows = [
        make_stock_row("A", make_timestamp(), 2.0, market_timestamp=None),
        make_stock_row("A", make_timestamp(1), 6.0),
    ]
    rows += [
        make_stock_row("NIL", make_timestamp(1), 1.0),
        make_stock_row("NIL", make_timestamp(1, hours=1), -1.0),
    ]
    rows += [
        make_stock_row("ONCE", make_timestamp(1), 3.0),
        make_stock_row("GONE", make_timestamp(), 3.0),
    ]
    tiles_df = gold.filter_latest_day(
        gold.build_treemap_tiles(summarize_stock_rows(spark, rows), STOCKS)
    )
    expected = [("A", 6.0, 2.0, 0.5), ("NIL", 0.0, 1.0, None), ("ONCE", 3.0, 0.0, 0.0)]
    assert_rows(tiles_df.drop("price_day"), expected)


def test_backfill_overwrites_only_target_partitions_and_deduplicates_globally(
    spark, tmp_path
):
    table = history.candle_history_table(spark, str(tmp_path))
    day = make_timestamp(1).date()
    initial_rows = [
        make_stock_row("A", make_timestamp(offset), 1.0) for offset in range(3)
    ]
    late_rows = [
        make_stock_row("A", make_timestamp(offset, hours=1), 3.0) for offset in range(3)
    ]
    duplicate_row = make_stock_row(
        "A", make_timestamp(2), 50.0, market_timestamp=make_timestamp(1)
    )
    history.build_history(create_raw_df(spark, STOCKS, initial_rows), table)
    other_partition_files = {
        file for file in table.read().inputFiles() if str(day) not in file
    }

    for _ in range(2):
        history.backfill(
            create_raw_df(spark, STOCKS, [*initial_rows, *late_rows, duplicate_row]),
            table,
            day,
            day,
        )
        actual = collect_rows(gold.read_sorted(table), "trend_line", "rebuilt")
        assert actual == [(1.0, False), (2.0, True), (1.0, False)]
    assert other_partition_files < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="no day"):
        history.backfill(
            create_raw_df(spark, STOCKS, initial_rows),
            table,
            day,
            make_timestamp().date(),
        )


def test_export_writes_explicit_nulls_and_utc_timestamps(spark, tmp_path):
    row = make_stock_row(
        "Öl", make_timestamp(1, hours=9, minutes=5), 1.5, market_timestamp=None
    )
    exports.export_quotes(create_raw_df(spark, STOCKS, [row]), str(tmp_path / "out"))
    assert json.loads(
        b"".join(file.read_bytes() for file in tmp_path.glob("out/*.json"))
    ) == {
        "quote_id": 1,
        "symbol": "Öl",
        "current_price": 1.5,
        "change_amount": None,
        "market_timestamp": None,
        "fetched_at": "2026-02-03T09:05:00",
    }
