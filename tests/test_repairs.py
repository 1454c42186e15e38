"""Test repair of malformed feed records and split adjustment of historical prices."""

from __future__ import annotations

from quoteloom import STOCKS
from quoteloom.analytics.splits import adjusted_candles
from quoteloom.plans.lakehouse import Branch
from quoteloom.plans.raw import load_raw
from quoteloom.plans.records import filter_valid_records, decode
from quoteloom.quality.bronze import find_rejected_objects
from quoteloom.quality.repairs import load_repairs, repair_objects
from quoteloom.sources.datasets import OBJECT_SCHEMA
from tests.compare import assert_rows, collect_rows
from tests.samples import (
    make_timestamp,
    create_bucket,
    to_epoch_seconds,
    create_df,
    create_raw_df,
    make_stock_object,
    make_stock_row,
)


def test_repaired_records_pass_validation_and_unrepairable_records_are_excluded(spark):
    key, written_at, body = make_stock_object("alias", make_timestamp(), 3.0)
    # All records but the first are intentionally malformed.
    objects = [
        make_stock_object("sound", make_timestamp()),
        make_stock_object(
            "text",
            make_timestamp(),
            " 1.5 ",
            fetched_at=str(to_epoch_seconds(make_timestamp())),
        ),
        make_stock_object(
            "millis",
            make_timestamp(),
            2.0,
            fetched_at=to_epoch_seconds(make_timestamp()) * 1000 + 999,
        ),
        (key, written_at, body.replace('"c"', '"price"')),
        make_stock_object("junk", make_timestamp(), "1,204.50"),
        make_stock_object("zero", make_timestamp(), "0"),
        make_stock_object("timeless", make_timestamp(), fetched_at=None),
    ]
    repaired_df = repair_objects(
        find_rejected_objects(create_df(spark, objects, OBJECT_SCHEMA), STOCKS), STOCKS
    )
    valid_df = filter_valid_records(decode(repaired_df.select("body"), "body", STOCKS))
    expected = [
        ("text", make_timestamp(), 1.5),
        ("millis", make_timestamp(), 2.0),
        ("alias", make_timestamp(), 3.0),
    ]
    assert_rows(valid_df.select(*STOCKS.key, "current_price"), expected)


def compute_adjusted_closes(spark, *days):
    """Return split-adjusted closes for days given as ``(reported_prev_close, *prices)``."""
    rows = [
        make_stock_row(
            "A", make_timestamp(day, hours=hour), price, prev_close=reported_prev_close
        )
        for day, (reported_prev_close, *prices) in enumerate(days)
        for hour, price in enumerate(prices)
    ]
    candles_df = adjusted_candles(create_raw_df(spark, STOCKS, rows)).orderBy(
        "market_day"
    )
    return [close for (close,) in collect_rows(candles_df, "candle_close")]


def test_splits_and_reverse_splits_adjust_all_earlier_days(spark):
    assert compute_adjusted_closes(spark, (99, 100), (25.5, 26), (52, 54)) == [
        50,
        52,
        54,
    ]


def test_price_crash_and_bad_closing_tick_are_not_treated_as_splits(spark):
    days = [(99, 100), (100, 50), (50, 50, 500), (50, 51)]
    assert compute_adjusted_closes(spark, *days) == [100, 50, 500, 51]


def test_adjusted_closes_are_continuous_across_fractional_splits(spark):
    closes = compute_adjusted_closes(spark, (90, 90), (60, 60), (60, 60), (24, 24))
    assert [round(close, 9) for close in closes] == [24] * 4


def test_repaired_quotes_reach_gold_once_and_invalid_timestamps_stay_rejected(
    spark, tmp_path
):
    branch = Branch(spark, str(tmp_path), STOCKS)
    epoch_millis = to_epoch_seconds(make_timestamp()) * 1000
    # These records are intentionally malformed.
    objects = [
        make_stock_object(
            "A", make_timestamp(), "2.5", fetched_at=str(epoch_millis), t=epoch_millis
        ),
        make_stock_object("junk", make_timestamp(), fetched_at=10_000_000_000),
    ]
    load_raw(branch, create_bucket(spark, objects))
    load_repairs(branch)
    load_repairs(branch)
    assert_rows(
        branch.raw.read().select(*STOCKS.key, "market_timestamp"),
        [("A", make_timestamp(), make_timestamp())],
    )
    assert_rows(branch.digest.read().select("quote_count"), [(1,)])
    assert_rows(
        branch.candlestick.read(),
        [("A", make_timestamp().date(), None, None, 2.5, 2.5, 2.5)],
    )
