"""Test streaming edge cases: out-of-order messages, watermarks, and processing-time timeouts."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from quoteloom import CRYPTO, STOCKS
from quoteloom.plans import gold
from quoteloom.plans.lakehouse import LiveBranch
from quoteloom.sources.datasets import stream_messages
from quoteloom.streaming import queries
from quoteloom.streaming.live import keep_live
from quoteloom.streaming.runner import append_to_folder
from quoteloom.streaming.silence import detect_silence_events
from tests.compare import (
    assert_one_message_per_on_time_key,
    assert_rows,
    assert_same,
    run_reference_query,
    wait_until,
    collect_rows,
)
from tests.samples import (
    make_timestamp,
    coin_json,
    to_epoch_seconds,
    stock_json,
    write_tables,
)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def topic(spark, tmp_path):
    return lambda asset: stream_messages(spark, str(tmp_path), asset)


def test_out_of_order_message_with_lower_offset_reassigns_quote_market_day(
    spark, tmp_path, root, topic
):
    branch = LiveBranch(spark, root, STOCKS)
    for offset, price, market_day in ((2, 9.0, 1), (1, 5.0, 0)):
        payload = stock_json(
            "A",
            make_timestamp(1),
            price,
            t=to_epoch_seconds(make_timestamp(market_day)),
        )
        write_tables(tmp_path, stock_messages=[(offset, 0, make_timestamp(1), payload)])
        keep_live(topic(STOCKS), branch, f"{root}/progress").awaitTermination()
    dashboard_df = gold.build_dashboard(branch).select(
        "candle_time", "current_price", "avg_price"
    )
    assert_rows(dashboard_df, [(make_timestamp().date(), 5.0, 5.0)])


def test_minute_window_is_finalized_exactly_twenty_minutes_after_window_end(
    spark, tmp_path
):
    times = [
        make_timestamp(seconds=59),
        make_timestamp(seconds=60),
        make_timestamp(minutes=21),
    ]
    messages = [
        (offset, 0, time, stock_json("A", time)) for offset, time in enumerate(times)
    ]
    candles_df = queries.stream_minute_candles(
        spark, write_tables(tmp_path, stock_messages=messages)
    )
    assert_rows(candles_df.select("minute_start"), [(make_timestamp(),)])


def test_crypto_quotes_are_deduplicated_within_a_single_batch(spark, market_dir):
    quotes_df = queries.stream_crypto_dedupe_horizon(spark, market_dir)
    assert_one_message_per_on_time_key(quotes_df, market_dir)


def test_backlog_silences_are_detected_from_broker_timestamps(spark, awkward_dir):
    events_df = queries.stream_silence_alerts(spark, awkward_dir)
    assert_same(events_df, run_reference_query(awkward_dir, "past_silences"))


def test_silence_alert_is_raised_on_timeout_and_cleared_by_new_message(
    spark, tmp_path, root, topic
):
    def send_and_wait_for(expected):
        now = datetime.now(UTC)
        write_tables(
            tmp_path, crypto_messages=[(len(expected), 0, now, coin_json("c", now))]
        )
        events_df = detect_silence_events(
            {CRYPTO: topic(CRYPTO)}, silence_seconds=3, grace_seconds=0
        )
        query = append_to_folder(
            events_df, f"{root}/rows", f"{root}/progress", "1 second"
        )

        def read_sink_events():
            sink_df = spark.read.schema(events_df.schema).parquet(f"{root}/rows")
            return [
                event
                for (event,) in collect_rows(sink_df.orderBy("event_time"), "event")
            ]

        try:
            wait_until(lambda: read_sink_events() == expected)
        finally:
            query.stop()

    send_and_wait_for(["raised"])
    send_and_wait_for(["raised", "cleared", "raised"])
