"""Run the streaming jobs as queries over a data directory.

Each query streams all available stored messages, then returns the job's output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.assets import ASSET_CLASSES, CRYPTO, STOCKS, AssetClass
from quoteloom.operators.keyed import union_all
from quoteloom.plans import gold
from quoteloom.plans.lakehouse import LiveBranch
from quoteloom.plans.records import ARRIVAL_COLUMNS
from quoteloom.session import new_run_folder, run_concurrently
from quoteloom.sources.datasets import stream_messages, stream_polls, table_path
from quoteloom.sources.table import Table
from quoteloom.streaming.delivery import DeliveryAudit
from quoteloom.streaming.live import (
    dead_letters,
    keep_cards,
    keep_live,
    live_cards_table,
)
from quoteloom.streaming.moves import MoveAlerts
from quoteloom.streaming.replay import replay_in_order
from quoteloom.streaming.runner import append_to_folder
from quoteloom.streaming.silence import monitor_silences
from quoteloom.streaming.tallies import FeedSessions, IngestMonitor, SlidingVolatility
from quoteloom.streaming.watermarked import distinct_coin_quotes, minute_candles


def stream_stocks_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stock messages into silver, deduplicated by symbol and time with no watermark."""
    branch = _new_branch(spark, STOCKS)
    _process_available(branch, data_dir, [])
    return branch.silver.read().drop(*ARRIVAL_COLUMNS)


def stream_stocks_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stock KPI cards; a late-arriving quote never overwrites a newer one."""
    branch = _new_branch(spark, STOCKS)
    messages = stream_messages(spark, data_dir, STOCKS)
    keep_cards(messages, branch, f"{branch.root}/progress").awaitTermination()
    return live_cards_table(branch).read().drop(*ARRIVAL_COLUMNS)


def stream_stocks_treemap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stock treemap as the latest market day advances."""
    branch = _new_branch(spark, STOCKS)
    _process_available(branch, data_dir, [branch.treemap])
    return branch.treemap.read().drop("price_day")


def stream_stocks_candlestick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all daily stock candles; ``shown`` flags the latest twelve for each stock."""
    branch = _new_branch(spark, STOCKS)
    _process_available(branch, data_dir, [branch.candlestick])
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("candle_time"))
    )
    return branch.candlestick.read().withColumn(
        "shown", recency_rank <= gold.CHART_DAYS
    )


def stream_crypto_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update crypto silver, KPI and treemap tables in one stream and return the dashboard view."""
    branch = _new_branch(spark, CRYPTO)
    _process_available(branch, data_dir, branch.gold_tables)
    return gold.build_dashboard(branch)


def stream_crypto_dedupe_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-polled coin quotes, keeping only the last hour of keys in state."""
    return _run_append_stream(spark, data_dir, CRYPTO, distinct_coin_quotes)


def stream_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build finalized one-minute stock candles from quotes less than ten minutes late."""
    return _run_append_stream(spark, data_dir, STOCKS, minute_candles)


def stream_sliding_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's mean price and volatility over one-hour windows sliding by 15 minutes."""
    job = SlidingVolatility(spark, new_run_folder(spark, "sliding-volatility"))
    job.start(stream_messages(spark, data_dir, CRYPTO)).awaitTermination()
    return job.read()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each stock's polls, starting a new session after a gap of over five minutes."""
    job = FeedSessions(spark, new_run_folder(spark, "feed-sessions"))
    job.start(stream_messages(spark, data_dir, STOCKS)).awaitTermination()
    return job.read()


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid, malformed and delayed messages per hour on both topics."""
    job = IngestMonitor(spark, new_run_folder(spark, "ingest-monitor"))
    job.start(_stream_all_topics(spark, data_dir)).awaitTermination()
    return job.read()


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per stock, day and direction on a move of at least 5% from the previous close."""
    job = MoveAlerts(spark, new_run_folder(spark, "move-alerts"))
    job.start(stream_messages(spark, data_dir, STOCKS)).awaitTermination()
    return job.read()


def stream_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each published stock poll reached the topic within five minutes."""
    job = DeliveryAudit(spark, new_run_folder(spark, "delivery-audit"))
    polls = stream_polls(spark, data_dir, STOCKS)
    job.start(polls, stream_messages(spark, data_dir, STOCKS)).awaitTermination()
    return job.verdicts.read()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each feed gap longer than 15 minutes, clearing the alert once the feed resumes."""
    root = new_run_folder(spark, "silence-alerts")
    topics = _stream_all_topics(spark, data_dir, paced=False)
    monitor_silences(topics, f"{root}/rows", f"{root}/progress").awaitTermination()
    return spark.read.parquet(f"{root}/rows")


def dead_letter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter messages from both topics, with partition, offset and reason."""
    branches = [_new_branch(spark, asset) for asset in ASSET_CLASSES]
    run_concurrently(
        spark,
        *(partial(_process_available, branch, data_dir, []) for branch in branches),
    )
    return union_all(map(dead_letters, branches))


def _stream_all_topics(
    spark: SparkSession, data_dir: str, paced: bool = True
) -> dict[AssetClass, DataFrame]:
    return {
        asset: stream_messages(spark, data_dir, asset, paced) for asset in ASSET_CLASSES
    }


def _new_branch(spark: SparkSession, asset: AssetClass) -> LiveBranch:
    return LiveBranch(spark, new_run_folder(spark, f"live-{asset.label}"), asset)


def _process_available(
    branch: LiveBranch, data_dir: str, gold_tables: Sequence[Table]
) -> None:
    messages = stream_messages(branch.spark, data_dir, branch.asset)
    keep_live(
        messages, branch, f"{branch.root}/progress", gold_tables=gold_tables
    ).awaitTermination()


def _run_append_stream(
    spark: SparkSession,
    data_dir: str,
    asset: AssetClass,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    root = new_run_folder(spark, f"appended-{asset.label}")
    replay_in_order(
        spark,
        table_path(data_dir, asset.messages),
        lambda messages: append_to_folder(
            transform(messages), f"{root}/rows", f"{root}/progress"
        ),
    )
    return spark.read.parquet(f"{root}/rows")
