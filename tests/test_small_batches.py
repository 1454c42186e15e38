"""Test that small incremental batches have low write amplification.

The batch adds 20 messages to a month of data, including one duplicate and one that is weeks late.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from statistics import pstdev

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteloom import CRYPTO, STOCKS, AssetClass
from quoteloom.plans import gold
from quoteloom.plans.bronze import ingest
from quoteloom.plans.digest import update_digest
from quoteloom.plans.lakehouse import Branch
from quoteloom.plans.retraction import retract_quotes
from quoteloom.plans.silver import load_silver
from quoteloom.sources.datasets import stream_messages
from quoteloom.sources.table import Table
from quoteloom.streaming.tallies import FeedSessions, SlidingVolatility
from tests.compare import assert_rows
from tests.samples import (
    make_timestamp,
    coin_json,
    create_raw_df,
    stock_json,
    make_stock_row,
    write_tables,
)

MONTH_ROWS = [
    (f"n{n}", make_timestamp(hours=hour))
    for n in range(10)
    for hour in range(0, 24 * 26, 3)
]
BATCH_ROWS = [
    (f"n{n % 9}", make_timestamp(25, hours=21, minutes=1 + n // 9)) for n in range(18)
]
BATCH_ROWS += [MONTH_ROWS[-1], ("n0", make_timestamp(3, minutes=1))]


def count_rows_on_disk(table: Table) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in Path(table.path).rglob("*.parquet")
    )


def count_rows_written_by_batch(
    source_dir: Path,
    asset: AssetClass,
    start_query: Callable[[DataFrame], StreamingQuery],
    table: Table,
) -> int:
    make_payload = stock_json if asset is STOCKS else coin_json
    for price, quotes in enumerate([MONTH_ROWS, BATCH_ROWS], start=1):
        count_before = count_rows_on_disk(table)
        messages = [
            (n, price, make_timestamp(26), make_payload(*quote, price))
            for n, quote in enumerate(quotes)
        ]
        data_dir = write_tables(source_dir, **{asset.messages: messages})
        start_query(stream_messages(table.spark, data_dir, asset)).awaitTermination()
    return count_rows_on_disk(table) - count_before


def test_bronze_writes_one_row_and_one_change_per_message(spark, tmp_path):
    branch = Branch(spark, str(tmp_path / "lake"), STOCKS)

    def start_ingest(messages_df: DataFrame) -> StreamingQuery:
        return ingest(messages_df, branch, str(tmp_path / "progress"))

    assert (
        count_rows_written_by_batch(tmp_path, STOCKS, start_ingest, branch.bronze) == 20
    )
    assert branch.bronze.changes_since(1).rows.count() == 20


def test_sliding_volatility_writes_only_affected_windows(spark, tmp_path):
    job = SlidingVolatility(spark, str(tmp_path / "job"))
    assert (
        count_rows_written_by_batch(tmp_path, CRYPTO, job.start, job.figures) == 4 * 11
    )


def test_feed_sessions_writes_only_extended_sessions(spark, tmp_path):
    job = FeedSessions(spark, str(tmp_path / "job"))
    assert count_rows_written_by_batch(tmp_path, STOCKS, job.start, job.figures) == 10


def test_digest_writes_one_row_per_affected_symbol_and_day(spark, tmp_path):
    branch = Branch(spark, str(tmp_path), STOCKS)
    for quotes in (MONTH_ROWS, BATCH_ROWS):
        count_before = count_rows_on_disk(branch.digest)
        load_silver(
            create_raw_df(
                spark, STOCKS, [make_stock_row(*quote, 1.0) for quote in quotes]
            ),
            branch,
        )
        update_digest(branch)
    assert count_rows_on_disk(branch.digest) - count_before == 10


def test_treemap_scans_digest_partitions_for_changed_months_only(spark, tmp_path):
    branch = Branch(spark, str(tmp_path), STOCKS)

    def load_quotes(*rows: dict) -> None:
        load_silver(create_raw_df(spark, STOCKS, list(rows)), branch)
        gold.update_gold(branch, {branch.treemap: gold.update_treemap})

    def get_scanned_digest_partitions() -> set[str]:
        files = gold.read_treemap_tiles(branch).inputFiles()
        return {Path(file).parent.name for file in files if branch.digest.name in file}

    def assert_tile(prices: list[float], latest_price: float) -> None:
        expected = [(latest_price, pstdev(prices))]
        for tiles_df in (branch.treemap.read(), gold.read_treemap_tiles(branch)):
            assert_rows(tiles_df.select("avg_price", "volatility"), expected)

    undated_row = make_stock_row("A", make_timestamp(1), 7.0) | {
        "market_timestamp": None
    }
    load_quotes(
        make_stock_row("A", make_timestamp(0), 1.0),
        undated_row,
        make_stock_row("A", make_timestamp(30), 20.0),
    )
    march_prices = [3.0 + day for day in range(gold.MONTHLY_ROLLUP_VERSION_LAG)]
    for day, price in enumerate(march_prices, 60):
        load_quotes(make_stock_row("A", make_timestamp(day), price))
    assert get_scanned_digest_partitions() == {f"period={make_timestamp(60):%Y-%m}"}
    assert_tile([1.0, 7.0, 20.0, *march_prices], march_prices[-1])

    load_quotes(make_stock_row("A", make_timestamp(2), 50.0))
    assert get_scanned_digest_partitions() == {
        f"period={make_timestamp(day):%Y-%m}" for day in (2, 60)
    }
    assert_tile([1.0, 7.0, 50.0, 20.0, *march_prices], march_prices[-1])

    retract_quotes(branch.silver.read().filter("current_price = 20"), branch)
    assert_tile([1.0, 7.0, 50.0, *march_prices], march_prices[-1])
    gold.update_monthly_rollup(branch, lag=1)
    assert not get_scanned_digest_partitions() and branch.months.read().count() == 3
    assert_tile([1.0, 7.0, 50.0, *march_prices], march_prices[-1])
