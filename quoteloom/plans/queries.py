"""Lakehouse jobs exposed as queries over a data directory.

Each query runs its job against new tables in the shared directory and reads the result back.
"""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.assets import CRYPTO, STOCKS, AssetClass
from quoteloom.functions.json_text import with_parsed_record
from quoteloom.functions.utc import DAY
from quoteloom.operators.keyed import union_all
from quoteloom.plans import exports, gold, history, packing
from quoteloom.plans.bronze import ingest
from quoteloom.plans.digest import build_digest
from quoteloom.plans.lakehouse import Branch
from quoteloom.plans.publish import publish
from quoteloom.plans.raw import load_raw
from quoteloom.plans.retraction import find_implausible_stock_quotes, retract_quotes
from quoteloom.plans.silver import (
    compute_daily_totals,
    deduplicate_quotes,
    load_silver,
    build_silver_quotes,
)
from quoteloom.session import cached, materialize, new_run_folder, run_concurrently
from quoteloom.sources.buckets import TableBucket
from quoteloom.sources.database import Database
from quoteloom.sources.datasets import (
    read_objects,
    read_raw,
    stream_messages,
    stream_polls,
)
from quoteloom.sources.table import Table
from quoteloom.sources.topics import FolderTopic

# In queries that simulate successive runs, the first run only sees data from before this cutoff.
FIRST_RUN_UNTIL = datetime(2026, 2, 18, tzinfo=UTC)

_WRITES_PER_DAY = 8
_GOLD_METRICS = """
    current_price change_amount change_percent market_cap trading_volume_24h market_cap_ratio
    avg_price volatility relative_volatility candle_low candle_high candle_open candle_close
    trend_line
""".split()


def stocks_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each successful stock poll to the topic, tagged with its symbol and poll time."""
    return _run_publish(spark, data_dir, STOCKS, ["symbol", "fetched_at", "c"])


def crypto_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each successful crypto poll to the topic, unnested and tagged with the coin name."""
    return _run_publish(spark, data_dir, CRYPTO, ["crypto", "usd", "last_updated_at"])


def stocks_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stock topic into bronze, keeping the last message per symbol and second."""
    return _run_bronze_ingest(spark, data_dir, STOCKS)


def crypto_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crypto topic into bronze, keeping the last message per coin and second."""
    return _run_bronze_ingest(spark, data_dir, CRYPTO)


def stocks_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid bronze stock objects into the raw table and quarantine the rest."""
    return _run_raw_load(spark, data_dir, STOCKS)


def crypto_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid bronze crypto objects into the raw table and quarantine the rest."""
    return _run_raw_load(spark, data_dir, CRYPTO)


def stocks_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate silver with the first loaded quote per symbol and poll time, rounded for display."""
    return _run_silver_load(spark, data_dir, STOCKS)


def crypto_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate silver with the first loaded quote per coin and time, rounded for display."""
    return _run_silver_load(spark, data_dir, CRYPTO)


def stocks_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each stock's KPI card: latest price and price change."""
    return _kpi(spark, data_dir, STOCKS)


def crypto_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each coin's KPI card: latest price, market cap, volume and volume-to-cap ratio."""
    return _kpi(spark, data_dir, CRYPTO)


def stocks_treemap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest market day's stocks, with that day's mean price and all-time volatility."""
    return _build_treemap(spark, data_dir, STOCKS)


def crypto_treemap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's coins, with that day's mean price and all-time volatility."""
    return _build_treemap(spark, data_dir, CRYPTO)


def stocks_candlestick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily candles and a trend line for each stock's latest twelve market days."""
    branch = _new_branch(spark, STOCKS)
    gold.write_candlestick(
        _build_digest_from_raw(read_raw(spark, data_dir, STOCKS), STOCKS), branch
    )
    return gold.read_sorted(branch.candlestick)


def stocks_candlestick_merge(
    spark: SparkSession, data_dir: str, first_run_until: datetime = FIRST_RUN_UNTIL
) -> DataFrame:
    """Upsert the candlestick table in two runs, updating recent candles and keeping older ones."""
    table = _new_branch(spark, STOCKS).candlestick.extended("last_run int")
    raw = read_raw(spark, data_dir, STOCKS)
    for run, run_filter in enumerate(
        _two_run_filters("loaded_at", first_run_until), start=1
    ):
        candles = gold.build_daily_candles(
            _build_digest_from_raw(raw.filter(run_filter), STOCKS), STOCKS
        )
        table.upsert(
            gold.get_recent_candles(candles, STOCKS).withColumn("last_run", F.lit(run))
        )
    return table.read()


def stocks_treemap_merge(
    spark: SparkSession, data_dir: str, first_run_until: datetime = FIRST_RUN_UNTIL
) -> DataFrame:
    """Upsert the treemap table in two runs; a stock no longer quoted keeps its last tile."""
    table = _new_branch(spark, STOCKS).treemap.extended("last_run int")
    raw = read_raw(spark, data_dir, STOCKS)
    for run, run_filter in enumerate(
        _two_run_filters("loaded_at", first_run_until), start=1
    ):
        with cached(
            gold.build_treemap_tiles(
                _build_digest_from_raw(raw.filter(run_filter), STOCKS), STOCKS
            )
        ) as tiles:
            table.upsert(
                gold.filter_latest_day(tiles).withColumn("last_run", F.lit(run))
            )
    return table.read()


def candle_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 2, 9),
    last_day: date = date(2026, 2, 20),
    first_run_until: datetime = FIRST_RUN_UNTIL,
) -> DataFrame:
    """Build the candle history from pre-cutoff loads, then backfill a date range from all rows."""
    table = history.candle_history_table(spark, new_run_folder(spark, "candle-history"))
    raw = read_raw(spark, data_dir, STOCKS)
    history.build_history(raw.filter(F.col("loaded_at") < first_run_until), table)
    history.backfill(raw, table, first_day, last_day)
    return table.read()


def gold_atomic_publish(
    spark: SparkSession, data_dir: str, first_run_until: datetime = FIRST_RUN_UNTIL
) -> DataFrame:
    """Return the KPIs a new reader sees after a committed run, an uncommitted run and a retry."""
    root = new_run_folder(spark, "publish-drill")
    raw = read_raw(spark, data_dir, STOCKS)
    initial_rows = raw.filter(F.col("loaded_at") < first_run_until)
    snapshots = []
    for run, (rows, should_commit) in enumerate(
        [(initial_rows, True), (raw, False), (raw, True)], start=1
    ):
        branch = Branch(spark, root, STOCKS)
        staged = gold.stage_kpi_from_raw(rows, branch)
        if should_commit:
            branch.kpi.commit(staged)
        snapshot = Table.open(spark, branch.kpi.path).read()
        snapshots.append(
            snapshot.select(F.lit(run).alias("after_run"), *STOCKS.key, "current_price")
        )
    return union_all(snapshots)


def quotes_iso_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stock quotes as JSON Lines with ISO timestamps, and read the files back."""
    path = new_run_folder(spark, "quote-export")
    exports.export_quotes(
        deduplicate_quotes(read_raw(spark, data_dir, STOCKS), STOCKS), path
    )
    return exports.read_export(spark, path)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze objects into large files and return a manifest per asset class and day."""
    table = packing.compacted_objects_table(
        spark, new_run_folder(spark, "packed-bronze")
    )
    packing.compact_objects(read_objects(spark, data_dir), table)
    return packing.build_manifest(table)


def _new_branch(spark: SparkSession, asset: AssetClass) -> Branch:
    return Branch(spark, new_run_folder(spark, asset.label), asset)


def _run_compaction(raw: DataFrame, branch: Branch) -> DataFrame:
    def get_file_counts(alias: str) -> DataFrame:
        return branch.silver.layout().select("period", F.col("files").alias(alias))

    time_bucket = F.floor(
        F.pmod(F.unix_seconds("loaded_at"), F.lit(DAY)) * _WRITES_PER_DAY / DAY
    )
    with cached(build_silver_quotes(raw, branch.asset)) as quotes:
        for batch_index in range(_WRITES_PER_DAY):
            if batch_index == _WRITES_PER_DAY - 1:
                gold.update_gold(branch)
            branch.silver.append(quotes.filter(time_bucket == batch_index))
    files_before = get_file_counts("files_before")
    branch.silver.compact()
    gold.update_gold(branch)
    daily_stats = (
        compute_daily_totals(branch)
        .join(files_before, "period")
        .join(get_file_counts("files_after"), "period")
    )
    label = F.lit(branch.asset.label)
    day = F.col("period").cast("date")
    return daily_stats.select(
        label.alias("asset_class"), day.alias("silver_day"), "*"
    ).drop("period")


def _build_digest_from_raw(raw: DataFrame, asset: AssetClass) -> DataFrame:
    return build_digest(build_silver_quotes(raw, asset), asset)


def _two_run_filters(arrival_column: str, first_run_until: datetime) -> list[Column]:
    """Return the input row filter for each of two successive runs."""
    return [F.col(arrival_column) < first_run_until, F.lit(True)]


def _run_publish(
    spark: SparkSession, data_dir: str, asset: AssetClass, output_fields: list[str]
) -> DataFrame:
    root = new_run_folder(spark, "publish")
    topic = FolderTopic(f"{root}/{asset.topic}")
    polls = stream_polls(spark, data_dir, asset)
    publish(polls, asset, topic, f"{root}/progress").awaitTermination()
    field_types = {field: asset.wire_fields[field] for field in output_fields}
    return with_parsed_record(topic.read(spark), "payload", field_types).select(
        F.col("msg_offset").alias("poll_id"),
        F.lit(asset.topic).alias("topic"),
        "payload",
        "record.*",
        F.size(F.json_object_keys("payload")).alias("field_count"),
    )


def _run_bronze_ingest(
    spark: SparkSession, data_dir: str, asset: AssetClass
) -> DataFrame:
    branch = _new_branch(spark, asset)
    messages = stream_messages(spark, data_dir, asset)
    ingest(messages, branch, f"{branch.root}/progress").awaitTermination()
    return branch.bronze.read().drop("msg_partition", "msg_offset")


def _run_raw_load(spark: SparkSession, data_dir: str, asset: AssetClass) -> DataFrame:
    branch = _new_branch(spark, asset)
    load_raw(branch, TableBucket(partial(read_objects, spark, data_dir)))
    return branch.raw.read().drop("last_modified")


def _run_silver_load(
    spark: SparkSession, data_dir: str, asset: AssetClass
) -> DataFrame:
    branch = _new_branch(spark, asset)
    load_silver(read_raw(spark, data_dir, asset), branch)
    return branch.silver.read()


def _kpi(spark: SparkSession, data_dir: str, asset: AssetClass) -> DataFrame:
    branch = _new_branch(spark, asset)
    branch.kpi.commit(gold.stage_kpi_from_raw(read_raw(spark, data_dir, asset), branch))
    return branch.kpi.read().drop(asset.time)


def _build_treemap(spark: SparkSession, data_dir: str, asset: AssetClass) -> DataFrame:
    branch = _new_branch(spark, asset)
    digest = _build_digest_from_raw(read_raw(spark, data_dir, asset), asset)
    gold.write_treemap(gold.build_treemap_tiles(digest, asset), branch)
    return gold.read_sorted(branch.treemap).drop("price_day")
