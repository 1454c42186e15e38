"""Run the quote lakehouse's pipeline stages, streaming jobs, maintenance jobs and reports."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteloom.assets import ASSET_CLASSES, CRYPTO, STOCKS, AssetClass
from quoteloom.catalog import all_queries
from quoteloom.plans import (
    bronze,
    history,
    legacy,
    packing,
    publish,
    refresh,
    relational,
)
from quoteloom.plans.lakehouse import Branch, LiveBranch
from quoteloom.plans.retraction import retract_quotes
from quoteloom.plans.unified import read_raw_tables
from quoteloom.quality.repairs import load_repairs
from quoteloom.session import build_session, get_settings_by_prefix
from quoteloom.sources.buckets import Bucket, TableBucket, FileSystemBucket
from quoteloom.sources.database import SETTING_PREFIX, Database
from quoteloom.sources.datasets import (
    OBJECT_SCHEMA,
    read_raw,
    stream_messages,
    stream_polls,
)
from quoteloom.sources.topics import FolderTopic, KafkaTopic, Topic
from quoteloom.streaming.delivery import DeliveryAudit
from quoteloom.streaming.live import keep_cards, keep_live
from quoteloom.streaming.moves import MoveAlerts
from quoteloom.streaming.runner import append_to_folder
from quoteloom.streaming.silence import monitor_silences
from quoteloom.streaming.tallies import FeedSessions, IngestMonitor, SlidingVolatility
from quoteloom.streaming.watermarked import distinct_coin_quotes, minute_candles

_ASSETS = {asset.label: asset for asset in ASSET_CLASSES}
STREAM_JOBS = (
    "gold",
    "cards",
    "distinct-coins",
    "minute-candles",
    "sliding-volatility",
    "feed-sessions",
    "ingest-monitor",
    "move-alerts",
    "delivery-audit",
    "silence-alerts",
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("quoteloom").setLevel(logging.INFO)
        args.run(SparkSession.getActiveSession() or build_session(), args)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish poll responses to their topic."""
    asset = _ASSETS[args.asset]
    polls = stream_polls(spark, args.data, asset)
    topic = _get_topic(spark, args, asset)
    publish.publish(polls, asset, topic, args.progress, args.every).awaitTermination()


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a topic into the bronze layer."""
    asset = _ASSETS[args.asset]
    messages = _read_messages(spark, args, asset)
    branch = Branch(spark, args.target, asset)
    bronze.ingest(messages, branch, args.progress, args.every).awaitTermination()


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load bronze data into raw, silver, gold and any configured database."""
    branches = _build_branches(spark, args)
    bucket = _get_bucket(spark, args)
    if args.every:
        checkpoint = f"{args.target}/progress/clock"
        refresh.keep_refreshed(
            branches, bucket, checkpoint, args.every
        ).awaitTermination()
    else:
        refresh.refresh_all(branches, bucket, Database.configured(spark))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load silver and gold from the raw tables in --data or, by default, newly imported rows."""
    for branch in _build_branches(spark, args):
        if args.data:
            refresh.refresh_from_raw(branch, _read_raw(spark, args, branch.asset))
        else:
            refresh.refresh_from_imports(branch)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the topics. Each job needs its own target folder."""
    _start_stream(spark, args).awaitTermination()


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the stock candle history for a date range."""
    table = history.candle_history_table(spark, args.target)
    history.backfill(
        read_raw(spark, args.data, STOCKS), table, args.first_day, args.last_day
    )


def _pack(spark: SparkSession, args: Namespace) -> None:
    """Compact single-record bronze objects into large files."""
    packing.compact_bucket(
        _get_bucket(spark, args), packing.compacted_objects_table(spark, args.target)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each daily silver partition into a few files. Run between refreshes."""
    for branch in _build_branches(spark, args):
        branch.silver.compact()


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Repair and load quarantined records whose only error is the price or timestamp format."""
    for branch in _build_branches(spark, args):
        load_repairs(branch)


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Permanently remove quotes from silver and update gold to match."""
    retract_quotes(
        spark.read.parquet(args.keys), Branch(spark, args.target, _ASSETS[args.asset])
    )


def _import_legacy(spark: SparkSession, args: Namespace) -> None:
    """Import legacy raw tables without IDs from --data or, by default, the configured database."""
    for branch in _build_branches(spark, args):
        if args.data:
            legacy_df = spark.read.parquet(f"{args.data}/{branch.asset.raw}.parquet")
        else:
            legacy_df = legacy.read_legacy_table(_require_database(spark), branch.asset)
        legacy.import_legacy(legacy_df, branch)


def _obsolete(spark: SparkSession, args: Namespace) -> None:
    """List data folders not referenced by any recent table version. Run between refreshes."""
    for branch in _build_branches(spark, args):
        for table in branch.tables:
            for folder in table.obsolete_folders(args.keep_versions):
                print(folder)


def _sync_gold(spark: SparkSession, args: Namespace) -> None:
    """Upsert gold table changes into the configured database."""
    for branch in _build_branches(spark, args):
        relational.sync_gold(branch, _require_database(spark))


def _sync_prices(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest prices into the configured database."""
    relational.sync_latest_prices(
        read_raw_tables(spark, args.data), _require_database(spark)
    )


def _export_raw(spark: SparkSession, args: Namespace) -> None:
    """Append raw quotes to their table in the configured database."""
    asset = _ASSETS[args.asset]
    _require_database(spark).append(
        _read_raw(spark, args, asset), relational.raw_relation(asset)
    )


def _import_raw(spark: SparkSession, args: Namespace) -> None:
    """Copy new raw quotes from the configured database to files."""
    for branch in _build_branches(spark, args):
        relational.import_new_quotes(_require_database(spark), branch)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query by name and show its first rows or write the full result."""
    _output_result(all_queries()[args.name](spark, args.data), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement on the raw, silver and gold tables."""
    for branch in _build_branches(spark, args):
        branch.register_views()
    _output_result(spark.sql(args.statement), args)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _start_stream(spark: SparkSession, args: Namespace) -> StreamingQuery:
    root = args.target
    interval = args.every
    checkpoint = f"{args.target}/progress"

    def read_stream(asset: AssetClass) -> DataFrame:
        return _read_messages(spark, args, asset)

    def read_ordered_stream(asset: AssetClass) -> DataFrame:
        return _read_messages(spark, args, asset, paced=args.in_order)

    def write_stream(df: DataFrame) -> StreamingQuery:
        return append_to_folder(df, f"{root}/rows", checkpoint, interval)

    limit = [args.limit_seconds] if args.limit_seconds else []
    match args.job:
        case "gold" | "cards":
            asset = _ASSETS[args.asset]
            start_job = keep_live if args.job == "gold" else keep_cards
            branch = LiveBranch(spark, root, asset)
            return start_job(
                read_stream(asset), branch, f"{checkpoint}/{asset.label}", interval
            )
        case "distinct-coins":
            return write_stream(
                distinct_coin_quotes(read_ordered_stream(CRYPTO), *limit)
            )
        case "minute-candles":
            return write_stream(minute_candles(read_ordered_stream(STOCKS), *limit))
        case "silence-alerts":
            streams = {asset: read_ordered_stream(asset) for asset in ASSET_CLASSES}
            return monitor_silences(
                streams, f"{root}/rows", checkpoint, interval, *limit
            )
        case "sliding-volatility":
            return SlidingVolatility(spark, root).start(read_stream(CRYPTO), interval)
        case "feed-sessions":
            return FeedSessions(spark, root, *limit).start(
                read_stream(STOCKS), interval
            )
        case "ingest-monitor":
            return IngestMonitor(spark, root).start(
                {a: read_stream(a) for a in ASSET_CLASSES}, interval
            )
        case "move-alerts":
            return MoveAlerts(spark, root).start(read_stream(STOCKS), interval)
        case "delivery-audit" if args.data:
            polls = stream_polls(spark, args.data, STOCKS)
            return DeliveryAudit(spark, root, *limit).start(
                polls, read_stream(STOCKS), interval
            )
    raise SystemExit(f"{args.job} needs --data for the polls")


def _get_topic(spark: SparkSession, args: Namespace, asset: AssetClass) -> Topic:
    if args.kafka:
        return KafkaTopic(
            args.kafka,
            asset.topic,
            get_settings_by_prefix(spark, "spark.quoteloom.topic."),
        )
    return FolderTopic(f"{args.topics}/{asset.topic}")


def _read_messages(
    spark: SparkSession, args: Namespace, asset: AssetClass, paced: bool = True
) -> DataFrame:
    if args.kafka or args.topics:
        return _get_topic(spark, args, asset).subscribe(spark, paced)
    if args.data:
        return stream_messages(spark, args.data, asset, paced)
    raise SystemExit("say where the messages are, with --kafka, --topics or --data")


def _read_raw(spark: SparkSession, args: Namespace, asset: AssetClass) -> DataFrame:
    raw_df = read_raw(spark, args.data, asset)
    return (
        raw_df.filter(F.col("loaded_at") >= args.loaded_since)
        if args.loaded_since
        else raw_df
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_branches(spark: SparkSession, args: Namespace) -> list[Branch]:
    return [Branch(spark, args.target, _ASSETS[label]) for label in args.assets]


def _get_bucket(spark: SparkSession, args: Namespace) -> Bucket | None:
    def read_objects() -> DataFrame:
        return spark.read.schema(OBJECT_SCHEMA).parquet(args.objects)

    table_bucket = TableBucket(read_objects) if args.objects else None
    return (
        FileSystemBucket(spark, args.tree, inventory=table_bucket)
        if args.tree
        else table_bucket
    )


def _require_database(spark: SparkSession) -> Database:
    database = Database.configured(spark)
    if database is None:
        raise SystemExit(f"name the database in the Spark setting {SETTING_PREFIX}url")
    return database


_OPTIONS = {
    "asset": {"choices": list(_ASSETS), "default": STOCKS.label},
    "assets": {"choices": list(_ASSETS), "nargs": "+", "default": list(_ASSETS)},
    "data": {"help": "folder of the input tables"},
    "target": {"help": "folder of the tables to write"},
    "progress": {"help": "folder in which the stream saves its position"},
    "every": {
        "help": 'keep running at this interval, such as "1 minute"; default: run once'
    },
    "limit-seconds": {
        "type": int,
        "help": "the job's limit on lateness or pauses, if it has one",
    },
    "in-order": {
        "action": "store_true",
        "help": "the backlog is in broker order, so every job may take it in bounded batches",
    },
    "kafka": {"metavar": "SERVERS", "help": "Kafka bootstrap servers"},
    "topics": {"help": "folder that stands in for the broker"},
    "tree": {"help": "root of a bucket of one-record JSON files"},
    "objects": {
        "help": "Parquet table of the objects; beside --tree, of their keys and times"
    },
    "keys": {"help": "Parquet table of the names and times of quotes"},
    "first-day": {"type": date.fromisoformat},
    "last-day": {"type": date.fromisoformat},
    "loaded-since": {
        "type": _parse_timestamp,
        "help": "take only raw rows loaded from this UTC time on",
    },
    "keep-versions": {
        "type": int,
        "default": 1440,
        "help": "how many versions stay readable",
    },
    "output": {"help": "new folder for the result as Parquet"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quoteloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str,
        handler: Callable,
        required: str,
        optional: str = "",
        one_of: str = "",
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        if one_of:
            group = subparser.add_mutually_exclusive_group(required=True)
            for option in one_of.split():
                group.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command(
        "publish", _publish, "asset data progress", "every", one_of="kafka topics"
    )
    add_command(
        "ingest", _ingest, "asset target progress", "every", one_of="kafka topics data"
    )
    add_command("refresh", _refresh, "target", "assets tree objects every")
    add_command("load", _load, "target", "assets data loaded-since")
    stream_options = "asset kafka topics data every limit-seconds in-order"
    stream_parser = add_command("stream", _stream, "target", stream_options)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    add_command("backfill", _backfill, "data target first-day last-day")
    add_command("pack", _pack, "target", one_of="tree objects")
    add_command("compact", _compact, "target", "assets")
    add_command("repair", _repair, "target", "assets")
    add_command("withdraw", _withdraw, "asset keys target")
    add_command("import-legacy", _import_legacy, "target", "assets data")
    add_command("obsolete", _obsolete, "target", "assets keep-versions")
    add_command("sync-gold", _sync_gold, "target", "assets")
    add_command("sync-prices", _sync_prices, "data")
    add_command("export-raw", _export_raw, "asset data", "loaded-since")
    add_command("import-raw", _import_raw, "target", "assets")
    add_command("sql", _sql, "target", "assets output").add_argument("statement")
    query_parser = add_command("query", _query, "data", "output")
    query_parser.add_argument("name", choices=list(all_queries()), metavar="name")
    return parser
