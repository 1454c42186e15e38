"""Tests for ingestion from polls through topics and bronze to raw. Malformed payloads are synthetic."""

from __future__ import annotations

import json
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from quoteloom import CRYPTO, STOCKS
from quoteloom.plans import packing
from quoteloom.plans.bronze import ingest, read_records, store_messages
from quoteloom.plans.lakehouse import Branch
from quoteloom.plans.publish import build_poll_messages, publish
from quoteloom.plans.raw import load_raw
from quoteloom.sources.buckets import FileSystemBucket
from quoteloom.sources.datasets import (
    MESSAGE_SCHEMA,
    OBJECT_SCHEMA,
    poll_schema,
    stream_messages,
    stream_polls,
)
from quoteloom.sources.topics import FolderTopic, KafkaTopic, to_kafka_records
from tests.compare import assert_rows, collect_rows
from tests.samples import (
    make_timestamp,
    create_bucket,
    to_epoch_seconds,
    create_df,
    stock_json,
    make_stock_object,
    write_tables,
)
from tests.stops import stops_before_every_commit

NOON = make_timestamp(hours=12)
NOON_EPOCH_SECONDS = to_epoch_seconds(NOON)


@pytest.fixture
def branch(spark, tmp_path) -> Branch:
    return Branch(spark, str(tmp_path / "lake"), STOCKS)


def collect_messages(spark, asset, responses) -> dict[int, dict]:
    polls = [
        (n, "a.b", make_timestamp(hours=12, seconds=0.999), *response)
        for n, response in enumerate(responses)
    ]
    messages_df = build_poll_messages(
        create_df(spark, polls, poll_schema(asset)), asset
    )
    return {
        poll_id: json.loads(payload)
        for poll_id, payload in collect_rows(messages_df, "poll_id", "payload")
    }


def test_stock_responses_are_enriched_and_keep_null_and_unknown_fields(spark):
    responses = [(200, '{"c": 0, "d": null, "new": [1], "symbol": "x"}'), (399, "{}")]
    responses += [(400, "{}"), (None, None), (200, None), (200, "[]")]
    metadata = {"symbol": "a.b", "fetched_at": NOON_EPOCH_SECONDS}
    expected = {0: {"c": 0, "d": None, "new": [1], **metadata}, 1: metadata}
    assert collect_messages(spark, STOCKS, responses) == expected


def test_crypto_responses_are_unwrapped_by_exact_key(spark):
    responses = [(200, '{"x": {"usd": 1}, "a.b": {"usd": null}}'), (200, '{"a.b": {}}')]
    responses += [
        (429, '{"a.b": {}}'),
        (200, '{"A.B": {}, "a": {"b": {}}}'),
        (200, '{"a.b": "{}"}'),
    ]
    expected = {0: {"usd": None, "crypto": "a.b"}, 1: {"crypto": "a.b"}}
    assert collect_messages(spark, CRYPTO, responses) == expected


def test_publish_resumes_from_checkpoint(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for polls in ([(1, "A", NOON, 200, "{}")], [], [(2, "A", NOON, 200, "{}")]):
        polls_df = stream_polls(
            spark, write_tables(tmp_path, stock_polls=polls), STOCKS
        )
        publish(polls_df, STOCKS, topic, str(tmp_path / "progress")).awaitTermination()
    assert_rows(topic.read(spark).select("msg_offset"), [(1,), (2,)])


def test_kafka_payload_round_trip(spark):
    sent_df = to_kafka_records(
        create_df(spark, [('{"symbol": "Öl"}',)], "payload string")
    )
    mock_spark = MagicMock()
    reader = mock_spark.readStream.format.return_value
    reader.option.return_value = reader.options.return_value = reader
    reader.load.return_value = sent_df.selectExpr(
        "value",
        "5L AS offset",
        "2 AS partition",
        f"timestamp_seconds({NOON_EPOCH_SECONDS}) AS timestamp",
    )

    received_df = KafkaTopic("broker:9092", STOCKS.topic).subscribe(
        mock_spark, paced=False
    )

    assert received_df.dtypes == create_df(spark, [], MESSAGE_SCHEMA).dtypes
    assert_rows(received_df, [(5, 2, NOON, '{"symbol": "Öl"}')])
    reader.option.assert_called_once_with("startingOffsets", "earliest")
    assert reader.options.call_args.kwargs["subscribe"] == "stocks-quotes"


def test_kafka_sink_sets_topic_and_bootstrap_servers(spark):
    mock_df = MagicMock()
    KafkaTopic("broker:9092", CRYPTO.topic, {"kafka.acks": "all"}).sink(mock_df)
    mock_format = mock_df.select.return_value.writeStream.format
    mock_format.assert_called_once_with("kafka")
    assert mock_format.return_value.options.call_args.kwargs == {
        "topic": "crypto-quotes",
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.acks": "all",
    }


def test_defaults_apply_to_bronze_key_but_not_body(spark, branch):
    bodies = [
        "{}",
        '{"symbol": 5, "fetched_at": 0}',
        '{"symbol": "A", "fetched_at": "7"}',
    ]
    messages = [(offset, 0, NOON, body) for offset, body in enumerate(bodies)]
    store_messages(create_df(spark, messages, MESSAGE_SCHEMA), branch)
    keys = [
        f"stocks/UNKNOWN/{NOON_EPOCH_SECONDS}.json",
        "stocks/UNKNOWN/0.json",
        f"stocks/A/{NOON_EPOCH_SECONDS}.json",
    ]
    assert_rows(branch.bronze.read().select("object_key", "body"), zip(keys, bodies))


def test_ingest_keeps_latest_message_per_key_and_deduplicates_dead_letters(
    spark, tmp_path, branch
):
    first, middle, last = (
        (n, 0, make_timestamp(1, seconds=n), stock_json("A", NOON, n))
        for n in (1, 2, 3)
    )
    other = (1, 1, NOON, stock_json("B", NOON))
    malformed = (2, 1, NOON, '{"c": ')

    def run_ingest():
        messages_df = stream_messages(spark, str(tmp_path), STOCKS)
        ingest(messages_df, branch, str(tmp_path / "progress")).awaitTermination()

    for batch in (
        [first, other, malformed, malformed],
        [last, malformed],
        [middle, first],
    ):
        write_tables(tmp_path, stock_messages=batch)
        with stops_before_every_commit() as run_with_retries:
            assert run_with_retries(run_ingest, tmp_path)

    assert_rows(branch.bronze.read().select("body"), [(last[3],), (other[3],)])
    assert_rows(read_records(branch, "A").select("body"), [(last[3],)])
    assert_rows(branch.dead_letters.read(), [(*malformed, "malformed")])


def test_objects_are_loaded_or_quarantined_with_first_validation_error(spark, branch):
    cases = [
        (stock_json("A", NOON, -1, t="junk"), None),
        ("{'c': 1}", "malformed"),
        (stock_json(7, NOON, 0), "no_name"),
        (stock_json("A", NOON, "12.5"), "bad_price"),
        (stock_json("A", NOON, 0, fetched_at=0), "bad_price"),
        (stock_json("A", NOON, fetched_at=0), "bad_time"),
        (stock_json("A", NOON, fetched_at=NOON_EPOCH_SECONDS * 1000), "bad_time"),
    ]
    objects = [(f"stocks/{n}/1.json", NOON, body) for n, (body, _) in enumerate(cases)]
    load_raw(branch, create_bucket(spark, [*objects, ("stocks/A/1.JSON", NOON, "")]))
    assert_rows(
        branch.raw.read().select("current_price", "market_timestamp"), [(-1.0, None)]
    )
    assert_rows(branch.quarantine.read().select("body", "reason"), cases[1:])


def test_filesystem_bucket_loads_each_file_exactly_once(spark, tmp_path, branch):
    def put_object(key, _, body):
        path = tmp_path / "bucket" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)

    bucket = FileSystemBucket(spark, str(tmp_path / "bucket"))
    symbols = ["A", ".DJI", "_B", "C/D", "E=F:G*"]
    load_raw(branch, bucket)
    for symbol in symbols:
        put_object(*make_stock_object(symbol, NOON))
    put_object("stocks/empty.json", NOON, "")
    put_object("stocks-old/A/1.json", NOON, stock_json("OLD", NOON))
    load_raw(branch, bucket)

    put_object(*make_stock_object("A", NOON, 99.0))
    put_object(*make_stock_object("LATE", make_timestamp(-40)))
    load_raw(branch, bucket)
    paths_before_rerun = set(Path(branch.root).rglob("*"))
    load_raw(branch, bucket)

    expected = [(symbol, 10.0) for symbol in [*symbols, "LATE"]]
    assert_rows(branch.raw.read().select("symbol", "current_price"), expected)
    assert_rows(branch.quarantine.read().select("object_key"), [("stocks/empty.json",)])
    assert set(Path(branch.root).rglob("*")) == paths_before_rerun


def test_inventory_replaces_directory_listing(spark, tmp_path, branch):
    (tmp_path / "stocks").mkdir()
    for symbol in ("listed", "unlisted"):
        (tmp_path / f"stocks/{symbol}.json").write_text(stock_json(symbol, NOON))
    inventory = create_bucket(spark, [("stocks/listed.json", NOON, None)])
    load_raw(branch, FileSystemBucket(spark, str(tmp_path), inventory))
    assert_rows(branch.raw.read().select("symbol", "last_modified"), [("listed", NOON)])


def test_compaction_splits_large_partition_into_multiple_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    objects = [
        make_stock_object("A", make_timestamp(minutes=minute)) for minute in range(200)
    ]
    table = packing.compacted_objects_table(spark, str(tmp_path))
    packing.compact_objects(
        create_df(spark, objects, OBJECT_SCHEMA), table, file_bytes=2000
    )

    (day_stats,) = packing.build_manifest(table).collect()
    assert (
        day_stats.object_count == 200
        and 1 < day_stats.file_count <= 1 + day_stats.body_bytes / 2000
    )


def test_compaction_is_idempotent_and_merges_small_files(spark, tmp_path):
    objects = [make_stock_object("A", make_timestamp(hours=hour)) for hour in range(48)]
    objects += [("crypto/None/0.json", NOON, "")]
    table = packing.compacted_objects_table(spark, str(tmp_path))
    for batch in (objects[:30], objects, objects):
        packing.compact_objects(create_df(spark, batch, OBJECT_SCHEMA), table)

    assert table.snapshot().version == 2
    assert_rows(table.read().select("object_key", "last_modified", "body"), objects)
    manifest_df = packing.build_manifest(table).select(
        "asset_class", "object_count", "file_count"
    )
    assert_rows(manifest_df, [("stocks", 24, 1), ("stocks", 24, 1), ("crypto", 1, 1)])
