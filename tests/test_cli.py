"""End-to-end CLI tests, from publishing polls to querying the gold tables with SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from quoteloom import STOCKS
from quoteloom.catalog import all_queries
from quoteloom.cli import main
from quoteloom.plans.lakehouse import Branch
from quoteloom.sources.table import Table
from quoteloom.streaming.tallies import FeedSessions
from tests.compare import assert_rows
from tests.samples import (
    make_timestamp,
    coin_json,
    to_epoch_seconds,
    add_quote_ids,
    stock_json,
    make_stock_object,
    make_stock_row,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to ``tmp_path``. ``@/data`` holds two quotes."""
    timestamps = [make_timestamp(), make_timestamp(1)]
    write_tables(
        tmp_path / "data",
        stock_polls=[
            (to_epoch_seconds(t), "A", t, 200, stock_json("A", t)) for t in timestamps
        ],
        stock_messages=[
            (to_epoch_seconds(t), 0, t, stock_json("A", t, dp=6.0)) for t in timestamps
        ],
        crypto_messages=[
            (to_epoch_seconds(t), 0, t, coin_json("c", t)) for t in timestamps
        ],
        bronze_objects=[make_stock_object("A", t) for t in timestamps],
        stock_quotes=add_quote_ids(make_stock_row("A", t, 10.0) for t in timestamps),
    )
    return lambda command, *args: main(
        [*command.replace("@", str(tmp_path)).split(), *args]
    )


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == all_queries().keys()
        and "None" not in descriptions.values()
    )


def test_pipeline_stages_run_end_to_end(spark, tmp_path, run):
    run("publish --asset stocks --data @/data --topics @/topics --progress @/sent")
    run("ingest --asset stocks --topics @/topics --target @/lake --progress @/read")
    run("refresh --assets stocks --target @/lake")
    run(
        "sql --target @/lake --output @/out",
        "SELECT symbol, fetched_at FROM gold_stocks_kpi",
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [("A", make_timestamp(1))])


def test_obsolete_lists_only_superseded_directories(spark, tmp_path, run, capsys):
    load_command = (
        "load --assets stocks --data @/data --target @/lake --loaded-since 2026-02-03"
    )
    branch = Branch(spark, f"{tmp_path}/lake", STOCKS)
    run(load_command)
    (old_kpi_file,) = branch.kpi.read().inputFiles()
    write_tables(
        tmp_path / "data",
        stock_quotes=add_quote_ids(
            [make_stock_row("A", make_timestamp(2), 1.0)], first=9
        ),
    )
    run(load_command)
    run("obsolete --target @/lake --keep-versions 1")

    obsolete_dirs = set(map(Path, capsys.readouterr().out.splitlines()))
    active_dirs = {
        Path.from_uri(f).parent
        for table in branch.tables
        for f in table.read().inputFiles()
    }
    assert_rows(
        branch.silver.read().select("fetched_at"),
        [(make_timestamp(1),), (make_timestamp(2),)],
    )
    assert Path.from_uri(
        old_kpi_file
    ).parent in obsolete_dirs and obsolete_dirs.isdisjoint(active_dirs)


@pytest.mark.parametrize(
    "command, table, rows",
    [
        ("stream gold --asset crypto --data @/data", "gold_crypto_kpi", 1),
        ("stream cards --data @/data", "gold_stocks_kpi", 1),
        ("stream sliding-volatility --data @/data", "windows", 8),
        ("stream ingest-monitor --data @/data", "hours", 4),
        ("stream move-alerts --data @/data", "alerts", 2),
        ("stream delivery-audit --data @/data", "verdicts", 2),
        ("backfill --data @/data --first-day 2026-02-03 --last-day 2026-02-09", "", 1),
        ("pack --objects @/data/bronze_objects.parquet", "", 2),
    ],
)
def test_command_writes_versioned_table(spark, tmp_path, run, command, table, rows):
    run(f"{command} --target @/out")
    assert Table.open(spark, f"{tmp_path}/out/{table}").read().count() == rows


@pytest.mark.parametrize(
    "command, rows",
    [
        ("stream distinct-coins --target @/out", 2),
        ("stream minute-candles --target @/out", 1),
        ("stream silence-alerts --target @/out", 6),
        ("query poll_health --output @/out/rows", 2),
    ],
)
def test_command_writes_parquet_directory(spark, tmp_path, run, command, rows):
    run(f"{command} --data @/data")
    assert spark.read.parquet(f"{tmp_path}/out/rows").count() == rows


def test_ordered_backlog_is_processed_in_bounded_micro_batches(
    spark, tmp_path, run, monkeypatch
):
    monkeypatch.setattr("quoteloom.sources.datasets._BATCH_BYTES_PER_CORE", 1)
    for hour in range(2):
        message = (
            hour,
            0,
            make_timestamp(hours=hour),
            coin_json("c", make_timestamp(hours=hour)),
        )
        write_tables(tmp_path / "backlog", crypto_messages=[message, message])
    run("stream distinct-coins --in-order --data @/backlog --target @/out")
    assert spark.read.parquet(f"{tmp_path}/out/rows").count() == 2
    assert len(list((tmp_path / "out/progress/sources/0").glob("[0-9]*"))) == 2


def test_session_spanning_midnight_is_merged_on_read(spark, tmp_path, run):
    command = "stream feed-sessions --data @/data --limit-seconds 86400"
    run(f"{command} --target @/out")
    assert FeedSessions(spark, f"{tmp_path}/out", 86400).read().count() == 1
