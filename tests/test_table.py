"""Tests for keyed writes, commits and change feeds of the Parquet tables."""

from __future__ import annotations

from contextlib import nullcontext
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quoteloom.sources.files import Folder
from quoteloom.sources.layered import MergeOnReadTable
from quoteloom.sources.table import PILE, Table
from tests.compare import assert_rows, collect_rows
from tests.samples import create_df

SCHEMA = "day int, name string, price double"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "prices"), SCHEMA, ["day", "name"], F.col("day"))


@pytest.fixture
def prices(spark):
    return lambda *rows: create_df(spark, rows, SCHEMA)


def get_partition_files(table: Table, day: int) -> set[str]:
    return set(table.read({str(day)}).inputFiles())


def test_new_table_reads_as_empty_but_cannot_be_opened(spark, table):
    assert table.read().dtypes == [
        ("day", "int"),
        ("name", "string"),
        ("price", "double"),
    ]
    assert_rows(table.read(), [])
    with pytest.raises(FileNotFoundError):
        Table.open(spark, table.path)


def test_append_resolves_columns_by_name(table, prices):
    table.append(prices((1, "a", 2.0)).select("price", F.lit("extra"), "name", "day"))
    assert_rows(table.read(), [(1, "a", 2.0)])


def test_insert_absent_preserves_existing_rows_and_files(table, prices):
    table.insert_absent(prices((1, "a", 1.0)))
    files_before = get_partition_files(table, 1)
    table.insert_absent(prices((1, "a", 2.0), (1, "A", 3.0), (1, "a ", 4.0)))
    assert_rows(table.read(), [(1, "a", 1.0), (1, "A", 3.0), (1, "a ", 4.0)])
    assert files_before < get_partition_files(table, 1)


def test_upsert_rewrites_only_partitions_with_replaced_rows(table, prices):
    table.upsert(prices((1, "a", 1.0), (2, "a", 2.0), (2, "b", 3.0)))
    files_before = get_partition_files(table, 1)
    table.upsert(prices((1, "a", 1.0), (2, "a", None), (3, "c", 4.0)))
    assert_rows(
        table.read(), [(1, "a", 1.0), (2, "a", None), (2, "b", 3.0), (3, "c", 4.0)]
    )
    assert get_partition_files(table, 1) == files_before


def test_noop_writes_do_not_create_a_version(table, prices):
    df = prices((1, "a", 1.0), (1, "b", None))
    table.upsert(df)
    table.upsert(df)
    table.insert_absent(df)
    table.append(prices())
    assert table.snapshot().version == 1


def test_upsert_respects_precedence_and_deletes_keys(table, prices):
    table.upsert(prices((1, "a", 5.0), (1, "b", 5.0), (2, "c", 5.0)))
    table.upsert(
        prices((1, "a", 4.0), (1, "b", 6.0)),
        precedence=lambda new, old: new["price"] > old["price"],
        drop=prices((2, "c", None)),
    )
    assert_rows(table.read(), [(1, "a", 5.0), (1, "b", 6.0)])


def test_uncommitted_and_failed_writes_are_not_visible(spark, table, prices):
    table.upsert(prices((1, "a", 1.0)))
    table.stage_upsert(prices((1, "a", 2.0)))
    with pytest.raises(PySparkException):
        table.append(
            prices((1, "b", 3.0)).withColumn("price", F.raise_error(F.lit("lost")))
        )
    assert_rows(Table.open(spark, table.path).read(), [(1, "a", 1.0)])


def test_snapshot_reads_are_isolated_from_later_commits(table, prices):
    table.upsert(prices((1, "a", 1.0)))
    snapshot_df = table.read()
    table.upsert(prices((1, "a", 2.0)))
    assert_rows(snapshot_df, [(1, "a", 1.0)])
    assert_rows(table.read(version=1), [(1, "a", 1.0)])


def test_conflicting_commit_fails_without_overwriting_first_commit(table, prices):
    first, second = (
        table.stage_upsert(prices((1, "a", price))) for price in (1.0, 2.0)
    )
    table.commit(first)
    with pytest.raises(FileExistsError):
        table.commit(second)
    assert_rows(table.read(), [(1, "a", 1.0)])


def test_concurrent_append_fails_without_duplicating_rows(spark, table, prices):
    df = prices((1, "a", 1.0))
    other = Table(spark, table.path, SCHEMA, table.key, F.col("day"))
    assert table.matching(df).isEmpty()
    other.append(df)
    with pytest.raises(FileExistsError):
        table.append(df)

    table.insert_absent(prices((1, "a", 1.0), (1, "b", 2.0)))
    assert_rows(table.read(), [(1, "a", 1.0), (1, "b", 2.0)])


def test_replace_overwrites_target_partitions_and_rejects_rows_outside_them(
    table, prices
):
    table.append(prices((1, "a", 1.0), (2, "a", 2.0), (3, "a", 3.0)))
    table.replace(prices((2, "b", 4.0)), {"2", "3"})
    with pytest.raises(ValueError, match="outside"):
        table.replace(prices((1, "b", 5.0)), {"2"})
    assert_rows(table.read(), [(1, "a", 1.0), (2, "b", 4.0)])


def test_change_feed_returns_each_row_once_after_compaction(table, prices, monkeypatch):
    monkeypatch.setattr("quoteloom.sources.table.PILE", 2)
    table.append(prices((1, "a", 1.0), (2, "a", 2.0)))
    table.append(prices((1, "b", 3.0)))
    table.upsert(prices((1, "c", 4.0), (2, "a", 5.0)))

    changes = table.changes_since(1)
    assert_rows(changes.rows, [(1, "b", 3.0), (1, "c", 4.0), (2, "a", 5.0)])
    assert (changes.periods, changes.revised) == ({"1", "2"}, {"2"})
    assert table.changes_since(changes.version) is None
    with pytest.raises(ValueError, match="no version"):
        table.changes_since(changes.version + 1)


def test_folder_is_obsolete_when_no_retained_version_references_it(table, prices):
    table.append(prices((1, "a", 1.0), (2, "a", 2.0)))
    replaced_folders = {
        Path.from_uri(file).parent for file in get_partition_files(table, 1)
    }
    table.upsert(prices((1, "a", 3.0)))
    assert table.obsolete_folders(keep_versions=2) == []
    assert set(map(Path, table.obsolete_folders(keep_versions=1))) == replaced_folders


def test_small_writes_are_auto_compacted_and_remain_in_change_feed(table, prices):
    rows = [(1, str(i), 1.0) for i in range(PILE + 1)]
    for row in rows:
        table.append(prices(row))

    changes = table.changes_since(PILE - 1)
    assert len(get_partition_files(table, 1)) == 2
    assert_rows(table.read(), rows)
    assert_rows(changes.rows, rows[-2:])
    change_folders = {
        str(Path.from_uri(file).parent) for file in changes.rows.inputFiles()
    }
    assert change_folders.isdisjoint(table.obsolete_folders(keep_versions=2))


def test_writer_with_mismatched_schema_is_rejected(table, prices):
    table.extended("note string").append(
        prices((1, "a", 1.0)).withColumn("note", F.lit("keep"))
    )
    with pytest.raises(ValueError, match="other columns"):
        table.upsert(prices((1, "a", 2.0)))


def test_keys_stay_unique_when_nondeterministic_input_is_recomputed(
    spark, table, monkeypatch
):
    """Simulate executor loss after every step, with summation order changing on recomputation."""
    monkeypatch.setattr("quoteloom.sources.table.cached", nullcontext)
    keys_df = spark.range(30).selectExpr("id AS day", "'a' AS name")
    random_price = F.expr("rint(double(reflect('java.lang.Math', 'random')))")
    table.upsert(keys_df.withColumn("price", F.lit(0.0)))
    table.upsert(keys_df.withColumn("price", random_price))
    assert_rows(table.read().select("day"), [(day,) for day in range(30)])


def test_large_partitions_are_filtered_only_if_keys_fit_broadcast_limit(
    table, prices, monkeypatch
):
    monkeypatch.setattr("quoteloom.sources.table._LARGE_BYTES", 1)
    monkeypatch.setattr("quoteloom.sources.table._BROADCAST_KEY_BYTES", len("1 a"))
    table.append(prices(*((day, name, 1.0) for day in (1, 2, 3) for name in "abc")))
    candidates_df = table.around(prices((1, "a", 2.0), (2, "a", 2.0), (2, "b", 2.0)))
    assert_rows(candidates_df.drop("price"), [(1, "a"), (2, "a"), (2, "b"), (2, "c")])


def test_table_and_change_feed_match_reference_dict_after_random_writes(
    table, prices, monkeypatch
):
    """Lower the thresholds so that a few rows trigger compaction and broadcast key filtering."""
    for limit, value in {
        "PILE": 3,
        "_LARGE_BYTES": 1,
        "_BROADCAST_KEY_BYTES": 9,
    }.items():
        monkeypatch.setattr(f"quoteloom.sources.table.{limit}", value)
    rng = Random(8)
    keys = [(day, name) for day in range(3) for name in "abcdefghij"]
    expected, replica, checkpoint = {}, {}, 0

    for step in range(12):
        batch = {key: rng.choice([1.0, 2.0, None]) for key in rng.sample(keys, 5)}
        batch_df = prices(*((*key, price) for key, price in batch.items()))
        if rng.random() < 0.5:
            table.upsert(batch_df)
            expected = expected | batch
        else:
            table.insert_absent(batch_df)
            expected = batch | expected
        assert_rows(table.read(), [(*key, price) for key, price in expected.items()])

        if step % 3 == 2 and (changes := table.changes_since(checkpoint)):
            rows = collect_rows(changes.rows)
            updated_days = {str(day) for day, name, _ in rows if (day, name) in replica}
            replica, checkpoint = (
                replica | {row[:2]: row[2] for row in rows},
                changes.version,
            )
            assert (
                len(rows) == len({row[:2] for row in rows})
                and updated_days <= changes.revised
            )
            assert replica == expected


def test_concurrent_file_creation_succeeds_for_only_one_writer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "exists", lambda *_: False)
    folder = Folder(spark, str(tmp_path))
    folder.create_text("commit.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("commit.json", "second")
    assert folder.read_text("commit.json") == "first"


def test_compaction_merges_files_preserves_rows_and_is_idempotent(table, prices):
    rows = [(1, name, 1.0) for name in "abc"] + [(2, "a", 2.0)]
    for row in rows:
        table.append(prices(row))
    files_before = get_partition_files(table, 2)
    table.compact()
    table.compact()

    assert_rows(table.layout(), [("1", 3, 1), ("2", 1, 1)])
    assert (
        table.snapshot().version == 5 and get_partition_files(table, 2) == files_before
    )
    assert table.changes_since(4).rows.isEmpty()
    table.insert_absent(prices((1, "a", 9.0), (1, "d", 4.0)))
    assert_rows(table.read(), [*rows, (1, "d", 4.0)])


def test_merge_on_read_returns_latest_rows_and_compaction_removes_superseded_rows(
    spark, tmp_path, prices, monkeypatch
):
    monkeypatch.setattr("quoteloom.sources.table.PILE", 3)
    table = MergeOnReadTable(
        spark, str(tmp_path), SCHEMA, ["day", "name"], F.col("day")
    )
    table.upsert(prices(*((1, name, 1.0) for name in "abc")))
    table.upsert(prices((1, "a", 1.0), (1, "b", None)), drop=prices((1, "c", None)))
    assert_rows(table.read(), [(1, "a", 1.0), (1, "b", None)])
    assert_rows(table.changes_since(1).rows, [(1, "b", None)])

    table.upsert(prices((1, "b", 2.0), (1, "c", 3.0)))
    assert_rows(table.read(), [(1, "a", 1.0), (1, "b", 2.0), (1, "c", 3.0)])
    assert_rows(table.changes_since(1).rows, [(1, "b", 2.0), (1, "c", 3.0)])
    assert Table.open(spark, table.path).read().count() == 3
