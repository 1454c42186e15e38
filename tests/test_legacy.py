"""Tests for importing legacy raw tables without IDs. All names and prices are synthetic."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from quoteloom import CRYPTO
from quoteloom.plans import legacy
from quoteloom.plans.lakehouse import Branch
from quoteloom.session import get_shared_folder
from tests.awkward import NAMES
from tests.compare import assert_same, collect_rows
from tests.samples import make_timestamp, make_coin_row, create_df


def create_legacy_df(spark, rows):
    return create_df(spark, rows, CRYPTO.raw_schema)


def get_parquet_size_bytes(*directories):
    paths = (Path(directory.removeprefix("file:")) for directory in directories)
    return sum(
        file.stat().st_size for path in paths for file in path.rglob("*.parquet")
    )


def assert_contains_each_row_once(branch, legacy_df):
    """Assert each row was imported exactly once. Compares by ``repr`` to distinguish 0.0 from -0.0."""
    raw_df = branch.raw.read()
    assert Counter(map(repr, collect_rows(raw_df, *legacy_df.columns))) == Counter(
        map(repr, collect_rows(legacy_df))
    )
    assert raw_df.select("object_key").distinct().count() == legacy_df.count()


def test_import_has_low_storage_overhead_per_row(spark, tmp_path):
    row_count = 20_000
    source_path = str(tmp_path / "old")
    rows = [
        make_coin_row("c", make_timestamp(seconds=second), second / 7)
        for second in range(row_count)
    ]
    create_legacy_df(spark, rows).write.parquet(source_path)
    branch = Branch(spark, str(tmp_path / "lake"), CRYPTO)

    bytes_before = get_parquet_size_bytes(get_shared_folder(spark))
    legacy.import_legacy(spark.read.parquet(source_path), branch)
    bytes_written = (
        get_parquet_size_bytes(get_shared_folder(spark), branch.raw.path) - bytes_before
    )
    assert branch.raw.read().count() == row_count
    assert (bytes_written - get_parquet_size_bytes(source_path)) / row_count < 40


def test_reimport_appends_only_new_rows_and_preserves_values(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(legacy, "_COPIES_PER_TASK", 2)
    branch = Branch(spark, str(tmp_path), CRYPTO)
    initial_rows = [
        make_coin_row(name, make_timestamp(), 1.0) for name in [None, *NAMES]
    ]
    initial_rows += [
        make_coin_row("c", make_timestamp(), price)
        for price in (None, 0.0, float("nan"), 2.0, 2.0)
    ]
    initial_rows += [make_coin_row(None, None, None)]
    added_rows = [
        *initial_rows,
        make_coin_row("c", make_timestamp(), -0.0),
        *[make_coin_row("c", make_timestamp(1), 3.0)] * 5,
    ]
    for rows in (initial_rows, added_rows + initial_rows, initial_rows + added_rows):
        legacy.import_legacy(create_legacy_df(spark, rows), branch)
        assert_contains_each_row_once(branch, create_legacy_df(spark, rows))

    legacy.import_legacy(create_legacy_df(spark, initial_rows), branch)
    assert branch.raw.snapshot().version == 2
    assert branch.raw.snapshot().periods == {"2026-02-02", "2026-02-03", "undated"}


def test_silver_is_independent_of_legacy_row_order(spark, tmp_path):
    rows = [
        make_coin_row("c", make_timestamp(seconds=i % 10), float(i)) for i in range(50)
    ]
    forward_branch, reversed_branch = (
        Branch(spark, str(tmp_path / name), CRYPTO) for name in "ab"
    )
    legacy.import_legacy(create_legacy_df(spark, rows), forward_branch)
    legacy.import_legacy(create_legacy_df(spark, rows[::-1]), reversed_branch)
    assert_same(forward_branch.silver.read(), reversed_branch.silver.read())
