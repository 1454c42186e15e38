"""Test end-to-end pipeline runs: reruns, single-branch failures, and scheduling."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from quoteloom import STOCKS
from quoteloom.plans.lakehouse import Branch
from quoteloom.plans.raw import load_raw
from tests.compare import assert_rows
from tests.samples import make_timestamp, create_bucket, make_stock_object


def test_load_raw_skips_reading_loaded_keys_for_days_with_unchanged_listing(
    spark, tmp_path
):
    branch = Branch(spark, str(tmp_path), STOCKS)
    objects = [make_stock_object("A", make_timestamp())]
    load_raw(branch, create_bucket(spark, objects))
    for file in branch.raw.read().inputFiles():
        Path.from_uri(file).write_text(
            "spoilt on purpose, so that reading it would fail"
        )

    load_raw(
        branch,
        create_bucket(spark, [*objects, make_stock_object("B", make_timestamp(-30))]),
    )
    assert_rows(branch.raw.changes_since(1).rows.select("symbol"), [("B",)])
