"""Tests that the salted join used when there are too many keys to broadcast gives the same results."""

from __future__ import annotations

import pytest

from quoteloom.catalog import all_queries
from tests.compare import assert_same


@pytest.mark.parametrize(
    "name",
    ["bronze_compaction", "robust_volatility", "stocks_max_drawdown"],
)
def test_salted_join_matches_broadcast_join(spark, awkward_dir, monkeypatch, name):
    query = all_queries()[name]
    broadcast_result = query(spark, awkward_dir).toArrow()
    monkeypatch.setattr("quoteloom.operators.salting.BROADCAST_ROWS", 0)
    assert_same(query(spark, awkward_dir), broadcast_result)
