"""Test the physical plan properties that queries need to run at scale."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame

from quoteloom import STOCKS
from quoteloom.catalog import all_queries
from quoteloom.plans import gold
from quoteloom.plans.digest import build_digest
from quoteloom.plans.records import filter_valid_records, decode, is_record_key
from quoteloom.plans.silver import get_latest_quotes, build_silver_quotes
from quoteloom.sources.datasets import read_objects, read_raw


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", output.getvalue())


def get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the hash partitioning keys of each shuffle, starting from the scan."""
    return [
        keys.split(", ") for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    ]


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan).group(1)))


@pytest.fixture
def raw(spark, market_dir) -> DataFrame:
    return read_raw(spark, market_dir, STOCKS)


def test_treemap_prunes_columns_and_pushes_down_filters(raw):
    plan = get_query_plan(
        gold.build_treemap_tiles(
            build_digest(build_silver_quotes(raw, STOCKS), STOCKS), STOCKS
        )
    )
    assert get_scanned_columns(plan) == {
        "quote_id",
        *STOCKS.key,
        "current_price",
        "market_timestamp",
    }
    assert re.search(r"PushedFilters: .*IsNotNull\(symbol\)", plan)
    assert "Join" not in plan


def test_quotes_are_aggregated_without_sort_before_shuffle_by_symbol(raw):
    digest_df = build_digest(build_silver_quotes(raw, STOCKS), STOCKS)
    assert "Sort" not in get_query_plan(digest_df)
    candles_df = gold.get_recent_candles(
        gold.build_daily_candles(digest_df, STOCKS), STOCKS
    )
    assert [len(keys) for keys in get_shuffle_keys(get_query_plan(candles_df))] == [
        2,
        3,
        1,
    ]


def test_latest_quotes_shuffle_once_after_partial_aggregation(raw):
    plan = get_query_plan(get_latest_quotes(raw, STOCKS))
    assert get_shuffle_keys(plan) == [["symbol"]]
    assert plan.index("partial_min_by") < plan.index("hashpartitioning")


def test_decode_pushes_down_prefix_filter_and_avoids_shuffles_and_python_udfs(
    spark, market_dir
):
    objects_df = read_objects(spark, market_dir).filter(is_record_key(STOCKS))
    plan = get_query_plan(filter_valid_records(decode(objects_df, "body", STOCKS)))
    assert "StringStartsWith(object_key,stocks/)" in plan
    assert plan.count("from_json(StructField") == 1
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "crypto_change_check",
        "price_spikes",
        "quote_freshness",
        "stocks_kpi_history",
        "stocks_time_weighted_price",
        "stocks_trailing_day",
        "topic_offset_audit",
    ],
)
def test_row_level_reports_shuffle_by_composite_keys_first(spark, market_dir, name):
    plan = get_query_plan(all_queries()[name](spark, market_dir))
    shuffles = get_shuffle_keys(plan)
    assert len(shuffles[0]) > 1 and len(shuffles[1]) > 1
    assert all(keys != next_keys for keys, next_keys in pairwise(shuffles))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
