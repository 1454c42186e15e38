"""Tests that approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quoteloom.analytics import sketches
from quoteloom.analytics.queries import approx_distinct_quotes
from tests.compare import run_reference_query, collect_rows


def assert_quantile(
    estimate: float, values: pd.Series, quantile: float, rank_error: float
) -> None:
    assert (values == estimate).any()
    assert (values < estimate).mean() <= quantile + rank_error
    assert (values <= estimate).mean() >= quantile - rank_error


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    raw_pdf = (
        run_reference_query(data_dir, "raw_rows")
        .to_pandas()
        .query("asset_class == 'stocks'")
    )
    raw_pdf = raw_pdf.dropna(subset="asset")
    day = raw_pdf.loaded_at.dt.normalize()
    week_start = day - pd.to_timedelta(day.dt.weekday, "D")
    exact_counts = {
        (grain, start): [
            len(group),
            len(set(zip(group.asset, group.quote_time))),
            group.asset.nunique(),
        ]
        for grain, starts in {
            "day": day,
            "week": week_start,
            "all": day.clip(upper=day.min()),
        }.items()
        for start, group in raw_pdf.groupby(starts.dt.date)
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(approx_distinct_quotes(spark, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    for period, counts in exact_counts.items():
        assert estimates[period][0] == counts[0]
        assert estimates[period] == pytest.approx(counts, rel=0.05, abs=2)


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark, tmp_path):
    raw_df = spark.range(500_000).selectExpr(
        "string(id % 100000) AS symbol",
        "timestamp_seconds(id) AS fetched_at",
        "timestamp_seconds(0) AS loaded_at",
    )
    table = sketches.daily_sketches(spark, str(tmp_path))
    sketches.store_sketches(raw_df, table)
    assert table.read().select(F.octet_length("quotes")).first()[0] < 17_000
    for counts in collect_rows(sketches.distinct_counts(table.read())):
        assert counts[3:] == pytest.approx((500_000, 100_000), rel=0.05)
