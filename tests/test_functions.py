"""Tests for decimal rounding, statistical edge cases and UTC date and time functions."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from quoteloom.functions import numeric, utc
from tests.compare import collect_rows
from tests.samples import create_df


def evaluate(spark, column_fn, data_type, values):
    input_df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [
        result for (result,) in collect_rows(input_df.select(column_fn(F.col("value"))))
    ]


@pytest.mark.parametrize("decimals", [2, 4, 5])
def test_round_decimal_rounds_half_away_from_zero(spark, decimals):
    rng = Random(decimals)
    unit = Decimal(1).scaleb(-decimals)
    bounds = [10**digits for digits in range(1, 16) for _ in range(200)]
    ties = [
        float((rng.randint(-bound, bound) + Decimal("0.5")) * unit) for bound in bounds
    ]
    near_ties = [math.nextafter(tie, rng.choice([-math.inf, math.inf])) for tie in ties]
    random_values = [rng.uniform(-bound, bound) / 1e4 for bound in bounds]
    values = [
        1.005,
        -1.005,
        2.675,
        0.0,
        -1e-9,
        1e300,
        *ties,
        *near_ties,
        *random_values,
    ]

    context = Context(prec=400, rounding=ROUND_HALF_UP)
    expected = [float(context.quantize(Decimal(repr(value)), unit)) for value in values]
    actual = evaluate(
        spark, lambda value: numeric.round_decimal(value, decimals), "double", values
    )
    assert actual == expected


def test_is_finite_rejects_infinity_and_nan(spark):
    values = [0.0, -1.7e308, math.inf, -math.inf, math.nan, None]
    expected = [True, True, False, False, False, None]
    assert evaluate(spark, numeric.is_finite, "double", values) == expected


def test_array_median(spark):
    arrays = [[], [3.0], [9.0, 1.0], [5.0, 1.0, 9.0], [4.0, 1.0, 2.0, 9.0]]
    assert evaluate(spark, numeric.array_median, "array<double>", arrays) == [
        None,
        3,
        5,
        5,
        3,
    ]


def test_relative_spread_is_null_for_near_zero_mean(spark):
    means = [0.0, 0.1 + 0.2 - 0.3, 1e-6, -4.0]
    actual = evaluate(
        spark, lambda mean: numeric.relative_spread(F.lit(2.0), mean), "double", means
    )
    assert actual == [None, None, 2e6, -0.5]


def test_utc_dates_ignore_session_timezone(spark):
    midnights = [
        datetime(*day, tzinfo=UTC) for day in [(1970, 1, 1), (2026, 3, 8), (2026, 3, 9)]
    ]
    timestamps = [
        midnight + timedelta(seconds=offset)
        for midnight in midnights
        for offset in (-0.5, 0)
    ]
    assert evaluate(spark, utc.utc_date, "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]
    assert (
        evaluate(spark, utc.day_start, "date", [ts.date() for ts in midnights])
        == midnights
    )


def test_floor_and_ceil_time_at_hour_boundaries(spark):
    hour = datetime(2026, 3, 8, 5, tzinfo=UTC)
    timestamps = [hour + timedelta(seconds=offset) for offset in (0, 0.001, 3599)]
    floors = evaluate(
        spark, lambda ts: utc.floor_time(ts, utc.HOUR), "timestamp", timestamps
    )
    ceilings = evaluate(
        spark, lambda ts: utc.ceil_time(ts, utc.HOUR), "timestamp", timestamps
    )
    assert floors == [hour] * 3
    assert ceilings == [hour, hour.replace(hour=6), hour.replace(hour=6)]


def test_from_epoch_returns_null_when_out_of_range(spark):
    seconds = [-1, 0, 9_999_999_999, 10_000_000_000, 2**63 - 1, None]
    dates = evaluate(
        spark, lambda value: utc.utc_date(utc.from_epoch(value)), "bigint", seconds
    )
    assert dates == [None, date(1970, 1, 1), date(2286, 11, 20), None, None, None]
