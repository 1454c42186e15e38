"""Test operators that partition a key's history by day or block against plain Python references."""

from __future__ import annotations

import statistics
from datetime import timedelta
from itertools import groupby, pairwise, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteloom.operators import salting
from quoteloom.operators.clipping import clip_outliers
from quoteloom.operators.components import find_connected_components
from quoteloom.operators.correlation import (
    collect_series,
    find_spanning_edges,
    find_top_correlated_peers,
)
from quoteloom.operators.gaps import profile_gaps
from quoteloom.operators.intervals import merge_intervals, find_value_runs
from quoteloom.operators.keyed import deduplicate_locally, first_per_key, last_per_key
from quoteloom.operators.lookback import asof_join, compute_rolling_24h_stats
from quoteloom.operators.moments import combine_moments, mean_price, price_moments
from quoteloom.operators.neighbours import with_bounded_window_columns
from quoteloom.operators.ranking import compute_medians, rank_values
from quoteloom.operators.steps import detect_step_events
from tests.compare import assert_rows, assert_same, collect_rows
from tests.samples import make_timestamp, create_df

SERIES_SCHEMA = "name string, time timestamp, price double"


def make_price_series(price_fn, seed: int = 1) -> dict[str, list[tuple]]:
    """Generate (time, price) points for a dense, a sparse, and a single-row series."""
    rng = Random(seed)
    series_specs = {"busy": (300, 400), "thin": (40, 2500), "once": (1, 10)}
    return {
        name: [
            (make_timestamp(minutes=15 * slot), price_fn(rng))
            for slot in sorted(rng.sample(range(span), n))
        ]
        for name, (n, span) in series_specs.items()
    }


def create_series_df(spark, histories):
    rows = [(name, *point) for name, points in histories.items() for point in points]
    return create_df(spark, Random(0).sample(rows, len(rows)), SERIES_SCHEMA)


def least_reachable(edges) -> list[tuple]:
    labels = {node: node for edge in edges for node in edge}
    while pending_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return [(node, root) for node, root in labels.items() if node != root]


def test_first_and_last_per_key_preserve_nulls(spark):
    df = create_df(
        spark,
        [
            ("a", make_timestamp(1), None),
            ("a", make_timestamp(2), 2.0),
            ("a", make_timestamp(3), None),
        ],
        SERIES_SCHEMA,
    )
    assert_rows(first_per_key(df, ["name"], "time"), [("a", make_timestamp(1), None)])
    assert_rows(
        last_per_key(df, ["name"], "time", "name"), [("a", make_timestamp(3), None)]
    )


def test_local_deduplication_keeps_one_row_per_key_per_partition(spark):
    df = spark.range(0, 3000, 1, 2).selectExpr("id % 3 AS key", "id")
    deduplicated = collect_rows(deduplicate_locally(df, ["key"]))
    assert sorted(deduplicated) == [
        (key, first_id + key) for key in range(3) for first_id in (0, 1500)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("key_count", [2, salting.BROADCAST_ROWS + 1])
def test_broadcast_and_salted_joins_match_plain_join(spark, how, key_count):
    skewed_df = spark.range(300).selectExpr(
        "nullif(greatest(id % 9 - 5, 0), 3) AS key", "id"
    )
    lookup_df = create_df(
        spark, [(0, "busy"), (1, "rare"), (7, "absent")], "key bigint, note string"
    )
    joined_df = salting.broadcast_or_salted_join(
        skewed_df, lookup_df, ["key"], "id", key_count, how
    )
    assert_same(joined_df, skewed_df.join(lookup_df, "key", how))


def test_combined_moments_preserve_small_variance_at_large_prices(spark):
    histories = make_price_series(lambda rng: 1e6 + rng.random() / 100)
    histories["flat"] = [(make_timestamp(hours=7 * n), 0.1) for n in range(30)]
    daily_groups = create_series_df(spark, histories).groupBy("name", F.to_date("time"))
    moments_df = combine_moments(daily_groups.agg(*price_moments("price")), ["name"])
    prices = {
        name: [price for _, price in points] for name, points in histories.items()
    }
    expected = [
        (name, statistics.mean(p), statistics.pstdev(p)) for name, p in prices.items()
    ]
    assert_rows(
        moments_df.select("name", mean_price(), F.sqrt("price_variance")), expected
    )


def test_lag_and_lead_cross_day_boundaries(spark):
    histories = make_price_series(Random.random)

    def build_columns(window):
        return {
            "back": F.lag("price", 3).over(window),
            "on": F.lead("price", 3).over(window),
        }

    expected = []
    for name, points in histories.items():
        padded = [None] * 3 + [price for _, price in points] + [None] * 3
        expected += [
            (name, *point, padded[n], padded[n + 6]) for n, point in enumerate(points)
        ]
    df = create_series_df(spark, histories)
    assert_rows(
        with_bounded_window_columns(df, ["name"], "time", 3, build_columns), expected
    )


@pytest.mark.parametrize("hours", [0, 1, 50])
def test_asof_join_matches_latest_row_within_tolerance(spark, hours):
    left = make_price_series(Random.random)
    right = make_price_series(Random.random, seed=2)
    expected = []
    for name, points in left.items():
        for time, price in points:
            candidates = [
                p for p in right[name] if time - timedelta(hours=hours) <= p[0] <= time
            ]
            expected.append((name, time, price, *max(candidates, default=(None, None))))
    rates_df = create_series_df(spark, right).toDF("name", "then", "rate")
    joined_df = asof_join(
        create_series_df(spark, left), rates_df, ["name"], "time", "then", hours * 3600
    )
    assert_rows(joined_df, expected)


def test_rolling_24h_stats_exclude_window_lower_bound(spark):
    histories = make_price_series(lambda rng: rng.uniform(-5, 5))
    expected = []
    for name, points in histories.items():
        for time, price in points:
            window = [p for t, p in points if time - timedelta(days=1) < t <= time]
            expected.append(
                (
                    name,
                    time,
                    price,
                    len(window),
                    min(window),
                    max(window),
                    np.mean(window),
                )
            )
    assert_rows(
        compute_rolling_24h_stats(
            create_series_df(spark, histories), ["name"], "time", "price"
        ),
        expected,
    )


def test_value_runs_merge_across_days_and_treat_null_as_a_value(spark):
    histories = make_price_series(
        lambda rng: rng.choices([1.0, 2.0, None], [8, 1, 2])[0]
    )
    histories["flat"] = [(make_timestamp(hours=7 * n), 1.0) for n in range(30)]
    expected = []
    for name, points in histories.items():
        runs = [list(run) for _, run in groupby(points, key=lambda point: point[1])]
        ends = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (name, run[0][0], end, run[0][1], len(run)) for run, end in zip(runs, ends)
        ]
    assert_rows(
        find_value_runs(
            create_series_df(spark, histories), ["name"], "time", ["price"]
        ),
        expected,
    )


def test_intervals_merge_when_nested_or_within_max_gap(spark):
    spans = [(0, 50), (1, 2), (30, 31), (51, 52), (53.01, 54)]
    rows = [
        ("a", make_timestamp(hours=start), make_timestamp(hours=end), 1)
        for start, end in spans
    ]
    intervals_df = create_df(
        spark, rows, "name string, start timestamp, end timestamp, events bigint"
    )
    expected = [
        ("a", make_timestamp(), make_timestamp(hours=52), 4),
        ("a", make_timestamp(hours=53.01), make_timestamp(hours=54), 1),
    ]
    assert_rows(merge_intervals(intervals_df, ["name"], 3600), expected)


@pytest.mark.parametrize("block_bits", [(), (2,), (1, 3, 5)])
def test_gap_profile_is_independent_of_block_size(spark, block_bits):
    numbers = Random(3).choices(range(-60, 200), k=150)
    distinct = sorted(set(numbers))
    steps = [(after - before, before) for before, after in pairwise(distinct)]
    gap_count = sum(step > 1 for step, _ in steps)
    largest_step = max(steps, key=lambda step: step[0])
    df = create_df(
        spark, [("one", 7), *(("many", n) for n in numbers)], "name string, n bigint"
    )
    assert_rows(
        profile_gaps(df, ["name"], "n", block_bits),
        [
            ("one", 1, 1, 0, 7, 7, None, None),
            (
                "many",
                150,
                len(distinct),
                gap_count,
                distinct[0],
                distinct[-1],
                *largest_step,
            ),
        ],
    )


def test_ranks_and_medians_are_exact_for_any_sign_and_magnitude(spark):
    rng = Random(4)
    wide_range_values = [
        rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(50)
    ]
    groups = {
        "wide": [*wide_range_values, 0.0, 5e-324],
        "tied": [1.0, 1.0, 1.001, 2.0],
        "odd": [3, -1, 3],
    }
    pairs = [(name, value) for name, values in groups.items() for value in values]
    df = create_df(spark, pairs, "name string, value double")

    def get_rank_counts(values, value):
        return (
            sum(v < value for v in values),
            values.count(value),
            sum(v > value for v in values),
        )

    expected_ranks = {
        (name, value, *get_rank_counts(groups[name], value)) for name, value in pairs
    }
    assert set(collect_rows(rank_values(df, ["name"], "value"))) == expected_ranks
    expected_medians = {
        (name, statistics.median(values)) for name, values in groups.items()
    }
    assert set(collect_rows(compute_medians(df, ["name"], "value"))) == expected_medians


@pytest.mark.parametrize("swing", [0.012, 0.03, 0.5])
def test_step_events_match_sequential_scan(spark, swing):
    histories = make_price_series(
        lambda rng: round(100 * (1 + rng.uniform(-swing, swing)), 1)
    )
    histories["rising"] = [(make_timestamp(hours=n), 100 + n / 4) for n in range(200)]
    expected = []
    for name, points in histories.items():
        events = [(*points[0], "start")]
        for time, price in points:
            anchor_price = events[-1][1]
            if not anchor_price * 0.98 < price < anchor_price * 1.02:
                events.append((time, price, "up" if price > anchor_price else "down"))
        expected += [(name, index, *event) for index, event in enumerate(events)]
    df = create_series_df(spark, histories)
    assert_rows(
        detect_step_events(df, "name", "time", "price", up=1.02, down=0.98), expected
    )


def test_clipping_iterates_until_convergence_or_max_passes(spark):
    histories = make_price_series(
        lambda rng: rng.gauss(50, 1) * rng.choices([1, 9], [50, 1])[0]
    )
    histories["steep"] = [(make_timestamp(n), 4.0**n) for n in range(25)]
    repeated_prices = [10.0] * 60 + [11.0] * 30 + [12.0, 13.0, 30.0, 30.0, 1e9]
    histories["repeated"] = [
        (make_timestamp(n), price) for n, price in enumerate(repeated_prices)
    ]
    expected = []
    for name, points in histories.items():
        inliers = np.array([price for _, price in points])
        passes = 0
        while (
            passes < 4
            and (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
        ):
            inliers, passes = inliers[~is_outlier], passes + 1
        expected.append((name, passes, len(points) - len(inliers), inliers.mean()))
    clipped_df = clip_outliers(
        create_series_df(spark, histories), "name", "price", 3.0, 4
    )
    assert_rows(
        clipped_df.select("name", "passes", "dropped_count", mean_price()), expected
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(5)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((150, n) for n in range(100, 200)),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    assert_rows(
        find_connected_components(create_df(spark, edges, "node int, other int")),
        least_reachable(edges),
    )


@pytest.mark.parametrize("block_size", [3, 100])
def test_correlations_are_independent_of_block_size(spark, block_size):
    rng = Random(6)
    trends = [[rng.gauss(0, 1) for _ in range(30)] for _ in range(3)]
    values = {
        f"s{n}": {
            d: trends[n % 3][d] + rng.gauss(0, 0.6) for d in rng.sample(range(30), 20)
        }
        for n in range(14)
    }
    values |= {"twin": values["s0"], "flat": dict.fromkeys(range(30), 0.1) | {40: 1.0}}

    pairs = []
    for left, right in permutations(values, 2):
        common_days = values[left].keys() & values[right].keys()
        x, y = ([values[name][day] for day in common_days] for name in (left, right))
        if len(common_days) >= 13 and len(set(x)) > 1 and len(set(y)) > 1:
            pairs.append((left, right, statistics.correlation(x, y), len(common_days)))
    pairs.sort(key=lambda pair: (pair[0], -round(pair[2], 9), pair[1]))
    expected_peers = [
        (*pair, rank)
        for _, peers in groupby(pairs, key=lambda pair: pair[0])
        for rank, pair in zip((1, 2, 3), peers)
    ]

    rows = [
        (name, make_timestamp(day).date(), v)
        for name in values
        for day, v in values[name].items()
    ]
    series = collect_series(
        create_df(spark, rows, "name string, day date, v double"), "name", "day", "v"
    )
    assert_rows(find_top_correlated_peers(series, 3, 13, block_size), expected_peers)
    spanning_edges = collect_rows(find_spanning_edges(series, 0.7, 13, block_size))
    correlated_pairs = [
        (left, right) for left, right, correlation, _ in pairs if correlation >= 0.7
    ]
    assert correlated_pairs and sorted(least_reachable(spanning_edges)) == sorted(
        least_reachable(correlated_pairs)
    )
