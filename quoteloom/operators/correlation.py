"""Exact pairwise Pearson correlation of daily series, without materialising a row per pair.

Each pair is correlated over its own common days, so no index or sketch can prune pairs exactly.
Instead, series are hash-partitioned into blocks, and each pair of blocks (a tile) is computed in
one task with a few matrix products. A task emits only the requested results, a few rows per series.
Computation is quadratic in the number of series, not quotes, and the number of shuffled rows is
smaller by a factor of the block size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.keyed import top_per_key
from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_SIZE = 1024

# Correlations that agree to this many decimal places are treated as ties.
_TIE_DECIMALS = 9
# One-pass sums lose precision when the variance is below this fraction of the mean square.
_ILL_CONDITIONED = 1e-4


class _Tile(NamedTuple):
    """Correlations between two blocks sorted by name; ``correlation`` is NaN where undefined."""

    rows: np.ndarray
    columns: np.ndarray
    correlation: np.ndarray
    common_days: np.ndarray


def collect_series(
    df: DataFrame, name_col: str, day_col: str, value_col: str
) -> DataFrame:
    """Collect one row per name and day into ``days`` and ``values`` arrays per ``name``."""
    point = F.struct(F.unix_date(day_col).alias("day"), F.col(value_col).alias("value"))
    series = df.groupBy(F.col(name_col).alias("name")).agg(
        F.collect_list(point).alias("points")
    )
    return series.selectExpr("name", "points.day AS days", "points.value AS values")


def find_top_correlated_peers(
    series: DataFrame, count: int, min_days: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the ``count`` most correlated peers per ``name``, requiring ``min_days`` common days.

    Output includes ``place``, ``peer``, ``correlation`` and ``common_days``. Ties are broken by
    ascending peer name.
    """
    schema = "name string, peer string, correlation double, common_days bigint, standing double"
    candidates = _map_tiles(
        series, min_days, block_size, partial(_find_tile_top_peers, count=count), schema
    )
    return top_per_key(candidates, ["name"], count, F.desc("standing"), "peer").drop(
        "standing"
    )


def find_spanning_edges(
    series: DataFrame, threshold: float, min_days: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (``node``, ``other``) spanning the graph of correlations >= ``threshold``."""
    find_edges = partial(_find_tile_spanning_edges, threshold=threshold)
    return _map_tiles(
        series, min_days, block_size, find_edges, "node string, other string"
    )


def _map_tiles(
    series: DataFrame,
    min_days: int,
    block_size: int,
    reduce_tile: Callable[[_Tile], pd.DataFrame],
    schema: str,
) -> DataFrame:
    varies = F.array_min("values") < F.array_max("values")
    series = series.where((F.size("values") >= min_days) & varies)
    num_blocks = max(1, math.ceil(series.count() / block_size))

    def process_tile(block_ids: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("name")
        left, right = (pdf[pdf["block"] == block_id] for block_id in block_ids)
        if left.empty or right.empty:
            return pd.DataFrame()
        return reduce_tile(_correlate(left, right, min_days))

    return (
        series.withColumn("block", F.pmod(F.xxhash64("name"), F.lit(num_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("low", "high")
        .applyInPandas(process_tile, schema)
    )


def _correlate(left: pd.DataFrame, right: pd.DataFrame, min_days: int) -> _Tile:
    calendar = np.unique(np.concatenate([*left["days"], *right["days"]]))
    x_raw = _align_to_calendar(left, calendar)
    y_raw = _align_to_calendar(right, calendar)
    x_mask = 1.0 - np.isnan(x_raw)
    y_mask = 1.0 - np.isnan(y_raw)
    x = np.nan_to_num(x_raw - np.nanmean(x_raw, axis=1, keepdims=True))
    y = np.nan_to_num(y_raw - np.nanmean(y_raw, axis=1, keepdims=True))

    common_days = x_mask @ y_mask.T
    x_sum, y_sum = x @ y_mask.T, x_mask @ y.T
    x_sum_sq = (x * x) @ y_mask.T
    y_sum_sq = x_mask @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        x_m2 = x_sum_sq - x_sum**2 / common_days
        y_m2 = y_sum_sq - y_sum**2 / common_days
        correlation = (x @ y.T - x_sum * y_sum / common_days) / np.sqrt(x_m2 * y_m2)

    rows = left["name"].to_numpy()
    columns = right["name"].to_numpy()
    comparable = common_days >= min_days
    if rows[0] == columns[0]:
        np.fill_diagonal(comparable, False)
    ill_conditioned = (x_m2 <= _ILL_CONDITIONED * x_sum_sq) | (
        y_m2 <= _ILL_CONDITIONED * y_sum_sq
    )
    to_recompute = comparable & ill_conditioned
    for row in np.flatnonzero(to_recompute.any(axis=1)):
        correlation[row, to_recompute[row]] = _correlate_recentred(
            x_raw[row], y_raw[to_recompute[row]]
        )
    correlation = np.where(comparable, correlation.clip(-1, 1), np.nan)
    return _Tile(rows, columns, correlation, common_days.astype(np.int64))


def _align_to_calendar(block: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    matrix = np.full((len(block), len(calendar)), np.nan)
    for row, days, values in zip(matrix, block["days"], block["values"]):
        row[calendar.searchsorted(days)] = values
    return matrix


def _correlate_recentred(target: np.ndarray, peers: np.ndarray) -> np.ndarray:
    """Correlate ``target`` with each peer, centred on common days; NaN if either is constant."""
    common_mask = ~np.isnan(target + peers)
    first_index = common_mask.argmax(axis=1, keepdims=True)

    def centre(series: np.ndarray) -> np.ndarray:
        masked = np.where(common_mask, series, np.nan)
        shifted = masked - np.take_along_axis(masked, first_index, axis=1)
        return np.where(
            common_mask, shifted - np.nanmean(shifted, axis=1, keepdims=True), 0
        )

    x, y = centre(target), centre(peers)
    with np.errstate(divide="ignore", invalid="ignore"):
        return (
            (x * y).sum(axis=1) / np.linalg.norm(x, axis=1) / np.linalg.norm(y, axis=1)
        )


def _find_tile_top_peers(tile: _Tile, count: int) -> pd.DataFrame:
    """Return the top ``count`` peers within the tile for each series in either block."""
    orientations = [tile]
    if tile.rows[0] != tile.columns[0]:
        orientations.append(
            _Tile(tile.columns, tile.rows, tile.correlation.T, tile.common_days.T)
        )
    candidates = []
    for names, peers, correlation, common_days in orientations:
        rounded = correlation.round(_TIE_DECIMALS)
        top_indices = np.argsort(-rounded, axis=1, kind="stable")[:, :count]
        row, column = (
            np.repeat(np.arange(len(names)), top_indices.shape[1]),
            top_indices.ravel(),
        )
        metrics = [
            matrix[row, column] for matrix in (correlation, common_days, rounded)
        ]
        candidates.append(
            pd.DataFrame(dict(enumerate([names[row], peers[column], *metrics])))
        )
    return pd.concat(candidates).dropna()


def _find_tile_spanning_edges(tile: _Tile, threshold: float) -> pd.DataFrame:
    """Connect each non-root node to the smallest node of its component within the tile."""
    names = np.union1d(tile.rows, tile.columns)
    row, column = np.nonzero(tile.correlation >= threshold)
    src = names.searchsorted(tile.rows)[row]
    dst = names.searchsorted(tile.columns)[column]
    roots = np.arange(len(names))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    non_root = roots != np.arange(len(names))
    return pd.DataFrame({"node": names[non_root], "other": names[roots[non_root]]})
