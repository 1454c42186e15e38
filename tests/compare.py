"""Helpers for comparing Spark results with each other and with the reference SQL queries."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quoteloom.definitions import sql_for
from tests.samples import SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(data_dir, sql_for(query_name))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples in row order, with timestamps in UTC."""
    return _to_rows((df.select(*columns) if columns else df).toArrow())


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert ``df`` has exactly these rows, in any order, with a 1e-9 tolerance for doubles."""
    _assert_same_rows(collect_rows(df), expected)


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert equal columns, types and rows, in any row order, with a 1e-9 tolerance for doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    _assert_same_rows(_to_rows(actual), _to_rows(expected))


def assert_one_message_per_on_time_key(
    coin_quotes_df: DataFrame, data_dir: str
) -> None:
    """Assert that exactly one on-time message is kept per key; which one is unspecified."""
    actual_rows = collect_rows(coin_quotes_df)
    on_time_rows = set(_to_rows(run_reference_query(data_dir, "timely_coin_quotes")))
    assert sorted(row[:2] for row in actual_rows) == sorted(
        {row[:2] for row in on_time_rows}
    )
    assert set(actual_rows) <= on_time_rows


def wait_until(condition: Callable[[], bool], timeout_seconds: float = 120) -> None:
    """Poll until a running stream satisfies ``condition``, failing on timeout."""
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert (
            time.monotonic() < deadline
        ), f"still not so after {timeout_seconds} seconds"
        time.sleep(0.2)


def _assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding errors cannot reorder rows."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
