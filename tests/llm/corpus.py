"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.definitions import sql_for
from tests.samples import create_df

TEXT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()
_FUNCTION_WORDS = "the of and to in is that with".split()


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` synthetic words, nearly all distinct."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed: int, count: int = 120) -> str:
    """Generate sentences that mix synthetic words with function words."""
    rng = random.Random(seed)
    tokens = [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else w
        for w in words(seed, count)
    ]
    return " ".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, count, 12)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return create_df(spark, list(enumerate(texts)), TEXT_SCHEMA)


def add_conflicting_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(columns, F.lit("clash")))


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect one column's values, or tuples of several, sorted by the first column of ``df``."""
    table = df.toArrow().sort_by(df.columns[0])
    values = [table[column].to_pylist() for column in columns]
    return values[0] if len(values) == 1 else list(zip(*values))


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        return connection.sql(sql_for(query_name)).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
