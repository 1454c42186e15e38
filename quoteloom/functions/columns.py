"""Helpers for adding columns to a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive expression only once per row.

    Predicate pushdown inlines a plain expression into every filter pushed past it, so a string
    would be parsed once per filtered field. Spark does not push filters into a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
