"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.salting import BROADCAST_ROWS
from quoteloom.session import materialize


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct, evaluated once per row, into columns, replacing any with the same names."""
    temp_name = _temp_column_name()
    extended_df = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    field_names = extended_df.schema[temp_name].dataType.names
    return extended_df.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate to a DataFrame whose join key may be skewed.

    Spark cannot split a skewed partition while one side of the join is still an aggregate.
    Materialising the aggregate gives it a known size: it is broadcast if small, and otherwise the
    hot key's rows are split across many tasks.
    """
    return df.join(materialize(agg_df, "summary"), join_key, how)


def with_lookup(
    df: DataFrame, output_col: str, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Set ``output_col`` to the value for ``join_key`` in ``lookup_df`` (key, value), or null."""
    key_name = _temp_column_name()
    value_name = _temp_column_name()
    keyed_df = df.withColumn(key_name, join_key)
    joined_df = join_skewed_aggregate(
        keyed_df, lookup_df.toDF(key_name, value_name), key_name, "left"
    )
    return joined_df.drop(key_name, output_col).withColumnRenamed(
        value_name, output_col
    )


def filter_by_ids(
    docs: DataFrame, materialized_ids_df: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join on ``doc_id``, broadcasting small ID sets to avoid shuffling the text."""
    ids_df = materialized_ids_df.select("doc_id")
    return docs.join(
        F.broadcast(ids_df) if ids_df.count() <= BROADCAST_ROWS else ids_df,
        "doc_id",
        how,
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, dropping null IDs and keeping the row whose text sorts last."""
    valid_df = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids_df = valid_df.groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids_df.isEmpty():
        return valid_df
    duplicate_ids_df = materialize(duplicate_ids_df, "repeated-ids")
    sort_key = F.struct("text", F.xxhash64(F.to_json(F.struct("*"))))
    duplicates_df = filter_by_ids(valid_df, duplicate_ids_df, "left_semi").select(
        "doc_id", F.struct("*").alias("row"), sort_key.alias("order")
    )
    deduplicated_df = (
        duplicates_df.groupBy("doc_id")
        .agg(F.max_by("row", "order").alias("row"))
        .select("row.*")
    )
    return filter_by_ids(valid_df, duplicate_ids_df, "left_anti").unionByName(
        deduplicated_df
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
