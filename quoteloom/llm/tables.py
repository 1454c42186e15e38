"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.training import in_fold
from quoteloom.sources.datasets import table_path

# The fold held out for evaluation for each label, as (number of folds, fold index).
HELD_OUT = {"quality": (3, 1), "toxic": (4, 2)}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for one column of ``labels``, excluding its held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(*HELD_OUT[label_col])
    )
    return labels.select("doc_id", F.col(label_col).alias("label"))
