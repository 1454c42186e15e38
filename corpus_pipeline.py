"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are materialized to shared storage
between stages, so losing an executor only requires recomputing the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.credentials import redact_credentials
from quoteloom.llm.decontamination import decontaminate
from quoteloom.llm.near_duplicates import drop_near_duplicates
from quoteloom.llm.packing import pack_documents
from quoteloom.llm.quality_classifier import fit_quality, score_quality
from quoteloom.llm.queries import GOOD_FROM
from quoteloom.llm.tables import read_table, training_labels
from quoteloom.llm.tokens import Tokenizer
from quoteloom.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    model = fit_quality(docs, training_labels(spark, sf_dir, "quality"))
    return (
        score_quality(_nest_rows(docs), model)
        .filter(F.col("score") >= GOOD_FROM)
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, 80% similarity).

    Texts with no words are kept. Rows are also deduplicated by id, and null ids are dropped.
    """
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items and drop mostly contaminated documents."""
    return _unnest_rows(
        decontaminate(_nest_rows(docs), read_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their associated identifiers with a placeholder. No rows are dropped."""
    return _unnest_rows(redact_credentials(_nest_rows(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack into 2,048-token sequences, separating sources and copies. Return one row per chunk."""
    return pack_documents(docs, Tokenizer())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", cut_benchmark_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _nest_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a struct so operators cannot overwrite it."""
    return docs.select("text", F.struct("*").alias("row"))


def _unnest_rows(nested_docs: DataFrame) -> DataFrame:
    """Flatten the nested rows with their edited text, updating ``n_chars`` where it changed."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in (row_schema := nested_docs.schema["row"].dataType).names:
        new_length = F.when(F.col("text") != F.col("row.text"), F.length("text"))
        n_chars = F.coalesce(
            new_length.cast(row_schema["n_chars"].dataType), "row.n_chars"
        )
        row = row.withField("n_chars", n_chars)
    return nested_docs.select(F.inline(F.array(row)))
