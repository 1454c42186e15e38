"""Queries that apply each corpus operator to the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.credentials import find_credentials
from quoteloom.llm.decontamination import find_contamination
from quoteloom.llm.licences import scan_licences
from quoteloom.llm.minhash import MinHash
from quoteloom.llm.near_duplicates import near_duplicate_groups
from quoteloom.llm.packing import pack_documents
from quoteloom.llm.quality_classifier import fit_quality, score_quality
from quoteloom.llm.quality_rules import judge_quality
from quoteloom.llm.tables import HELD_OUT, read_table, training_labels
from quoteloom.llm.tokens import Tokenizer
from quoteloom.llm.toxicity import fit_toxicity, score_toxicity
from quoteloom.llm.training import in_fold
from quoteloom.llm.url_filters import ALLOW, BLOCK, UrlRule, filter_urls, is_junk_page

GOOD_FROM, TOXIC_FROM = 0.5, 0.3

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document's tokens in 2,048-token training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), Tokenizer())


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's comma-separated licences and legal sentence ids, and its category."""
    return scan_licences(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.array_join("licences", ",").alias("licences"),
        "licence_category",
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a quarter from training."""
    docs = _read_texts(spark, data_dir)
    model = fit_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model), "toxic", TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out a third from training."""
    docs = _read_texts(spark, data_dir)
    model = fit_quality(docs, training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_quality(docs, model), "quality", GOOD_FROM)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and ``kept`` flag, using four-word shingles."""
    return near_duplicate_groups(_read_texts(spark, data_dir), MinHash(shingle_words=4))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as ``kind:start:end``, each covering a full match.

    The counts and digest cover only strong matches, which need no supporting context; ``spans``
    lists all matches.
    """
    strong_matches = F.filter("credentials", lambda m: m.strong)

    def count_matches(kind: str) -> Column:
        matches = F.filter(strong_matches, lambda m: m.kind == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(matches: Column) -> Column:
        spans = F.transform(matches, lambda m: F.concat_ws(":", m.kind, m.start, m.end))
        return F.array_join(spans, ",")

    return find_credentials(_read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_matches, ("assign", "access", "hex")),
        F.sha2(format_spans(strong_matches), 256).alias("base_sha256"),
        format_spans(F.col("credentials")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text metrics and the verdict of the weighted quality rules."""
    verdicts, _ = judge_quality(_read_texts(spark, data_dir))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("objections", ",").alias("objections")
    return verdicts.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality", failed_rules
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarise the matched items."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its URL template's junk rate."""
    pages = read_table(spark, data_dir, "pages")
    verdicts = filter_urls(pages, is_junk_page(F.col("html")), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored: DataFrame, label: str, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(*HELD_OUT[label]).alias("held_out"), "score", predicted
    )
