"""Tests for text metrics against plain Python and the label model against known accuracies."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from quoteloom.llm import queries
from quoteloom.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    judge_quality,
)
from tests.llm.corpus import (
    TEXT_SCHEMA,
    collect_sorted_by_id,
    create_documents_df,
    prose,
    add_conflicting_columns,
    words,
)
from tests.samples import create_df

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def measured(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    tokens = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_sample_corpus_metrics_match_python_reference(spark, corpus_dir, corpus_texts):
    result_df = queries.quality_verdicts(spark, corpus_dir)
    assert collect_sorted_by_id(result_df, *METRIC_COLUMNS) == list(
        map(measured, corpus_texts)
    )


def test_edge_case_metrics_match_python_reference(spark):
    repeated = words(1, 15)
    texts = [
        None,
        "",
        " \n\n ",
        "a",
        "a a a",
        "a a a a",
        "a b c A b c",
        "a b c 1 a b c 10 a b cd",
    ]
    texts += ["x\nx\r\nx\n \n \nx", "😀\xa0é\x0b#<>\x1c|", "a b c\x01 a b c a b c\x01"]
    texts += [
        " ".join(repeated + words(2, 30) + repeated),
        " ".join(repeated + words(2, 29) + repeated),
    ]
    texts += [prose(3, 100_000) + "\n" + "again and " * 50_000]
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, "no id")]
    docs_df = add_conflicting_columns(
        create_df(spark, rows, TEXT_SCHEMA), "n_words", "ballot", "kept"
    )
    verdicts_df, _ = judge_quality(docs_df)
    assert collect_sorted_by_id(verdicts_df, *METRIC_COLUMNS) == [
        measured(text) for _, text in rows
    ]


def test_keeps_document_with_single_rule_violation_and_rejects_spam(spark):
    # Synthetic texts, deliberately corrupted for the test.
    spam_texts = [" | ".join(words(i, 80)) for i in range(15)]
    spam_texts += ["$$$ ".join(words(i, 80)) for i in range(15)]
    repeated_lines_text = prose(1) + "\nla la\nla la\nla la"
    verdicts_df, _ = judge_quality(
        create_documents_df(
            spark, [repeated_lines_text, *spam_texts, *map(prose, range(100))]
        )
    )
    (is_kept, failed_rules), *other_rows = collect_sorted_by_id(
        verdicts_df, "kept", "objections"
    )
    assert is_kept and failed_rules == ["repeated_lines"]
    assert [is_kept for is_kept, _ in other_rows] == [False] * 30 + [True] * 100


def test_label_model_recovers_rule_accuracies_without_ground_truth():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def sample_votes(is_good: bool) -> tuple:
        votes = [
            GOOD if is_good == (rng.random() < accuracy) else BAD
            for accuracy in accuracies
        ]
        return tuple(ABSTAIN if rng.random() < 0.3 else vote for vote in votes)

    model = fit_label_model(
        Counter(sample_votes(rng.random() < 0.7) for _ in range(30_000)), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [model.accuracy(rule) for rule in range(5)] == pytest.approx(
        accuracies, abs=0.02
    )
    assert model.posterior((GOOD, ABSTAIN, ABSTAIN, BAD, BAD)) > 0.9


def test_empty_input_returns_no_verdicts(spark):
    verdicts_df, model = judge_quality(create_documents_df(spark, []))
    assert verdicts_df.isEmpty() and model.good_share == pytest.approx(0.8)
