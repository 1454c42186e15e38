"""Tests for the five pipeline stages on a small corpus with an injected case for each."""

from __future__ import annotations

import pytest

import corpus_pipeline
from quoteloom.llm.tables import read_table
from quoteloom.session import materialize
from tests.compare import collect_rows
from tests.llm.corpus import prose, add_conflicting_columns, words
from tests.samples import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = prose(500, 24)

# The secret token and the spam are synthetic test data.
INJECTED_TEXTS = {
    100: "$$$ ".join(words(100, 90)),
    101: prose(1) + " The end.",
    102: f"{prose(102)} {QUESTION}",
    103: f"{prose(103)} The token = madeupvalue",
}


def write_corpus(spark, output_dir, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (i, text, None, f"s{(i or 0) % 7}", text and len(text)) for i, text in texts
    ]
    tables = {
        "documents": add_conflicting_columns(
            create_df(spark, rows, DOCUMENT_SCHEMA), "score", "row", "leaks"
        ),
        "labels": create_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_df(
            spark, [(1, QUESTION)] * bool(texts), "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture
def planted_dir(spark, tmp_path) -> str:
    texts = [(i, prose(i) if i < 60 else "$$$ ".join(words(i, 90))) for i in range(80)]
    texts += [*INJECTED_TEXTS.items(), texts[2], (104, None), (None, prose(105))]
    labels = [*((i, int(i < 60)) for i in range(80)), (104, 1)]
    return write_corpus(spark, tmp_path, texts, labels)


def test_each_stage_changes_only_targeted_documents(spark, planted_dir):
    docs_df = original_df = read_table(spark, planted_dir, "documents")
    expected = dict(collect_rows(docs_df, "doc_id", "text"))
    expected_changes = [
        ([*range(60, 80), 100], {}),
        ([101, None], {}),
        ([], {102: f"{prose(102)} […]."}),
        ([], {103: f"{prose(103)} The token = [REDACTED]"}),
    ]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), (dropped_ids, updated_texts) in zip(
        filter_stages, expected_changes, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, planted_dir), name)
        expected = {
            i: text for i, text in expected.items() if i not in dropped_ids
        } | updated_texts
        assert docs_df.dtypes == original_df.dtypes
        assert dict(collect_rows(docs_df, "doc_id", "text")) == expected, name

    rows = collect_rows(docs_df, "text", "n_chars", "score", "row", "leaks")
    assert len(rows) == len(expected)
    assert all(rest == [text and len(text), *["clash"] * 3] for text, *rest in rows)
    assert {
        i for (i,) in collect_rows(pack(spark, docs_df, planted_dir), "doc_id")
    } == set(expected)


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
