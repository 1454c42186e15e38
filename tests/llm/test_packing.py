"""Tests for conflict-constrained bin packing using brute-force search and round-trip checks."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteloom.llm import queries, tokens
from quoteloom.llm.packing import pack_best_fit, pack_documents, packed_sequences
from quoteloom.llm.tokens import Tokenizer
from tests.compare import collect_rows
from tests.llm.corpus import prose, add_conflicting_columns
from tests.samples import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
NAME_STRATEGY = st.sampled_from([None, *"abcde"])


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer()


def collect_and_validate_bins(
    placements: list[dict], capacity: int
) -> list[list[dict]]:
    """Group chunks by bin, asserting they are contiguous, within capacity and conflict-free."""
    bins = defaultdict(list)
    for chunk in sorted(placements, key=lambda chunk: chunk["bin_offset"]):
        bin_chunks = bins[chunk["bin_id"]]
        assert chunk["bin_offset"] == sum(other["n_tokens"] for other in bin_chunks)
        assert chunk["bin_offset"] + chunk["n_tokens"] <= capacity
        for key in ("source", "cluster"):
            assert chunk[key] is None or all(
                other[key] != chunk[key] for other in bin_chunks
            )
        bin_chunks.append(chunk)
    return list(bins.values())


@given(
    st.lists(
        st.tuples(st.integers(1, 10), NAME_STRATEGY, NAME_STRATEGY),
        min_size=1,
        max_size=40,
    )
)
def test_assigns_each_chunk_to_best_fit_bin_without_conflicts(chunks):
    bins, expected = [], []
    for size, source, cluster in chunks:
        candidates = [
            (-sum(other[0] for other in bin_chunks), bin_id)
            for bin_id, bin_chunks in enumerate([*bins, []])
            if sum(other[0] for other in bin_chunks) + size <= 10
            and not any(
                source and a == source or cluster and b == cluster
                for _, a, b in bin_chunks
            )
        ]
        negated_offset, bin_id = min(candidates)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -negated_offset))
    assert pack_best_fit(*zip(*chunks), 10) == expected


def test_packed_sequences_round_trip_edge_case_documents(spark, tokenizer):
    texts = [
        None,
        "",
        "<|endoftext|> 😀",
        prose(1, 20_000),
        *(prose(i % 9, 8) for i in range(60)),
    ]
    rows = [(i, text, [None, "busy", f"s{i}"][i % 3]) for i, text in enumerate(texts)]
    docs_df = create_df(spark, [*rows, rows[5], (None, "no id", "s")], DOCUMENT_SCHEMA)
    docs_df = add_conflicting_columns(docs_df, "piece", "cluster", "shard", "tokens")
    placements_df = pack_documents(docs_df, tokenizer, capacity=128, shard_pieces=100)
    chunks = placements_df.toArrow().sort_by("token_start").to_pylist()
    assert len(collect_and_validate_bins(chunks, 128)) < len(chunks)

    sequences = dict(
        collect_rows(
            packed_sequences(docs_df, placements_df, tokenizer), "bin_id", "token_ids"
        )
    )
    unpacked = defaultdict(list)
    for chunk in chunks:
        start = chunk["bin_offset"]
        unpacked[chunk["doc_id"]] += sequences[chunk["bin_id"]][
            start : start + chunk["n_tokens"]
        ]
    encoded = tokenizer.encode([(text or "").encode() for text in texts])
    assert unpacked == {i: token_ids.tolist() for i, token_ids in enumerate(encoded)}


def test_documents_in_same_custom_cluster_use_separate_bins(spark, tokenizer):
    docs_df = create_df(
        spark, [(i, f"text {i}", None) for i in range(6)], DOCUMENT_SCHEMA
    )
    placements_df = pack_documents(docs_df, tokenizer, cluster=F.col("doc_id") % 2)
    assert sorted(collect_rows(placements_df, "doc_id", "bin_id")) == [
        (i, i // 2) for i in range(6)
    ]
    assert pack_documents(docs_df.limit(0), tokenizer).isEmpty()


def test_sample_corpus_achieves_high_bin_utilisation(
    spark, corpus_dir, corpus_texts, tokenizer
):
    chunks = queries.packed_documents(spark, corpus_dir).toArrow().to_pylist()
    total_tokens = sum(tokenizer.count([text.encode() for text in corpus_texts]))
    assert sum(chunk["n_tokens"] for chunk in chunks) == total_tokens
    assert total_tokens / (2048 * len(collect_and_validate_bins(chunks, 2048))) > 0.98


def test_slicing_preserves_tokens_and_handles_long_whitespace_runs(
    tokenizer, monkeypatch
):
    assert tokenizer.count([b" " * 2_000_000]) == [2_000_001]
    text = prose(1, 500).replace(". ", ".\n\n  it's ").encode()
    unsliced_tokens = tokenizer.encode([text])[0].tolist()
    monkeypatch.setattr(tokens, "_SLICE_CHARS", 40)
    assert tokenizer.encode([text])[0].tolist() == unsliced_tokens
