"""Tests for the vectorised word tokenizer and span expressions against plain Python."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteloom.llm.frames import deduplicate_by_id
from quoteloom.llm.spans import merge_spans, replace_spans
from quoteloom.llm.words import HashIndex, TokenizedTexts, byte_classes, distinct, mix64
from tests.compare import assert_rows, collect_rows
from tests.samples import create_df

FRAGMENT_STRATEGY = st.sampled_from(
    ["a", "A", "é", "\0", " ", "\n", "\x0b", "\xa0", "abcdefgh", "x" * 31]
)


@given(
    st.lists(
        st.lists(FRAGMENT_STRATEGY).map(lambda fragments: "".join(fragments).encode()),
        min_size=1,
    )
)
def test_word_hashes_match_iff_lowercased_words_match(texts):
    expected = [re.findall(rb"[^\x20\x09-\x0D]+", text.lower()) for text in texts]
    tokenized = TokenizedTexts(texts)
    assert tokenized.counts.tolist() == [len(text_words) for text_words in expected]
    all_words = [word for text_words in expected for word in text_words]
    hashes = tokenized.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_counts_bytes_per_class_and_text():
    tokenized = TokenizedTexts([b"A1 B", b"", b"22"])
    counts = tokenized.class_counts(byte_classes(rb"[A-Z]", rb"\d"), tokenized.bounds)
    assert counts.tolist() == [[2, 1], [0, 0], [0, 2]]


@given(st.sets(st.integers(0, 300)), st.lists(st.integers(0, 300)))
def test_hash_index_finds_only_indexed_keys(keys, lookup_keys):
    keys, lookup_keys = (
        mix64(np.array(list(values), np.uint64)) for values in (keys, lookup_keys)
    )
    match_indices, key_indices = HashIndex(distinct(keys)).find(lookup_keys)
    assert match_indices.tolist() == np.flatnonzero(np.isin(lookup_keys, keys)).tolist()
    assert (distinct(keys)[key_indices] == lookup_keys[match_indices]).all()


def test_merges_and_replaces_spans_by_code_point_offset(spark):
    rows = [
        ("a😀cdéfgh", [(6, 7), (1, 3), (2, 4), (4, 5)]),
        ("abc", [(0, 3), (1, 2)]),
        ("a\N{ZERO WIDTH NO-BREAK SPACE}b", [(0, 1)]),
        ("abc", []),
        (None, []),
    ]
    spans_df = create_df(
        spark, rows, "text string, spans array<struct<start bigint, end bigint>>"
    )
    actual = collect_rows(
        spans_df.select(replace_spans(F.col("text"), merge_spans(F.col("spans")), "_"))
    )
    assert actual == [
        ("a_f_h",),
        ("_",),
        ("_\N{ZERO WIDTH NO-BREAK SPACE}b",),
        ("abc",),
        (None,),
    ]


def test_deduplicates_rows_by_id(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", "y"),
        (1, None, "z"),
        (2, None, "x"),
        (2, None, "x"),
    ]
    rows += [(3, "c", None), (None, "d", "x")]
    docs_df = create_df(spark, rows, "doc_id bigint, text string, row string")
    assert_rows(
        deduplicate_by_id(docs_df), [(1, "b", "y"), (2, None, "x"), (3, "c", None)]
    )
