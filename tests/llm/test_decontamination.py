"""Tests for the suffix automaton and benchmark decontamination against brute-force search."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quoteloom.llm import queries
from quoteloom.llm.automaton import SuffixAutomaton
from quoteloom.llm.decontamination import (
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from quoteloom.llm.tables import read_table
from quoteloom.llm.window_filter import WindowBloomFilter
from quoteloom.session import materialize
from tests.compare import assert_rows, assert_same
from tests.llm.corpus import (
    TEXT_SCHEMA,
    collect_sorted_by_id,
    create_documents_df,
    get_executed_plan,
    prose,
    run_reference_sql,
    add_conflicting_columns,
    words,
)
from tests.samples import create_df

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = words(1, 30)


@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 5)), max_size=6
    ),
    st.text("abcd", max_size=30),
)
def test_automaton_finds_longest_matches_and_all_matching_windows(items, text):
    items = [
        (item_id, item, min(window, len(item)))
        for item_id, (item, window) in enumerate(items)
    ]
    automaton = SuffixAutomaton(items)
    joined_items = " ".join(item for _, item, _ in items)
    expected_lengths = [
        max(n for n in range(end + 1) if text[end - n : end] in joined_items)
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.longest_matches(text)] == expected_lengths

    matches = [
        (item_id, range(start, start + window))
        for item_id, item, window in items
        for start in range(len(text) - window + 1)
        if text[start : start + window] in item
    ]
    spans, item_ids = automaton.search(text)
    assert [i for span in spans for i in range(*span)] == sorted(
        {i for _, r in matches for i in r}
    )
    assert item_ids == {item_id for item_id, _ in matches}


def test_benchmark_overlap_matches_reference_sql_without_shuffle(spark, corpus_dir):
    result_df = queries.benchmark_overlap(spark, corpus_dir)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert_same(result_df, run_reference_sql(corpus_dir, "benchmark_overlap"))


@given(
    st.lists(st.text("abc", max_size=6), max_size=5),
    st.lists(st.text("abcd", max_size=12), min_size=1, max_size=5),
)
def test_bloom_filter_is_exact_when_large_and_has_no_false_negatives_when_saturated(
    items, texts
):
    thresholds = MatchThresholds(words=3)
    windows = {
        item[start : start + 3]
        for item in items
        if item
        for start in range(max(len(item) - 2, 1))
    }
    expected = [any(window in text for window in windows) for text in texts]

    def apply_filter(size: int) -> list[bool]:
        bloom_filter = WindowBloomFilter(size)
        bloom_filter.add([" ".join(item).encode() for item in items], thresholds.window)
        return bloom_filter.passes([" ".join(text).encode() for text in texts]).tolist()

    assert apply_filter(10_000) == expected
    assert all(
        passes >= has_match for passes, has_match in zip(apply_filter(1), expected)
    )


def test_sharded_automata_match_single_automaton_and_scan_corpus_twice(
    spark, corpus_dir
):
    docs_df = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    benchmark_df = read_table(spark, corpus_dir, "benchmark")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    columns = ("n_words", "n_hit", "item_ids", "leaks")
    sharded_df = materialize(
        find_contamination(instrumented_df, benchmark_df, automaton_bytes=1_500),
        "found",
    )
    assert collect_sorted_by_id(sharded_df, *columns) == collect_sorted_by_id(
        find_contamination(docs_df, benchmark_df), *columns
    )
    assert rows_read.value == 2 * docs_df.count()


@pytest.mark.parametrize(
    "sizes", [{}, {"automaton_bytes": 300}, {"automaton_bytes": 300, "filter_bytes": 1}]
)
def test_edge_cases_match_identically_in_single_and_multiple_passes(spark, sizes):
    items = [(10, " ".join(QUESTION)), (9, " ".join(QUESTION[5:25])), (2, "Café-bar!")]
    items += [(2, "Café-bar!"), (3, ""), (4, None), (None, "nameless")]
    rows = [
        (0, "😀 " + ", ".join(QUESTION[3:16]).upper() + "?"),
        (1, " ".join(QUESTION[:9])),
        (2, " ".join(QUESTION[9:18])),
        (3, "un café bar, CAFÉ BAR"),
        (3, "un café bar, CAFÉ BAR"),
        (4, "filler " * 200_000 + " ".join(QUESTION[:10])),
        (5, None),
        (6, ""),
        (None, "nameless"),
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, rows, TEXT_SCHEMA), "leaks", "n_hit", "found"
    )
    result_df = find_contamination(
        docs_df, create_df(spark, items, ITEM_SCHEMA), **sizes
    )
    assert collect_sorted_by_id(result_df, "n_words", "n_hit", "item_ids") == [
        (14, 13, ["10", "9"]),
        (9, 0, []),
        (9, 0, []),
        (5, 2, ["2"]),
        (5, 2, ["2"]),
        (200_010, 10, ["10"]),
        (0, 0, []),
        (0, 0, []),
        (1, 1, []),
    ]


def test_removes_benchmark_passages_and_drops_heavily_contaminated_documents(spark):
    passage, clean_text = " ".join(QUESTION), prose(2)
    docs_df = create_documents_df(
        spark, [f"é😀 {passage}. {clean_text}", f"See {passage}", clean_text, None]
    )
    cleaned_df = decontaminate(docs_df, create_df(spark, [(1, passage)], ITEM_SCHEMA))
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(0, f"é😀 […]. {clean_text}"), (2, clean_text), (3, None)],
    )


def test_reports_short_match_that_meets_item_coverage_threshold(spark):
    docs_df = create_documents_df(spark, ["x b c d y", "x b c y"])
    items = [(1, "a b c d e f")]
    result_df = find_contamination(
        docs_df,
        create_df(spark, items, ITEM_SCHEMA),
        MatchThresholds(item_coverage=0.5),
    )
    assert collect_sorted_by_id(result_df, "leaks") == [[{"start": 2, "end": 7}], []]


def test_empty_inputs_return_no_matches(spark):
    no_items_df = create_df(spark, [], ITEM_SCHEMA)
    one_item_df = create_df(spark, [(1, "a")], ITEM_SCHEMA)
    result_df = find_contamination(create_documents_df(spark, ["a b"]), no_items_df)
    assert collect_sorted_by_id(result_df, "n_words", "n_hit") == [(2, 0)]
    assert decontaminate(create_documents_df(spark, []), one_item_df).isEmpty()
    assert find_contamination(
        create_documents_df(spark, []),
        one_item_df.union(one_item_df),
        automaton_bytes=1,
    ).isEmpty()
