"""Detect and remove benchmark contamination in training texts.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Each text is
streamed through a suffix automaton of the benchmark items in a single pass, without a shuffle. A
benchmark sharded across several automata needs one extra pass in total, which prefilters the
candidate texts for the remaining shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, chain, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.automaton import SuffixAutomaton
from quoteloom.llm.frames import text_or_empty, with_struct_fields, with_lookup
from quoteloom.llm.spans import total_span_length, merge_spans, replace_spans
from quoteloom.llm.window_filter import WindowBloomFilter
from quoteloom.llm.words import (
    ALPHANUMERIC,
    HashIndex,
    TokenizedTexts,
    distinct,
    apply_text_udf,
)
from quoteloom.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# An automaton uses about 100 times as much memory as the text of its items.
MAX_AUTOMATON_BYTES = 2_000_000

# The Bloom filter for the remaining shards is sized to match the benchmark, up to this limit.
MAX_FILTER_BYTES = 128_000_000

# The ellipsis is tokenised as a word, so the words around a removed span cannot form a new match.
ELISION_MARKER = "[…]"

_SPAN_TYPE = "struct<first_word bigint, end_word bigint, start bigint, end bigint>"
_MATCH_SCHEMA = f"n_words bigint, spans array<{_SPAN_TYPE}>, item_ids array<string>"


@dataclass(frozen=True)
class MatchThresholds:
    """Minimum match length: ``words`` words or ``item_coverage`` of the item, whichever is less."""

    words: int = 10
    item_coverage: float = 1.0

    def window(self, n_item_words: int) -> int:
        return max(min(self.words, math.ceil(self.item_coverage * n_item_words)), 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
    filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add columns describing the overlap between ``text`` and ``benchmark`` (``item_id``, ``text``).

    The columns are ``n_words``; ``n_hit``, the number of words in matches that meet ``thresholds``;
    ``item_ids``, sorted as strings; and ``leaks``, disjoint spans as zero-based code point offsets.
    A benchmark larger than ``automaton_bytes`` is sharded and prefiltered with a Bloom filter of at
    most ``filter_bytes``. Both sizes affect performance only, not the result.

    Null text in either input has no words and matches nothing. Long texts are not truncated.
    Duplicate documents are preserved and duplicate items are listed once. Items with a null ID
    count towards ``n_hit`` but are not listed. An empty benchmark yields no matches, and empty
    input gives an empty result.
    """
    matchers = (
        _Matcher(items, thresholds)
        for items in _shard_benchmark(benchmark, automaton_bytes)
    )
    matches = F.array(apply_text_udf(next(matchers).match, _MATCH_SCHEMA))
    if second_matcher := next(matchers, None):
        is_candidate = _build_prefilter(benchmark, thresholds, filter_bytes)
        docs = _with_matches(
            docs.drop("leaks"), is_candidate, chain([second_matcher], matchers)
        )
        matches = F.concat(matches, F.coalesce("leaks", F.array()))

    leaks = F.col("leaks")
    spans = F.flatten(leaks.spans)
    summary = F.struct(
        leaks[0].n_words.alias("n_words"),
        total_span_length(merge_spans(spans, "first_word", "end_word")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(leaks.item_ids))).alias("item_ids"),
        merge_spans(spans).alias("leaks"),
    )
    return with_struct_fields(
        with_struct_fields(docs, F.struct(matches.alias("leaks"))), summary
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    max_coverage: float = 0.5,
) -> DataFrame:
    """Run ``find_contamination`` and replace each leaked span in ``text`` with ``ELISION_MARKER``.

    A document is dropped if its fraction of matched words exceeds ``max_coverage``. Texts without
    leaks, including nulls, are left unchanged.
    """
    annotated_df = find_contamination(docs, benchmark, thresholds)
    filtered_df = annotated_df.filter(F.col("n_hit") <= max_coverage * F.col("n_words"))
    return filtered_df.withColumn(
        "text", replace_spans(F.col("text"), F.col("leaks"), ELISION_MARKER)
    )


class _Matcher:
    """Matches texts against one benchmark shard, using a vocabulary index to prune the search."""

    def __init__(
        self, items: list[tuple[str | None, bytes]], thresholds: MatchThresholds
    ) -> None:
        words = TokenizedTexts([text for _, text in items], ALPHANUMERIC)
        hashes = words.hashes()
        tokenized_items = [
            (item_id, hashes[start:end].tolist(), thresholds.window(end - start))
            for (item_id, _), (start, end) in zip(items, pairwise(words.first.tolist()))
            if end > start
        ]
        self._automaton = SuffixAutomaton(tokenized_items)
        self._vocabulary = HashIndex(distinct(hashes))
        self._shortest = min(
            (window_size for _, _, window_size in tokenized_items), default=1
        )

    def match(self, texts: list[bytes]) -> list[tuple]:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        hashes = words.hashes()
        candidate_positions = self._worth_streaming(hashes)
        text_boundaries = np.searchsorted(candidate_positions, words.first).tolist()
        results = []
        for index, (low, high) in enumerate(pairwise(text_boundaries)):
            positions = candidate_positions[low:high]
            spans, item_ids = self._automaton.search(hashes[positions].tolist())
            resolved_spans = _resolve_span_offsets(
                words, index, [(positions[a], positions[b - 1]) for a, b in spans]
            )
            results.append(
                (words.counts[index], resolved_spans, sorted(item_ids - {None}))
            )
        return results

    def _worth_streaming(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of in-vocabulary runs long enough to match, plus their terminators.

        An out-of-vocabulary word resets the automaton, so words between these runs are safe to skip.
        """
        oov_positions = np.flatnonzero(~self._vocabulary.may_hold(hashes))
        run_lengths = np.diff(oov_positions, prepend=-1, append=len(hashes))
        return np.flatnonzero(
            np.repeat(run_lengths > self._shortest, run_lengths)[: len(hashes)]
        )


def _resolve_span_offsets(
    words: TokenizedTexts, text_index: int, spans: list[tuple[int, int]]
) -> list[tuple]:
    """Convert (first word, last word) spans to word and code point offsets within their text."""
    byte_spans = (
        (words.starts[a], words.starts[b] + words.lengths[b]) for a, b in spans
    )
    segments = pairwise([words.bounds[text_index], *chain.from_iterable(byte_spans)])
    char_offsets = list(
        accumulate(len(words.data[a:b].decode(errors="replace")) for a, b in segments)
    )
    word_offset = words.first[text_index]
    return [
        (first - word_offset, last + 1 - word_offset, start, end)
        for (first, last), start, end in zip(
            spans, char_offsets[::2], char_offsets[1::2]
        )
    ]


def _shard_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield the items in one or more shards. Only a single-item shard can exceed ``max_bytes``."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().cast("binary")
    )
    shard, shard_bytes = [], 0
    for item_id, text in items_df.toLocalIterator():
        if shard and shard_bytes + len(text) > max_bytes:
            yield shard
            shard, shard_bytes = [], 0
        shard.append((item_id, bytes(text)))
        shard_bytes += len(text) + 1
    yield shard


def _build_prefilter(
    benchmark: DataFrame, thresholds: MatchThresholds, max_bytes: int
) -> Column:
    """Build a Bloom filter predicate that tests whether ``text`` contains a window of any item.

    It may give a few false positives, but no false negatives.
    """
    (benchmark_bytes,) = benchmark.select(
        F.sum(F.octet_length(text_or_empty()))
    ).first()
    bloom_filter = WindowBloomFilter(min(benchmark_bytes, max_bytes))
    for items in _shard_benchmark(benchmark, MAX_AUTOMATON_BYTES):
        bloom_filter.add([text for _, text in items], thresholds.window)
    return apply_text_udf(bloom_filter.passes, "boolean")


def _with_matches(
    docs: DataFrame, is_candidate: Column, matchers: Iterable[_Matcher]
) -> DataFrame:
    """Add ``leaks`` with each matcher's results. Only candidate rows are materialised and shuffled."""
    candidates_df = materialize(docs.filter(is_candidate), "suspect-rows")
    texts_df = materialize(candidates_df.select("text").distinct(), "suspect-texts")
    matches_df = reduce(
        DataFrame.union,
        (_materialize_matches(texts_df, matcher) for matcher in matchers),
    )
    lookup_df = matches_df.groupBy("digest").agg(F.collect_list("found"))
    annotated_df = with_lookup(candidates_df, "leaks", F.sha2("text", 256), lookup_df)
    return annotated_df.unionByName(
        docs.filter(~is_candidate), allowMissingColumns=True
    )


def _materialize_matches(texts_df: DataFrame, matcher: _Matcher) -> DataFrame:
    match_struct = F.struct(apply_text_udf(matcher.match, _MATCH_SCHEMA).alias("found"))
    matched_df = with_struct_fields(texts_df, match_struct).filter(
        F.size("found.spans") > 0
    )
    return materialize(
        matched_df.select(F.sha2("text", 256).alias("digest"), "found"), "leaks"
    )
