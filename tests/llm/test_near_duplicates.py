"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from quoteloom.llm import near_duplicates, queries
from quoteloom.llm.minhash import MinHash, count_shared_minhashes
from quoteloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.compare import assert_rows, assert_same
from tests.llm.corpus import (
    TEXT_SCHEMA,
    create_documents_df,
    run_reference_sql,
    add_conflicting_columns,
    words,
)
from tests.samples import create_df


def cluster_by_brute_force(texts: list[str | None], shingle_size: int) -> list[tuple]:
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized_texts
    ]
    roots = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
    return [(i, len(shingles[i]), root, i == root) for i, root in enumerate(roots)]


def make_near_duplicate_texts() -> list[str | None]:
    """Build duplicates, an overlapping chain, and variants above and below the Jaccard threshold."""
    rng = random.Random(0)

    def mutate(base: list[str], n_edits: int) -> str:
        positions = rng.sample(range(len(base)), n_edits)
        return " ".join(
            f"new{rng.random()}" if i in positions else w for i, w in enumerate(base)
        )

    base = words(1, 150)
    chain = words(2, 400)
    passage = words(3, 80)
    variant = mutate(base, 6).split()
    texts = [mutate(base, rng.randint(0, 5)) for _ in range(120)]
    texts += [mutate(variant, rng.randint(0, 3)) for _ in range(40)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    texts += [" ".join(passage + words(100 + i, rng.randint(3, 60))) for i in range(60)]
    texts += [None, "", " \n\t", "Two words", "two\x0bWORDS ", "two", "É a", "é a"]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "j k l m n o p",
        "j k l m n o p q",
    ]
    texts += [" ".join(words(4, 120_000)), " ".join(words(4, 119_000))]
    rng.shuffle(texts)
    return texts


def test_groups_spanning_multiple_blocks_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts), "component", "kept", "bucket", "n_shingles"
    )
    assert_rows(
        near_duplicate_groups(docs_df, block_load=12_000),
        cluster_by_brute_force(texts, 5),
    )


def test_skips_cross_block_comparison_for_pages_sharing_only_a_template(spark):
    template = words(1, 104)
    suffix_lengths = [60] * 150 + [18] * 150 + [25, 26, 0]
    texts = [
        " ".join(template + words(100 + i, n_words))
        for i, n_words in enumerate(suffix_lengths)
    ]
    for pages in (texts, texts[:-1]):
        with patch.object(
            near_duplicates, "_roots", wraps=near_duplicates._roots
        ) as roots_spy:
            groups_df = near_duplicate_groups(
                create_documents_df(spark, pages), block_load=3_000
            )
        assert_rows(groups_df, cluster_by_brute_force(pages, 5))
        block_assignments_df = roots_spy.call_args_list[1].args[0]
        assert block_assignments_df.count() < len(pages)


def test_sample_corpus_groups_match_reference_sql(spark, corpus_dir):
    assert_same(
        queries.near_duplicates(spark, corpus_dir),
        run_reference_sql(corpus_dir, "near_duplicates"),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(words(1, 100))
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (7, None),
        (8, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(create_df(spark, rows, TEXT_SCHEMA), "kept")
    )
    assert_rows(
        deduplicated_df,
        [(2, f"{text} more", "clash"), (7, None, "clash"), (8, None, "clash")],
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_signature_agreement_approximates_jaccard_similarity():
    minhash, estimates = MinHash(shingle_words=1), []
    for seed in range(200):
        tokens = [f"{seed}-{i}".encode() for i in range(100)]
        shingles = minhash.shingle_sets(
            [b" ".join(tokens[:90]), b" ".join(tokens[10:])]
        )
        left, right = minhash.signatures(shingles)
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) == pytest.approx((0.8 * 0.2 / 160) ** 0.5, rel=0.2)
    assert min(estimates) * 160 >= minhash.least_agreement


@pytest.mark.parametrize("rows", [1, 2, 30])
def test_shared_minhash_counts_match_brute_force(rows):
    signatures = np.random.default_rng(rows).integers(0, 40, (rows, 160), np.uint32)
    match_counts = (signatures[:, None] == signatures).sum(axis=1)
    assert np.array_equal(
        count_shared_minhashes(signatures), (match_counts > 1).sum(axis=1)
    )


def test_lsh_band_size_is_derived_from_threshold():
    assert [MinHash(percent=percent).band_rows for percent in (50, 80, 100)] == [
        2,
        5,
        160,
    ]
    with pytest.raises(ValueError):
        MinHash(percent=0)
