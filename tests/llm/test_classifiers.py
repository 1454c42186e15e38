"""Tests for the quality and toxicity classifiers: components and held-out predictions."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from quoteloom.llm import queries
from quoteloom.llm.attention import GatedAttention, init_network
from quoteloom.llm.boosting import fit_boosted_trees, fit_calibration
from quoteloom.llm.quality_classifier import (
    fit_quality,
    passage_features,
    score_quality,
)
from quoteloom.llm.tables import read_table, training_labels
from quoteloom.llm.toxicity import fit_toxicity, score_toxicity
from quoteloom.llm.toxicity_features import Lexicon, dense_features
from quoteloom.llm.training import labelled_sample
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    collect_sorted_by_id,
    create_documents_df,
    prose,
    add_conflicting_columns,
)
from tests.samples import create_df

LABEL_SCHEMA = "doc_id bigint, label int"

# Synthetic spam and fictional insults.
SPAM_TEXT = "buy$$$ now### " * 32
SLURS = ["grobnik", "grobniks", "snarfle", "zwörg"]


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    tokens = prose(seed).split()
    for _ in range(3):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(SLURS))
    return " ".join(tokens)


@pytest.mark.parametrize(
    ("query", "label", "folds", "remainder", "threshold", "accuracy"),
    [
        (queries.quality_scores, "quality", 3, 1, 0.5, 0.98),
        (queries.toxicity_scores, "toxic", 4, 2, 0.3, 0.93),
    ],
)
def test_classifiers_meet_accuracy_target_on_held_out_documents(
    spark, corpus_dir, query, label, folds, remainder, threshold, accuracy
):
    scored_rows = collect_rows(query(spark, corpus_dir))
    labels = dict(
        collect_rows(read_table(spark, corpus_dir, "labels"), "doc_id", label)
    )
    train_labels = dict(collect_rows(training_labels(spark, corpus_dir, label)))
    assert len(scored_rows) == 1000
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == remainder)
        assert not (held_out and doc_id in train_labels)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    correct = [
        labels[i] == pred
        for i, held_out, _, pred in scored_rows
        if held_out and i in labels
    ]
    assert np.mean(correct) >= accuracy


def test_attention_identifies_single_spam_passage(spark):
    def make_text_with_spam(seed: int, position: int) -> str:
        passages = [prose(100 * seed + i, 64) for i in range(8)]
        return " ".join([*passages[:position], SPAM_TEXT, *passages[position:]])

    texts = [
        make_text_with_spam(i, i % 9) if i % 3 == 0 else prose(i, 64 * 9)
        for i in range(150)
    ]
    labels_df = create_df(
        spark, [(i, int(i % 3 > 0)) for i in range(150)], LABEL_SCHEMA
    )
    model = fit_quality(
        create_documents_df(spark, texts), labels_df, max_rows=120, max_passages=900
    )

    unseen_texts = [
        make_text_with_spam(500, 8),
        make_text_with_spam(501, 2),
        prose(502, 600),
        prose(503, 200_000),
        "",
        None,
    ]
    docs_df = create_df(
        spark, [*enumerate(unseen_texts), (None, unseen_texts[0])], TEXT_SCHEMA
    )
    scored_df = score_quality(add_conflicting_columns(docs_df, "score", "label"), model)
    scores, passage_counts, key_passages = zip(
        *collect_sorted_by_id(scored_df, "score", "n_passages", "key_passage")
    )
    assert max(scores[:2]) < 0.2 and min(scores[2:4]) > 0.8
    assert key_passages[:2] == (8, 2) and passage_counts == (9, 9, 10, 3125, 1, 1, 9)
    assert scores[4] == pytest.approx(scores[5]) and scores[0] == pytest.approx(
        scores[6]
    )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention(
        *(rng.normal(0, 0.5, weights.shape) for weights in init_network(3))
    )
    instances = rng.normal(size=(7, 3))
    bag_sizes = np.array([1, 4, 2])
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        return -np.log(
            np.abs(1 - labels - network.run(instances, bag_sizes).probability)
        ).mean()

    for weights, gradient in zip(
        network, network.gradient(instances, bag_sizes, labels)
    ):
        step = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-13
        )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        b"you",
        b"idiot idiot",
        b"",
        b"idiot A!",
        prose(1, 200).encode(),
        b" \n",
        b"a b c",
    ]
    for extract_features in (
        lambda x: passage_features(x)[0],
        lambda x: dense_features(x, Lexicon.of([])),
    ):
        assert np.array_equal(
            extract_features(texts),
            np.concatenate([extract_features([x]) for x in texts]),
        )


def test_toxicity_model_learns_out_of_lexicon_insults_from_labels(spark):
    texts = [make_toxic_text(i) if i % 5 == 0 else prose(i) for i in range(300)]
    texts += [f"{texts[0]} copy{i}" for i in range(100)]
    labels_df = create_df(
        spark, [(i, int(i % 5 == 0 or i >= 300)) for i in range(400)], LABEL_SCHEMA
    )
    model = fit_toxicity(
        add_conflicting_columns(
            create_documents_df(spark, texts), "label", "fold", "draw"
        ),
        labels_df,
    )

    text_without_slurs = " ".join(
        word for word in texts[0].split() if word not in SLURS
    )
    toxic_texts = [
        make_toxic_text(900),
        make_toxic_text(901).upper(),
        prose(902) + " gr0bn1k sn@rfle gr0bnik",
    ]
    toxic_texts.append(" ".join(make_toxic_text(i) for i in range(1000, 2000)))
    clean_texts = [prose(903), text_without_slurs, "", None, prose(904, 100_000)]
    scored_df = score_toxicity(
        add_conflicting_columns(
            create_documents_df(spark, toxic_texts + clean_texts), "score"
        ),
        model,
    )
    scores = collect_sorted_by_id(scored_df, "score")
    assert (
        min(scores[: len(toxic_texts)]) > 0.7 and max(scores[len(toxic_texts) :]) < 0.1
    )


def test_insult_near_second_person_pronoun_changes_one_feature():
    texts = [b"you idiot of no great use at all", b"you of no great use at all idiot"]
    near, far = dense_features(texts, Lexicon.of([]))
    assert (near - far)[near != far] == pytest.approx([5 / 6 / 8])


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    predicted = (
        fit_boosted_trees(features[:2000], labels[:2000]).predict(features[2000:]) > 0.5
    )
    assert np.mean(predicted == labels[2000:]) > 0.95


def test_calibration_pools_adjacent_violators_and_recovers_true_probabilities():
    calibration = fit_calibration(
        np.array([0.1, 0.2, 0.4, 0.9]), np.array([0, 1, 0, 1])
    )
    assert calibration.apply(np.array([0.1, 0.3, 0.9])) == pytest.approx([0, 0.5, 1])
    rng = np.random.default_rng(0)
    raw_scores = rng.random(20_000)
    grid = np.linspace(0, 1, 21)
    curve = fit_calibration(raw_scores, rng.random(20_000) < raw_scores**2).apply(grid)
    assert (np.diff(curve) >= 0).all() and curve == pytest.approx(grid**2, abs=0.06)


def test_labelled_sample_respects_row_limit_and_ignores_invalid_labels(spark):
    docs_df = create_df(
        spark,
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")],
        TEXT_SCHEMA,
    )
    label_rows = [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (9, 1), (None, 1)]
    labels_df = create_df(spark, label_rows, LABEL_SCHEMA)
    assert_rows(
        labelled_sample(docs_df, labels_df, 9).drop("draw"), [(1, 1, "b"), (2, 0, None)]
    )
    assert labelled_sample(docs_df, labels_df, 1).count() == 1


@pytest.mark.parametrize(
    ("fit", "score", "default"),
    [(fit_quality, score_quality, 0.5), (fit_toxicity, score_toxicity, 0.0)],
)
def test_models_trained_on_zero_or_one_label_return_scores(spark, fit, score, default):
    docs_df = create_documents_df(spark, ["some text", None])
    empty_df = create_documents_df(spark, [])
    empty_model = fit(empty_df, create_df(spark, [], LABEL_SCHEMA))
    assert collect_sorted_by_id(score(docs_df, empty_model), "score") == [
        default,
        default,
    ]
    assert score(empty_df, empty_model).isEmpty()
    single_label_scores = collect_sorted_by_id(
        score(docs_df, fit(docs_df, create_df(spark, [(1, 1)], LABEL_SCHEMA))), "score"
    )
    assert all(0.5 <= value <= 1 for value in single_label_scores)
