"""A multiple-instance quality classifier that learns passage weights from document labels.

A document is a bag of passages that cover all its words. Each passage has character, repetition
and hashed-word features, and a gated attention network weights the passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.attention import GatedAttention, train, init_network
from quoteloom.llm.frames import with_struct_fields
from quoteloom.llm.training import MAX_TRAINING_ROWS, labelled_sample
from quoteloom.llm.words import (
    TokenizedTexts,
    byte_classes,
    group_indices,
    apply_text_udf,
    ngram_hashes,
)
from quoteloom.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

PASSAGE_WORDS = 64
MAX_TRAINING_PASSAGES = 150_000

# Uppercase letters, digits, full stops, ",;:", "!?", newlines, non-ASCII characters, other symbols.
_CHARACTER_CLASSES = byte_classes(
    rb"[A-Z]",
    rb"[0-9]",
    rb"\.",
    rb"[,;:]",
    rb"[!?]",
    rb"\n",
    rb"[\xC0-\xFF]",
    rb"[!-`{-~]",
)
_WORD_BUCKETS = 32
_WORD_FEATURES = 7
_NUM_FEATURES = max(_CHARACTER_CLASSES) + _WORD_FEATURES + _WORD_BUCKETS

# Added to each standard deviation so that scaling does not amplify near-constant features.
_MIN_FEATURE_SCALE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Standardisation parameters for the passage features, and the network that scores them."""

    centre: np.ndarray
    spread: np.ndarray
    network: GatedAttention

    def judge(self, texts: list[bytes]) -> list[tuple]:
        features, bag_sizes = passage_features(texts)
        output = self.network.run((features - self.centre) / self.spread, bag_sizes)
        bag_weights = np.split(output.attention, np.cumsum(bag_sizes)[:-1])
        return list(
            zip(output.probability, bag_sizes, (w.argmax() for w in bag_weights))
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_passages: int = MAX_TRAINING_PASSAGES,
) -> QualityModel:
    """Fit a model using only the texts and ``labels`` (``doc_id``, ``label``: 1 good, 0 bad).

    Training uses a sample of at most ``max_rows`` whole documents, with at most ``max_passages``
    passages in total. If there are no labelled documents, every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, max_rows)
    encoded = sample.select(
        "draw", "label", apply_text_udf(_serialise_features, "binary").alias("bag")
    )
    train_table = (
        _limit_passages(materialize(encoded, "passages"), max_passages)
        .toArrow()
        .sort_by("draw")
    )
    if not train_table.num_rows:
        return QualityModel(
            np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES), init_network(_NUM_FEATURES)
        )
    bags = [
        np.frombuffer(bag.as_buffer(), np.float32).reshape(-1, _NUM_FEATURES)
        for bag in train_table["bag"]
    ]
    passages = np.concatenate(bags)
    mean = passages.mean(axis=0)
    scale = passages.std(axis=0) + _MIN_FEATURE_SCALE
    network = train(
        [(bag - mean) / scale for bag in bags], train_table["label"].to_numpy()
    )
    return QualityModel(mean, scale, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Append ``score`` (the probability of being good), ``n_passages`` and ``key_passage``.

    ``key_passage`` is the zero-based index of the passage with the highest attention weight; ties
    go to the first. Texts are never truncated. A null or empty text is one empty passage. Rows are
    scored independently, so duplicates are preserved. Empty input returns an empty result.
    """
    schema = "score double, n_passages bigint, key_passage bigint"
    return with_struct_fields(docs, apply_text_udf(model.judge, schema))


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages; return their feature rows and each text's passage count."""
    words = TokenizedTexts(texts)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_idx = group_indices(bag_sizes)
    passage_idx = (
        np.arange(len(text_idx)) - (np.cumsum(bag_sizes) - bag_sizes)[text_idx]
    )
    first_word = (
        words.first[text_idx]
        + passage_idx * words.counts[text_idx] // bag_sizes[text_idx]
    )
    word_counts = np.diff(first_word, append=len(words.starts))

    bounds = np.append(words.bounds[text_idx], words.bounds[-1])
    bounds[:-1][passage_idx > 0] = words.starts[first_word[passage_idx > 0]]
    totals = np.column_stack(
        [
            words.class_counts(_CHARACTER_CLASSES, bounds),
            _word_totals(words, word_counts),
        ]
    )
    rates = totals / np.maximum(word_counts, 1)[:, None]
    return np.log1p(np.column_stack([word_counts, rates]).astype(np.float32)), bag_sizes


def _word_totals(words: TokenizedTexts, word_counts: np.ndarray) -> np.ndarray:
    """Return word-level feature counts for each passage.

    The columns are total word length, short words, long words, consecutive repeats, repeated
    words, repeated bigrams, and the number of words in each hash bucket.
    """
    hashes = words.hashes()
    passage_ids = group_indices(word_counts)
    n_passages = len(word_counts)
    same_passage = passage_ids[1:] == passage_ids[:-1]

    def count_by_passage(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids, minlength=n_passages)

    def count_repeats(values: np.ndarray, ids: np.ndarray) -> np.ndarray:
        keys = np.sort(ids << 32 | (values >> np.uint64(32)).view("i8"))
        return count_by_passage(keys[1:][keys[1:] == keys[:-1]] >> 32)

    buckets = passage_ids * _WORD_BUCKETS + (hashes.view("i8") & _WORD_BUCKETS - 1)
    return np.column_stack(
        [
            np.bincount(passage_ids, words.lengths, n_passages),
            count_by_passage(passage_ids[words.lengths <= 3]),
            count_by_passage(passage_ids[words.lengths > 15]),
            count_by_passage(
                passage_ids[1:][same_passage & (hashes[1:] == hashes[:-1])]
            ),
            count_repeats(hashes, passage_ids),
            count_repeats(
                ngram_hashes(hashes, 2)[same_passage], passage_ids[1:][same_passage]
            ),
            np.bincount(buckets, minlength=n_passages * _WORD_BUCKETS).reshape(
                n_passages, -1
            ),
        ]
    )


def _serialise_features(texts: list[bytes]) -> list[bytes]:
    features, bag_sizes = passage_features(texts)
    return [bag.tobytes() for bag in np.split(features, np.cumsum(bag_sizes)[:-1])]


def _limit_passages(bags: DataFrame, max_passages: int) -> DataFrame:
    """Return the first bags in ``draw`` order, up to a total of ``max_passages`` passages."""
    n_passages = F.length("bag") / (4 * _NUM_FEATURES)
    eligible = bags.filter(n_passages <= max_passages)
    sizes = (
        eligible.select("draw", n_passages.alias("passages")).toArrow().sort_by("draw")
    )
    selected = sizes["draw"].to_numpy()[
        np.cumsum(sizes["passages"].to_numpy()) <= max_passages
    ]
    return (
        eligible.filter(F.col("draw") <= int(selected[-1]))
        if len(selected)
        else eligible
    )
