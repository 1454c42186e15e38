"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The features use a fixed word list and a lexicon mined from the labelled documents, so the model
learns abusive terms in any language they contain. Training is cross-fitted to avoid label leakage:
a document's features and calibration point come from a lexicon and trees fitted on other folds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.llm.boosting import (
    BoostedTrees,
    Calibration,
    fit_boosted_trees,
    fit_calibration,
)
from quoteloom.llm.minhash import MinHash
from quoteloom.llm.toxicity_features import (
    STRENGTHS,
    Lexicon,
    dense_features,
    text_terms,
)
from quoteloom.llm.training import MAX_TRAINING_ROWS, labelled_sample
from quoteloom.llm.words import apply_text_udf
from quoteloom.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

MAX_TERMS = 50_000
_FOLDS = 5

# Pseudocount of non-toxic occurrences added to each term, which down-weights rare terms.
_UNCERTAINTY_PENALTY = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A mined lexicon, one tree ensemble per fold, and the calibration of their mean prediction."""

    lexicon: Lexicon
    ensembles: list[BoostedTrees]
    calibration: Calibration

    def score(self, texts: list[bytes]) -> np.ndarray:
        features = dense_features(texts, self.lexicon)
        probs = sum(trees.predict(features) for trees in self.ensembles) / len(
            self.ensembles
        )
        return self.calibration.apply(probs)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model using only the texts and ``labels`` (``doc_id``, ``label``: 1 toxic, 0 clean).

    The model is fitted on a deduplicated sample of at most ``max_rows`` documents and keeps the
    ``max_terms`` strongest terms. If there are no labelled documents, every score is 0.
    """
    sample = _deduplicate_sample(
        materialize(labelled_sample(docs, labels, max_rows), "labelled")
    )
    sample = sample.withColumn("fold", F.pmod("draw", F.lit(_FOLDS)))
    *fold_lexicons, lexicon = _build_fold_lexicons(sample, max_terms)
    fold_dfs = (
        _extract_fold_features(sample, fold, lex)
        for fold, lex in enumerate(fold_lexicons)
    )
    table = reduce(DataFrame.union, fold_dfs).toArrow().sort_by("draw")
    if not table.num_rows:
        return ToxicityModel(
            lexicon, [BoostedTrees(-np.inf, [])], Calibration([0, 1], [0, 1])
        )

    features = np.stack(table["features"].to_numpy())
    targets = table["label"].to_numpy()
    folds = table["fold"].to_numpy()
    ensembles = []
    out_of_fold_probs = np.zeros(len(targets))
    for fold in range(_FOLDS):
        ensembles.append(
            fit_boosted_trees(features[folds != fold], targets[folds != fold])
        )
        out_of_fold_probs[folds == fold] = ensembles[-1].predict(
            features[folds == fold]
        )
    return ToxicityModel(
        lexicon, ensembles, fit_calibration(out_of_fold_probs, targets)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Append ``score``, the calibrated probability that ``text`` is toxic.

    Text is never truncated. Null text is scored as an empty string, whose features are all 0. Rows
    are scored independently, so duplicates are preserved and empty input gives empty output.
    """
    return docs.drop("score").withColumn("score", apply_text_udf(model.score, "double"))


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop documents that share a label and a MinHash value with one that has a lower ``draw``.

    Many near-duplicates of one toxic text would make all its harmless words look toxic.
    """
    minhash = MinHash(hashes=4)
    signature = apply_text_udf(
        lambda texts: minhash.signatures(minhash.shingle_sets(texts)).tolist(),
        "array<bigint>",
    )
    min_draw = F.min("draw").over(Window.partitionBy("label", "pos", "col"))
    exploded = sample.select("draw", "label", F.posexplode(signature)).withColumn(
        "first", min_draw
    )
    duplicates = materialize(
        exploded.filter("draw > first").select("draw"), "labelled-copies"
    )
    return sample.join(F.broadcast(duplicates), "draw", "left_anti")


def _build_fold_lexicons(sample: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by one built from all folds."""
    terms = sample.select(
        "fold",
        "label",
        F.explode(apply_text_udf(text_terms, "array<bigint>")).alias("term"),
    )
    out_of_fold = [F.col("fold") != fold for fold in range(_FOLDS + 1)]
    toxic_ratios = [
        F.count_if(x & (F.col("label") == 1)) / (F.count_if(x) + _UNCERTAINTY_PENALTY)
        for x in out_of_fold
    ]
    top_terms = (
        terms.groupBy("term")
        .agg(F.array(*toxic_ratios).alias("strengths"))
        .filter(F.array_max("strengths") >= STRENGTHS[0])
        .orderBy(F.array_max("strengths").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    hashes = np.array([row.term for row in top_terms], np.int64).view("u8")
    strengths = np.reshape([row.strengths for row in top_terms], (-1, _FOLDS + 1))
    return [Lexicon(hashes, fold_strengths) for fold_strengths in strengths.T]


def _extract_fold_features(sample: DataFrame, fold: int, lexicon: Lexicon) -> DataFrame:
    features = apply_text_udf(
        lambda texts: list(dense_features(texts, lexicon)), "array<double>"
    )
    return sample.filter(F.col("fold") == fold).select(
        "draw", "fold", "label", features.alias("features")
    )
