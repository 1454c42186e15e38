"""Quality rules combined by weak supervision, using only built-in Spark functions.

Each rule votes good or bad, or abstains. Expectation-maximisation estimates from the votes alone
how each rule behaves on good and on bad documents, as in Dawid and Skene (1979). A document is
then scored by its posterior probability of being good, so one unreliable rule cannot reject it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.frames import let, text_or_empty, with_struct_fields
from quoteloom.session import materialize

BAD, ABSTAIN, GOOD = 0, 1, 2

# Hard limits: documents that are too short or too repetitive fail regardless of the votes.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the be to of and that have with in is it for a as
    der die das und ist nicht mit ein eine zu den von
    le la les et des un une est pour dans que de
    el los las y en por con para del se
""".split()


class Rule(NamedTuple):
    """Two SQL conditions on the ``text_measures``. If neither holds, the rule abstains."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    Rule(
        "non_letters",
        "n_non_letters > 0.12 * word_chars",
        "n_non_letters < 0.08 * word_chars",
    ),
    Rule(
        "letterless_words",
        "n_letterless > 0.2 * n_words",
        "n_letterless < 0.05 * n_words",
    ),
    Rule("capitals", "n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"),
    Rule("outcries", "n_outcries > 0.2 * n_words", "n_outcries < 0.02 * n_words"),
    Rule("stop_words", "n_stop_words < 2 AND n_words >= 20", "n_stop_words >= 4"),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars > 4 * n_words AND word_chars < 8 * n_words",
    ),
    Rule(
        "variety", "n_distinct < pow(n_words, 0.75)", "n_distinct > pow(n_words, 0.87)"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
)

# There are at most 3 ** n_rules distinct vote vectors; only their counts reach the driver.
MAX_RULES = 12

# Prior vote probabilities (bad, abstain, good) for a bad and for a good document. The prior has
# a pseudocount of a few documents, which prevents label switching between the two classes.
_PRIOR_VOTE_PROBABILITIES = ((0.4, 0.2, 0.4), (0.02, 0.18, 0.8))
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_PSEUDOCOUNT = 10
_MAX_STEPS, _TOLERANCE = 500, 1e-9

VoteVector = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and the vote probabilities ``chances[rule][is_good][vote]``."""

    good_share: float
    chances: Sequence[Sequence[Sequence[float]]]

    def evidence(self, rule_idx: int) -> list[float]:
        """Return the log-likelihood ratio (good over bad) of each vote the rule can cast."""
        return [
            math.log(p_good / p_bad) for p_bad, p_good in zip(*self.chances[rule_idx])
        ]

    def posterior(self, votes: VoteVector) -> float:
        odds = self.good_share / (1 - self.good_share)
        for (bad_probs, good_probs), vote in zip(self.chances, votes):
            odds *= good_probs[vote] / bad_probs[vote]
        return odds / (1 + odds)

    def accuracy(self, rule_idx: int) -> float:
        """Return the probability that the rule is correct when it does not abstain."""
        bad_probs, good_probs = self.chances[rule_idx]
        p_correct = (
            self.good_share * good_probs[GOOD] + (1 - self.good_share) * bad_probs[BAD]
        )
        p_incorrect = (
            self.good_share * good_probs[BAD] + (1 - self.good_share) * bad_probs[GOOD]
        )
        return p_correct / (p_correct + p_incorrect)


def judge_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Return a quality verdict per row of ``docs`` and the label model fitted to all their votes.

    The columns are ``doc_id``, the ``text_measures``, ``objections`` (the rules that voted bad),
    ``quality`` (the posterior), ``base_failed`` and ``kept``. The threshold is inclusive.

    A null text has no words and fails the length check. Texts are never truncated. Duplicate rows
    and rows with a null id are included in both fitting and output. Other columns are ignored.
    Empty input returns no rows and the prior model.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give from 1 to {MAX_RULES} rules")
    metrics = with_struct_fields(
        docs.select("doc_id", "text"), text_measures(text_or_empty())
    )
    rule_votes = F.array(*(rule.vote() for rule in rules))
    doc_votes = materialize(
        metrics.drop("text").withColumn("ballot", rule_votes), "votes"
    )
    counts = doc_votes.groupBy("ballot").count().collect()
    model = fit_label_model(
        {tuple(votes): count for votes, count in sorted(counts)}, len(rules)
    )

    votes = F.col("ballot")
    prior = math.log(model.good_share / (1 - model.good_share))
    log_odds = sum(
        (F.lit(model.evidence(i))[votes[i]] for i in range(len(rules))), F.lit(prior)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    scored = doc_votes.withColumns(
        {
            "objections": F.filter(
                F.lit([r.name for r in rules]), lambda _, i: votes[i] == BAD
            ),
            "quality": 1 / (1 + F.exp(-log_odds)),
            "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
        }
    )
    should_keep = ~F.col("base_failed") & (F.col("quality") >= threshold)
    return scored.drop("ballot").withColumn("kept", should_keep), model


def fit_label_model(counts: dict[VoteVector, int], n_rules: int) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote vector."""
    model = LabelModel(_PRIOR_GOOD_SHARE, [_PRIOR_VOTE_PROBABILITIES] * n_rules)
    posteriors = [model.posterior(votes) for votes in counts]
    for _ in range(_MAX_STEPS):
        model = _maximisation_step(counts, posteriors, n_rules)
        prev_posteriors, posteriors = posteriors, [
            model.posterior(votes) for votes in counts
        ]
        if all(
            abs(old - new) < _TOLERANCE for old, new in zip(prev_posteriors, posteriors)
        ):
            break
    return model


def text_measures(text: Column) -> Column:
    """Return a struct of the text metrics used by the rules. Words split on ASCII whitespace."""

    def build_metrics(words: Column, lines: Column, special_chars: Column) -> Column:
        def count_chars(char_class: str) -> Column:
            return F.length(F.regexp_replace(special_chars, f"[^{char_class}]+", ""))

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_lines": F.size(lines),
            "n_distinct": F.size(F.array_distinct(words)),
            "n_stop_words": F.size(F.array_intersect(words, F.lit(STOP_WORDS))),
            "n_letterless": F.regexp_count(text, F.lit(r"(?<!\S)[^\p{L}\s]++(?!\S)")),
            "n_non_letters": F.length(special_chars) - count_chars(r"\p{L}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_outcries": count_chars("!?"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parts = F.struct(
        F.array_remove(F.split(text, r"\s"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        F.regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "").alias("marks"),
    )
    return let(
        parts, lambda parsed: build_metrics(parsed.words, parsed.lines, parsed.marks)
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is suffixed with its position; sorting then makes equal trigrams adjacent.
    """

    def filter_repeated(sorted_entries: Column) -> Column:
        return let(
            F.transform(sorted_entries, lambda entry: F.substring_index(entry, " ", 3)),
            lambda trigrams: F.filter(
                sorted_entries,
                lambda _, i: (trigrams[i] == F.get(trigrams, i - 1))
                | (trigrams[i] == F.get(trigrams, i + 1)),
            ),
        )

    indexed_trigrams = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.concat_ws(
            " ", word, words[i + 1], words[i + 2], i.cast("string")
        ),
    )
    starts = F.transform(
        let(F.sort_array(indexed_trigrams), filter_repeated),
        lambda entry: F.substring_index(entry, " ", -1).cast("int"),
    )
    positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.size(F.array_distinct(positions))


def _maximisation_step(
    counts: dict[VoteVector, int], posteriors: list[float], n_rules: int
) -> LabelModel:
    """Re-estimate the model from posterior-weighted vote counts (the M-step)."""
    expected_counts = [
        [
            [_PRIOR_PSEUDOCOUNT * prob for prob in probs]
            for probs in _PRIOR_VOTE_PROBABILITIES
        ]
        for _ in range(n_rules)
    ]
    expected_good = _PRIOR_PSEUDOCOUNT * _PRIOR_GOOD_SHARE
    for (votes, count), posterior in zip(counts.items(), posteriors):
        expected_good += count * posterior
        for (bad_counts, good_counts), vote in zip(expected_counts, votes):
            bad_counts[vote] += count * (1 - posterior)
            good_counts[vote] += count * posterior
    vote_probs = [
        [[n / sum(row) for n in row] for row in matrix] for matrix in expected_counts
    ]
    return LabelModel(
        expected_good / (_PRIOR_PSEUDOCOUNT + sum(counts.values())), vote_probs
    )
