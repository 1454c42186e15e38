"""Dense feature extraction for toxicity scoring."""

from __future__ import annotations

import re

import numpy as np

from quoteloom.llm.words import (
    ALPHANUMERIC,
    HashIndex,
    TokenizedTexts,
    byte_classes,
    distinct,
)
from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Common insults and swear words in English, German, French and Spanish.
ABUSIVE_WORDS = """
    asshole bastard bitch bullshit crap cunt dickhead dumb dumbass fuck fucker fucking idiot idiots
    imbecile jerk loser losers moron morons prick scum scumbag shit slut stupid twat wanker whore
    arschloch depp dummkopf hurensohn miststück scheiße schlampe trottel vollidiot wichser
    abruti connard connasse crétin enculé imbécile merde putain salaud salope
    cabrón estúpido gilipollas idiota imbécil mierda pendejo puta
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON_WORDS = """
    you your yours yourself yourselves u ur
    du dich dir dein deine euch
    tu te toi ton ta tes vous votre
    tú ti tus usted ustedes vosotros
""".split()

# Words are looked up both in full and by byte prefix, so that inflected forms also match.
_STEM_BYTES = (5, 7)

# A term's strength is the smoothed fraction of its occurrences that are in toxic documents.
STRENGTHS = (0.5, 0.6, 0.7, 0.85)

_NEAR_WORDS, _BURST_WORDS = 5, 100

# Added to the word count in weighted densities to down-weight a single hit in a short text.
_DAMPING_WORDS = 100

# Digits and symbols substituted for letters inside a word, as in "1d10t".
_LEETSPEAK_PATTERN = re.compile(rb"[013457$@!*](?<!\s[@!*])(?=[013457$@!*]{0,2}[a-z])")
_LEETSPEAK_TO_LETTERS = bytes.maketrans(b"013457$@!", b"oieastsai")
_UNICODE_PUNCTUATION_PATTERN = re.compile(r"[\xa0-\xbf\u2000-\u206f]")

# Exclamation and question marks, other punctuation, symbols.
_PUNCTUATION_CLASSES = byte_classes(rb"[!?]", rb"[.,;:]", rb"[#*$%&@]")
_NON_UPPERCASE_BYTES = bytes(
    value for value in range(256) if not bytes([value]).isupper()
)


class Lexicon:
    """Lookup table from hashed words and stems to their strengths."""

    def __init__(self, terms: np.ndarray, strengths: np.ndarray) -> None:
        order = np.argsort(terms)
        self._index = HashIndex(terms[order])
        self._strengths = strengths[order]

    @classmethod
    def of(cls, words: list[str]) -> Lexicon:
        terms = distinct(
            TokenizedTexts([" ".join(words).encode()], ALPHANUMERIC).hashes()
        )
        return cls(terms, np.ones(len(terms)))

    def strengths(self, terms: np.ndarray) -> np.ndarray:
        """Return the strength of each term, or 0 if it is not in the lexicon."""
        strengths = np.zeros(len(terms))
        matches, index_positions = self._index.find(terms)
        strengths[matches] = self._strengths[index_positions]
        return strengths


def text_terms(texts: list[bytes]) -> list[np.ndarray]:
    """Return the hashes of each text's distinct words and their stems. Shared stems repeat."""
    words, _ = _deobfuscate_words(texts)
    terms_by_text = np.split(
        np.column_stack(_term_hashes(words)).view("i8"), words.first[1:-1]
    )
    return [
        terms[np.unique(terms[:, 0], return_index=True)[1]].ravel()
        for terms in terms_by_text
    ]


def dense_features(texts: list[bytes], lexicon: Lexicon) -> np.ndarray:
    """Compute lexicon density, pronoun proximity, casing, punctuation and obfuscation features."""
    words, leetspeak_counts = _deobfuscate_words(texts)
    terms = _term_hashes(words)
    in_word_list = Lexicon.of(ABUSIVE_WORDS).strengths(terms[0]) > 0
    term_strengths = [lexicon.strengths(hashes) for hashes in terms]
    strengths = np.maximum.reduce(term_strengths)
    pronouns = np.flatnonzero(Lexicon.of(SECOND_PERSON_WORDS).strengths(terms[0]) > 0)
    hits = [
        np.flatnonzero(x)
        for x in (in_word_list, *(strengths >= cutoff for cutoff in STRENGTHS))
    ]
    abusive = np.flatnonzero(in_word_list | (strengths >= STRENGTHS[1]))

    counts = [_sum_per_text(words, positions) for positions in (abusive, *hits)]
    is_single_char = words.lengths == 1
    spaced_letters = _followed_within(words, np.flatnonzero(is_single_char), 1)
    totals = [
        *counts,
        _sum_per_text(words, _followed_within(words, abusive, _BURST_WORDS)),
        _sum_per_text(words, pronouns),
        _sum_per_text(words, abusive, _proximity_scores(words, abusive, pronouns)),
        [len(text.translate(None, _NON_UPPERCASE_BYTES)) for text in texts],
        words.class_counts(_PUNCTUATION_CLASSES, words.bounds),
        leetspeak_counts,
        _sum_per_text(words, spaced_letters),
        _count_letter_repeats(words),
    ]
    rates = np.column_stack(totals) / np.maximum(words.counts, 1)[:, None]
    densities = [
        _weighted_density(words, weights) for weights in (*term_strengths, strengths)
    ]
    return np.column_stack([*densities, rates, *counts])


def _deobfuscate_words(texts: list[bytes]) -> tuple[TokenizedTexts, list[int]]:
    """Return the lower-cased words with leetspeak decoded, and the substitution count per text."""
    decoded_texts, leetspeak_counts = [], []
    for text in texts:
        if not text.isascii():
            text = _UNICODE_PUNCTUATION_PATTERN.sub(
                " ", text.decode(errors="replace").lower()
            ).encode()
        text, count = _LEETSPEAK_PATTERN.subn(
            lambda match: match[0].translate(_LEETSPEAK_TO_LETTERS), b" " + text.lower()
        )
        decoded_texts.append(text)
        leetspeak_counts.append(count)
    return TokenizedTexts(decoded_texts, ALPHANUMERIC), leetspeak_counts


def _term_hashes(words: TokenizedTexts) -> list[np.ndarray]:
    return [words.hashes(), *map(words.stem_hashes, _STEM_BYTES)]


def _text_indices(words: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.first, positions, side="right") - 1


def _sum_per_text(
    words: TokenizedTexts, positions: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    return np.bincount(_text_indices(words, positions), weights, len(words.counts))


def _weighted_density(words: TokenizedTexts, strengths: np.ndarray) -> np.ndarray:
    """Return the density of lexicon hits per text, down-weighting low-strength terms."""
    hits = np.flatnonzero(strengths > 0)
    return _sum_per_text(words, hits, strengths[hits] ** 4) / (
        words.counts + _DAMPING_WORDS
    )


def _followed_within(
    words: TokenizedTexts, positions: np.ndarray, max_gap: int
) -> np.ndarray:
    """Return the positions followed by another within ``max_gap`` words in the same text."""
    same_text = np.diff(_text_indices(words, positions)) == 0
    return positions[:-1][same_text & (np.diff(positions) <= max_gap)]


def _proximity_scores(
    words: TokenizedTexts, positions: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Score proximity to the nearest target in the same text, from 1 (on it) to 0 (too far)."""
    radius = _NEAR_WORDS + 1
    pos, target_pos = (
        x + radius * _text_indices(words, x) for x in (positions, targets)
    )
    target_pos = np.concatenate([[-np.inf], target_pos, [np.inf]])
    right = np.searchsorted(target_pos, pos)
    return np.maximum(
        1 - np.minimum(target_pos[right] - pos, pos - target_pos[right - 1]) / radius, 0
    )


def _count_letter_repeats(words: TokenizedTexts) -> np.ndarray:
    """Count occurrences of three identical consecutive letters in each text."""
    data = np.frombuffer(words.data, np.uint8)
    triples = np.flatnonzero((data[2:] == data[1:-1]) & (data[2:] == data[:-2]))
    letter_triples = triples[(data[triples] >= ord("a")) & (data[triples] <= ord("z"))]
    return np.diff(np.searchsorted(letter_triples, words.bounds))
