"""A Bloom filter over word n-grams, used to skip texts that overlap no benchmark item."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from quoteloom.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    mix64,
    group_indices,
    ngram_hashes,
)
from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# With one filter byte per byte of prose, the false positive rate per n-gram is below 1e-6.
_NUM_PROBES = 8


class WindowBloomFilter:
    """Bloom filter that stores the word n-grams of any number of items in ``size`` bytes.

    There are no false negatives. The false positive rate grows as the filter fills up.
    """

    def __init__(self, size: int) -> None:
        self._bits = np.zeros(max(size, 1), np.uint8)
        self._widths: set[int] = set()

    def add(self, items: list[bytes], width_fn: Callable[[int], int]) -> None:
        """Add every n-gram of ``width_fn(word_count)`` words from each item."""
        words = TokenizedTexts(items, ALPHANUMERIC)
        hashes = words.hashes()
        widths = np.array([width_fn(count) for count in words.counts])
        for width in set(widths[words.counts > 0].tolist()):
            self._widths.add(width)
            ngrams, item_ids = _hash_windows(hashes, words.counts, width)
            ngrams = ngrams[widths[item_ids] == width]
            for _ in range(_NUM_PROBES):
                np.bitwise_or.at(self._bits, *self._places(ngrams))
                ngrams = mix64(ngrams)

    def passes(self, texts: list[bytes]) -> np.ndarray:
        """Return whether each text might contain a stored n-gram."""
        words = TokenizedTexts(texts, ALPHANUMERIC)
        hashes = words.hashes()
        is_candidate = np.zeros(len(texts), np.bool_)
        for width in self._widths:
            ngrams, text_ids = _hash_windows(hashes, words.counts, width)
            for _ in range(_NUM_PROBES):
                offsets, masks = self._places(ngrams)
                is_set = (self._bits[offsets] & masks) != 0
                ngrams = mix64(ngrams[is_set])
                text_ids = text_ids[is_set]
            is_candidate[text_ids] = True
        return is_candidate

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset and bit mask of each hash in the filter."""
        return ((hashes >> 3) % len(self._bits)).view("i8"), (1 << (hashes & 7)).astype(
            np.uint8
        )


def _hash_windows(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each ``width``-gram, given word ``counts`` per text."""
    ngrams = ngram_hashes(hashes, width)
    text_ids = group_indices(counts)
    start_ids = text_ids[: len(ngrams)]
    end_ids = text_ids[width - 1 :]
    return ngrams[start_ids == end_ids], start_ids[start_ids == end_ids]
