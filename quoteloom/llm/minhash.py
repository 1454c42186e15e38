"""Shingling, MinHash signatures, LSH banding, and pairwise set comparison within a tile."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from quoteloom.llm.words import TokenizedTexts, distinct, mix64, ngram_hashes
from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# False-negative bounds of LSH banding and of the signature filter, for a pair at the threshold.
_BAND_MISS_PROBABILITY = 1e-5
_SIGNATURE_MISS_PROBABILITY = 1e-7

SKETCH_SCHEMA = "n_shingles bigint, set_digest binary, buckets array<bigint>"
PROFILE_SCHEMA = "shingles binary, signature binary"
EDGE_SCHEMA = "node bigint, other bigint"


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of ``shingle_words`` words, with Jaccard threshold ``percent``.

    The band size and signature filter are derived from the threshold, so the false-negative rate
    is below 1 in 100,000 for a pair exactly at the threshold and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 160

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.hashes < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"out of range: {self}")

    @property
    def band_rows(self) -> int:
        """The maximum rows per band that keep the false-negative rate within its bound."""
        threshold = self.percent / 100
        sizes = range(1, self.hashes + 1)
        valid_sizes = (
            rows
            for rows in sizes
            if (1 - threshold**rows) ** (self.hashes // rows) <= _BAND_MISS_PROBABILITY
        )
        return max(valid_sizes, default=1)

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values required for an exact set comparison."""
        threshold, n = self.percent / 100, self.hashes
        pmf = (
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n + 1)
        )
        return sum(cdf <= _SIGNATURE_MISS_PROBABILITY for cdf in accumulate(pmf))

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than the shingle width forms a single shingle.
        """
        words = TokenizedTexts(texts)
        width = self.shingle_words
        word_hashes = words.hashes()
        shingle_hashes = ngram_hashes(word_hashes, width)
        return [
            (
                distinct(shingle_hashes[start : end - width + 1])
                if end - start >= width
                else ngram_hashes(word_hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.first.tolist())
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum under every hash ``a * x + b mod 2**32``, or zeros if empty."""
        sizes = np.array([len(shingles) for shingles in sets])
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        values = np.concatenate(sets).astype(np.uint32)
        seeds = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64))
            .view("<u4")
            .reshape(-1, 2)
        )
        hashed, minhashes = np.empty_like(values), []
        for multiplier, increment in seeds:
            np.multiply(values, multiplier | 1, out=hashed)
            hashed += increment
            minhashes.append(np.minimum.reduceat(hashed, starts))
        signatures = np.zeros((len(sets), self.hashes), np.uint32)
        signatures[sizes > 0] = np.transpose(minhashes)
        return signatures

    def sketches(self, texts: list[bytes]) -> list[tuple]:
        """Return a ``SKETCH_SCHEMA`` row per text: set size, set digest and one bucket per band."""
        sets = self.shingle_sets(texts)
        band_rows = self.band_rows
        n_used = self.hashes // band_rows * band_rows
        position_salts = np.arange(n_used, dtype=np.uint64) << np.uint64(32)
        salted_hashes = mix64(self.signatures(sets)[:, :n_used] + position_salts)
        buckets = salted_hashes.reshape(len(sets), -1, band_rows).sum(axis=2).view("i8")
        return [
            (len(shingles), hashlib.sha256(shingles).digest()[:16], text_buckets)
            for shingles, text_buckets in zip(sets, buckets)
        ]

    def profiles(self, texts: list[bytes]) -> list[tuple]:
        """Return a ``PROFILE_SCHEMA`` row per text: its serialised shingle set and signature."""
        sets = self.shingle_sets(texts)
        return [
            (shingles.tobytes(), sig.tobytes())
            for shingles, sig in zip(sets, self.signatures(sets))
        ]


def unpacked_shingles(packed: pa.Array) -> pa.Array:
    """Deserialise the ``shingles`` column of ``PROFILE_SCHEMA`` into lists of hashes."""
    sets = [np.frombuffer(shingles, np.int64) for shingles in packed.to_pylist()]
    return pa.array(sets, pa.list_(pa.int64()))


def count_shared_minhashes(signatures: np.ndarray) -> np.ndarray:
    """Count the positions at which each signature matches at least one other signature.

    This is an upper bound on its number of matches with any single signature.
    """
    order = np.argsort(signatures, axis=0)
    sorted_hashes = np.take_along_axis(signatures, order, axis=0)
    is_shared = np.zeros(signatures.shape, np.bool_)
    is_shared[1:] = sorted_hashes[1:] == sorted_hashes[:-1]
    is_shared[:-1] |= sorted_hashes[1:] == sorted_hashes[:-1]
    return np.bincount(order[is_shared], minlength=len(signatures))


def find_tile_edges(tile: pa.Table, percent: int, min_matches: int) -> pa.Table:
    """Return ``EDGE_SCHEMA`` edges giving the same components as all of a tile's similar pairs.

    Each input row has the ``PROFILE_SCHEMA`` columns, the ``node`` it represents and a ``side``.
    Pairs on the same side or already connected are skipped. At most one edge is emitted per node.
    """
    signatures = np.stack(
        [np.frombuffer(x, np.uint32) for x in tile["signature"].to_pylist()]
    )
    is_candidate = count_shared_minhashes(signatures) >= min_matches
    tile, signatures = tile.filter(is_candidate), signatures[is_candidate]
    nodes = tile["node"].to_numpy()
    sides = tile["side"].to_numpy()
    sets = _TileShingleSets(tile["shingles"].to_pylist())
    roots = nodes.copy()
    for row in range(1, len(nodes)):
        candidates = np.flatnonzero(
            (roots[:row] != roots[row]) & (sides[:row] != sides[row])
        )
        match_counts = np.count_nonzero(
            signatures[candidates] == signatures[row], axis=1
        )
        if match_counts.max(initial=-1) < min_matches:
            continue
        # Try the best candidate first: among near duplicates, one merge lets us skip the rest.
        for batch in (
            candidates[[match_counts.argmax()]],
            candidates[match_counts >= min_matches],
        ):
            similar_rows = sets.alike(row, batch[roots[batch] != roots[row]], percent)
            if len(similar_rows):
                roots_to_merge = np.append(roots[similar_rows], roots[row])
                roots[np.isin(roots, roots_to_merge, kind="sort")] = (
                    roots_to_merge.min()
                )
    edges = {
        node: root for node, root in zip(nodes.tolist(), roots.tolist()) if node != root
    }
    columns = [
        pa.array(node_ids, pa.int64())
        for node_ids in (list(edges), list(edges.values()))
    ]
    return pa.table(columns, names=["node", "other"])


class _TileShingleSets:
    """A tile's shingle sets, dictionary-encoded for vectorised one-to-many comparison."""

    def __init__(self, packed: list[bytes]) -> None:
        self._sizes = np.array([len(shingles) // 8 for shingles in packed])
        vocab, codes = np.unique(
            np.frombuffer(b"".join(packed), np.uint64), return_inverse=True
        )
        self._sets = np.split(codes, np.cumsum(self._sizes)[:-1])
        self._marked = np.zeros(len(vocab), np.bool_)

    def alike(self, row: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to ``row`` reaches ``percent``."""
        if not len(candidates):
            return candidates
        sizes = self._sizes[candidates]
        self._marked[self._sets[row]] = True
        is_shared = self._marked[
            np.concatenate([self._sets[i] for i in candidates.tolist()])
        ]
        self._marked[self._sets[row]] = False
        n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidates[
            100 * n_shared >= percent * (sizes + self._sizes[row] - n_shared)
        ]
