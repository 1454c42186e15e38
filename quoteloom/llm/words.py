"""Word tokenization and hashing with NumPy, applied to blocks of texts within a Spark task."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Sized so that a block's intermediate arrays fit in the CPU cache.
_BLOCK_BYTES = 1 << 19
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The constants of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def byte_classes(*patterns: bytes) -> bytes:
    """Build a translation table from each byte to its first matching pattern (1-based), or 0."""
    regexes = list(enumerate(map(re.compile, patterns), 1))
    return bytes(
        next(
            (class_id for class_id, regex in regexes if regex.match(bytes([value]))), 0
        )
        for value in range(256)
    )


NOT_SPACE = byte_classes(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_classes(rb"[0-9A-Za-z\x80-\xFF]")


class TokenizedTexts:
    """A batch of UTF-8 texts split into words: runs of ``alphabet`` bytes, with A-Z lower-cased.

    Text ``i`` starts at offset ``bounds[i]`` in ``data`` and spans words ``first[i]:first[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], alphabet: bytes = NOT_SPACE) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8])
        self.bounds = np.cumsum([1, *(len(text) + 1 for text in texts)])
        in_word = np.frombuffer(self.data.translate(alphabet), np.bool_)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[::2] + 1
        self.lengths = edges[1::2] - edges[::2]
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)
        self._lowered = self.data.lower()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = mix64(
            self._bytes_at(self.starts, self.lengths)
            + self.lengths.view("u8") * _GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ self._bytes_at(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for index, start in zip(pending, self.starts[pending]):
            word = self._lowered[start : start + self.lengths[index]]
            hashes[index] = int.from_bytes(
                hashlib.blake2b(word, digest_size=8).digest()
            )
        return hashes

    def stem_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``width`` bytes (at most seven)."""
        stems = self._bytes_at(self.starts, np.minimum(self.lengths, width))
        return mix64(stems << np.uint64(8) | np.uint64(width))

    def class_counts(self, class_table: bytes, bounds: np.ndarray) -> np.ndarray:
        """Count the bytes of each nonzero class in ``data`` between consecutive bounds."""
        class_ids = np.frombuffer(self.data.translate(class_table), np.uint8)
        hits = np.flatnonzero(class_ids != 0)
        n_classes = max(class_table)
        n_ranges = len(bounds) - 1
        bins = (
            group_indices(np.diff(np.searchsorted(hits, bounds))) * n_classes
            + class_ids[hits]
            - 1
        )
        return np.bincount(bins, minlength=n_ranges * n_classes).reshape(
            n_ranges, n_classes
        )

    def _bytes_at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        windows = np.ndarray(len(self._lowered) - 7, "<u8", self._lowered, strides=(1,))
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


class HashIndex:
    """Index for batch lookups in a fixed, sorted array of hashes."""

    def __init__(self, known: np.ndarray) -> None:
        self._known = known
        prefix_bits = len(known).bit_length() + 4
        self._shift = np.uint64(64 - prefix_bits)
        self._possible = np.zeros(1 << prefix_bits, np.bool_)
        self._possible[known >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test membership with no false negatives and a false positive rate of at most 1/16."""
        return self._possible[(hashes >> self._shift).view("i8")]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in ``hashes`` and in the index."""
        candidates = np.flatnonzero(self.may_hold(hashes))
        positions = np.minimum(
            np.searchsorted(self._known, hashes[candidates]), len(self._known) - 1
        )
        is_match = self._known[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * _MIX_1
    values = (values ^ values >> np.uint64(27)) * _MIX_2
    return values ^ values >> np.uint64(31)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each n-gram of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = hashes[:count]
    for offset in range(1, width):
        ngrams = ngrams * _GOLDEN_RATIO_64 + hashes[offset : offset + count]
    return mix64(ngrams)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def group_indices(group_sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(group_sizes)), group_sizes)


def apply_text_udf(func: Callable[[list[bytes]], Sequence], result_type: str) -> Column:
    """Apply ``func`` to blocks of UTF-8 ``text`` in an Arrow UDF, treating null as empty."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts):
        results = [
            pa.array(func(block), arrow_type) for block in _iter_text_blocks(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)("text")


def _iter_text_blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts.cast(pa.large_binary()):
        block.append(text.as_py() or b"")
        size += len(block[-1])
        if size >= _BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block
