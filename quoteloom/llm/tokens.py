"""Text tokenization with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import tiktoken

from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern the vocabulary was trained with.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Very long character runs overflow the tokenizer's stack, so text is encoded in chunks.
_SLICE_CHARS = 100_000
_UP_TO_LAST_WORD_PATTERN = re.compile(r".+(?= \S)", re.DOTALL)


class Tokenizer:
    """BPE tokenizer loaded from a rank file, by default the one in ``TOKENIZER_DIR``.

    The file is read on the driver, and its ranks are serialized with the tasks.
    """

    def __init__(self, rank_file: str | None = None) -> None:
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        lines = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_of_text = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            path.stem,
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token IDs of each text, with the end-of-text token appended."""
        return [self._encode(text.decode(errors="replace")) for text in texts]

    def count(self, texts: list[bytes]) -> list[int]:
        return [len(tokens) for tokens in self.encode(texts)]

    def _encode(self, text: str) -> np.ndarray:
        chunks = map(self._encoding.encode_to_numpy, _chunk_text(text))
        return np.concatenate([*chunks, [self.end_of_text]]).astype(np.int32)


def _chunk_text(text: str) -> Iterator[str]:
    """Yield chunks of text, ending at word boundaries where possible to avoid splitting tokens."""
    start = 0
    while len(text) - start > _SLICE_CHARS:
        match = _UP_TO_LAST_WORD_PATTERN.match(text, start, start + _SLICE_CHARS)
        end = match.end() if match else start + _SLICE_CHARS
        yield text[start:end]
        start = end
    if start < len(text):
        yield text[start:]
