"""Vectorised tokenisation of texts into fixed-length passages of word IDs.

A word is a case-insensitive run of letters and digits, or a single character of a script written
without spaces. Only benchmark words get their own ID. All others are out of vocabulary, since they
cannot make a passage similar to a benchmark item.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pandas as pd

PASSAGE_WORDS = 32
OOV_WORD_ID = 0

# Inclusive code point ranges of scripts written without spaces.
UNSPACED_SCRIPTS = {
    "Thai and Lao": (0x0E00, 0x0EFF),
    "Myanmar": (0x1000, 0x109F),
    "Khmer": (0x1780, 0x17FF),
    "Kana": (0x3040, 0x30FF),
    "Han": (0x3400, 0x9FFF),
}

_MIN_UNSPACED_CODE_POINT = min(UNSPACED_SCRIPTS.values())[0]
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Passages:
    """Texts split into rows of ``PASSAGE_WORDS`` word IDs, with each text's last row padded.

    Text n occupies rows ``bounds[n]`` (inclusive) to ``bounds[n + 1]`` (exclusive).
    """

    words: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from word hashes to word IDs, starting at 1."""

    hashes: pd.Index

    @classmethod
    def of(cls, texts: Sequence[str]) -> Vocabulary:
        """Build a vocabulary from the distinct words in ``texts``."""
        return cls(pd.Index(np.unique(_hash_words(texts)[0])))

    def __len__(self) -> int:
        return len(self.hashes) + 1

    def words(self, texts: Sequence[str]) -> list[list[int]]:
        """Encode each text as a list of word IDs."""
        hashes, offsets = _hash_words(texts)
        word_ids = (self.hashes.get_indexer(hashes) + 1).tolist()
        return [word_ids[start:end] for start, end in zip(offsets, offsets[1:])]

    def passages(self, texts: Sequence[str]) -> Passages:
        """Encode each text in full and split it into fixed-length passages."""
        hashes, word_offsets = _hash_words(texts)
        lengths = np.diff(word_offsets)
        row_offsets = np.concatenate([[0], np.cumsum(-(-lengths // PASSAGE_WORDS))])
        padding_before = np.repeat(
            row_offsets[:-1] * PASSAGE_WORDS - word_offsets[:-1], lengths
        )
        word_ids = np.full(row_offsets[-1] * PASSAGE_WORDS, OOV_WORD_ID, np.intp)
        word_ids[np.arange(len(hashes)) + padding_before] = (
            self.hashes.get_indexer(hashes) + 1
        )
        return Passages(word_ids.reshape(-1, PASSAGE_WORDS), row_offsets)


def _hash_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's polynomial hash and the per-text word offsets, ending with the total."""
    encoded = [f" {text}".encode("utf-16-le") for text in (*texts, "")]
    code_units = _build_case_fold_table().take(np.frombuffer(b"".join(encoded), "<u2"))
    word_starts = _find_word_starts(code_units)
    powers, inverse_powers = _compute_hash_powers(max(len(code_units).bit_length(), 20))
    sums = np.add.reduceat(code_units * powers[: len(code_units)], word_starts)
    text_starts = np.cumsum([0, *(len(text) // 2 for text in encoded[:-1])])
    return sums * inverse_powers[word_starts], np.searchsorted(word_starts, text_starts)


def _find_word_starts(code_units: np.ndarray) -> np.ndarray:
    """Return word start indices. The input must begin and end with a separator (zero)."""
    is_alnum = code_units != 0
    is_before_word = is_alnum[1:] > is_alnum[:-1]
    candidates = np.flatnonzero(code_units >= _MIN_UNSPACED_CODE_POINT)
    for first, last in UNSPACED_SCRIPTS.values():
        unspaced = candidates[
            (code_units[candidates] >= first) & (code_units[candidates] <= last)
        ]
        is_before_word[unspaced - 1] = True
        is_before_word[unspaced] = is_alnum[unspaced + 1]
    return np.flatnonzero(is_before_word) + 1


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map each UTF-16 code unit to its lower case, or to zero if it is not alphanumeric."""
    chars = map(chr, range(2**16))
    return np.array(
        [ord(char.lower()[0]) if char.isalnum() else 0 for char in chars], np.uint16
    )


@lru_cache(maxsize=1)
def _compute_hash_powers(bits: int) -> list[np.ndarray]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    return [np.cumprod(np.full(2**bits, base, np.uint64)) for base in bases]
