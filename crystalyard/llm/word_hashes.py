"""Vectorized word splitting and 64-bit word hashing that needs no vocabulary.

A word is a case-insensitive sequence of letters and digits. In scripts that do not separate words
with spaces, each character is treated as a word.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from functools import cache

import numpy as np

from crystalyard.llm.workers import sizes_to_offsets, runs

# Thai and Lao, Myanmar, Khmer, kana, and the blocks of Han ideographs.
UNSPACED_SCRIPT_RANGES = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"

_JOINS, _ALONE = 1, 2


class HashedWords:
    """Word hashes for a batch of texts: a flat ``hashes`` array, with per-text offsets in ``bounds``."""

    def __init__(self, texts: Sequence[str]):
        casefolded = [f"{text.casefold()} " for text in texts]
        self._text = " " + "".join(casefolded)
        code_points = np.frombuffer(self._text.encode("utf-32-le"), np.uint32)
        char_classes = _build_char_class_table().take(code_points)
        is_same_word = (char_classes[:-1] == _JOINS) & (char_classes[1:] == _JOINS)
        self._starts = np.flatnonzero((char_classes[1:] > 0) & ~is_same_word) + 1
        self.lengths = (
            np.flatnonzero((char_classes[:-1] > 0) & ~is_same_word) + 1 - self._starts
        )
        self.is_unspaced = char_classes[self._starts] == _ALONE
        self.bounds = np.searchsorted(
            self._starts, sizes_to_offsets(list(map(len, casefolded))) + 1
        )

        # A word's hash is the sum of its (position, character) hashes, so any prefix hash is a difference of two cumulative sums.
        char_keys = (
            runs(np.zeros_like(self.lengths), self.lengths).view(np.uint64) << 32
            | code_points[char_classes > 0]
        )
        self._totals = np.cumulative_sum(mixed(char_keys), include_initial=True)
        self._firsts = sizes_to_offsets(self.lengths)[:-1]
        self.hashes = self.prefixes(sys.maxsize)

    def prefixes(
        self, length: int, word_indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Hash the first ``length`` characters of each selected word as if they were a whole word."""
        starts = self._firsts[word_indices]
        return (
            self._totals[starts + np.minimum(self.lengths[word_indices], length)]
            - self._totals[starts]
        )

    def spelling(self, word_index: int) -> str:
        """Return the case-folded text of the word at ``word_index``."""
        return self._text[
            self._starts[word_index] : self._starts[word_index]
            + self.lengths[word_index]
        ]


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


@cache
def _build_char_class_table() -> np.ndarray:
    characters = (
        np.arange(sys.maxunicode + 1, dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.zeros(len(characters), np.uint8)
    for pattern, char_class in [
        (r"\w+", _JOINS),
        (rf"(?:[{UNSPACED_SCRIPT_RANGES}](?<=\w))+", _ALONE),
    ]:
        for match in re.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
