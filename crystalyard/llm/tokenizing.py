"""Batch tokenization with the ``tokenizers`` library, caching token IDs so each distinct word is encoded once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import cached_property, lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crystalyard.llm.workers import (
    build_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    runs,
    distribute_package,
)

# Token IDs are serialized in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Each encoder call scans the whole word cache, so pass about this much text per call to amortize the cost.
BYTES_PER_CALL = 6 << 20

_REMEMBERED_WORDS = 1_500_000
_ACCENTED_LETTERS = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_LETTERS = ascii_letters + _ACCENTED_LETTERS
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
_PUNCTUATION = ",.;:!?#$%&*"
# UTF-8 lead bytes of non-ASCII characters that may be whitespace, keyed by encoded length.
_WHITESPACE_LEAD_BYTES = {2: (0xC2,), 3: (0xE1, 0xE2, 0xE3)}
_PROBE_TEXT = (
    ' It\'s 12,345.6 km,  e.g. to\tZürich...\n\n"Déjà vu!"\r\n  of the end.\n日本語   (x).\n'
    + "a".join(_PUNCTUATION)
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], BatchEncoder]:
    """Broadcast a tokenizer and return a getter for the per-worker encoder. Only the driver needs the file."""
    distribute_package(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return lambda: _load_encoder(definition.value)


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> BatchEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BatchEncoder(Tokenizer.from_str(definition))


class BatchEncoder:
    """Batch encoder that produces the same IDs as ``tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split between a word and the whitespace or punctuation after it, a boundary that common
    pre-tokenizers never cross. Splitting is disabled if it changes the token IDs of a probe text.
    *Plain* words (Latin letters with at most one leading space) are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._spelling = _plain_word_char_map(tokenizer)
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, ID_TYPE)
        self._bounds = np.zeros(1, np.int64)
        probe, offsets = get_bytes_and_offsets(pa.array([_PROBE_TEXT]))
        unsplit_ids, _ = self._ask_library(build_binary_array(probe, offsets))
        split_ids, _ = self._ask_library(
            build_binary_array(probe, _find_word_boundaries(probe, offsets))
        )
        self._may_cut = np.array_equal(unsplit_ids, split_ids)

    @cached_property
    def largest_id(self) -> int:
        """The largest token ID in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` appended to each text, and the per-text offsets."""
        content, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = (
            _find_word_boundaries(content, text_offsets)
            if self._may_cut
            else np.unique(text_offsets)
        )
        words = build_binary_array(content, word_offsets).dictionary_encode()
        cache_indices = self._remember(words.dictionary)[words.indices.to_numpy()]
        token_counts = np.diff(self._bounds)[cache_indices]
        ids = self._ids[runs(self._bounds[cache_indices], token_counts)]
        token_offsets = sizes_to_offsets(token_counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return np.insert(ids, token_offsets[1:], end_id), token_offsets + np.arange(
            len(token_offsets)
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Cache new words and return each word's cache index. Eviction keeps older entries, which hold the frequent words."""
        if (
            len(self._words) > _REMEMBERED_WORDS
            or len(self._ids) > 8 * _REMEMBERED_WORDS
        ):
            n_retained = (
                int(np.searchsorted(self._bounds, len(self._ids) * 3 // 4, "right")) - 1
            )
            self._words, self._bounds = (
                self._words[:n_retained],
                self._bounds[: n_retained + 1],
            )
            self._ids = self._ids[: self._bounds[-1]]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids, end_offsets = self._ask_library(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + end_offsets])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _ask_library(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words without the cache, returning the concatenated token IDs and each word's end offset."""
        ids = array("I")
        end_offsets = array("q")
        model = self._tokenizer.model
        for word in words.cast(pa.string()).to_numpy(zero_copy_only=False):
            if self._spelling and _PLAIN_WORD.fullmatch(word):
                ids.fromlist(
                    [
                        token.id
                        for token in model.tokenize(word.translate(self._spelling))
                    ]
                )
            else:
                ids.fromlist(
                    self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[
                        0
                    ].ids
                )
            end_offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.array(end_offsets, np.int64)


def _plain_word_char_map(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Return a translation table from plain words to model input, or None if preprocessing is not a per-character mapping."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pretoken for pretoken, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not tokenizer.pre_tokenizer or any(
        not content.strip(f" {_LETTERS}") for content in added_tokens
    ):
        return None
    char_map = {ord(char): "".join(pre_tokenize(char)) for char in f" {_LETTERS}"}
    probes = (_LETTERS, f" {_LETTERS}", f" {_LETTERS[::-1]}")
    return (
        char_map
        if all(pre_tokenize(word) == [word.translate(char_map)] for word in probes)
        else None
    )


def _find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the text boundaries and of all unambiguous word boundaries.

    A word boundary precedes a space or line feed that follows non-whitespace, a letter that follows such
    a line feed, or a punctuation mark that follows a letter.
    """

    def is_byte_in(positions: np.ndarray, byte_values: Iterable[int]) -> np.ndarray:
        return np.isin(np.arange(256), list(byte_values))[
            content.take(positions, mode="clip")
        ]

    letters = ascii_letters.encode()
    candidates = np.flatnonzero(content < ord("A"))
    spaces = candidates[is_byte_in(candidates, b" \n")]
    punctuation = candidates[is_byte_in(candidates, _PUNCTUATION.encode())]
    after_word = content[spaces - 1] > ord(" ")
    for width, lead_bytes in _WHITESPACE_LEAD_BYTES.items():
        after_word &= ~is_byte_in(spaces - width, lead_bytes)
    line_starts = spaces[after_word & (content[spaces] == ord("\n"))] + 1
    accented = _ACCENTED_LETTERS.encode()
    after_accented = is_byte_in(punctuation - 2, accented[::2]) & is_byte_in(
        punctuation - 1, accented[1::2]
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[spaces[after_word]] = is_boundary[
        line_starts[is_byte_in(line_starts, letters)]
    ] = True
    is_boundary[punctuation[is_byte_in(punctuation - 1, letters) | after_accented]] = (
        is_boundary[text_offsets]
    ) = True
    return np.flatnonzero(is_boundary)
