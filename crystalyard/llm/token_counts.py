"""Count tokens under a unigram language model, using dynamic programming over a trie of pre-tokens.

The best segmentation of a prefix does not depend on what follows it. Distinct pre-tokens are therefore
inserted into a trie, and the forward (Viterbi) score of each node is computed once for all pre-tokens
with that prefix. A pre-token's terminal node holds its token count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from sentencepiece import SentencePieceProcessor

from crystalyard.llm.corpus import CLEAN_TEXT_SQL, wrap_in_struct
from crystalyard.llm.workers import (
    build_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    distribute_package,
    iter_text_slices,
    make_text_udf,
)

_SPACE_MARK = "▁"
_NORMALIZED_TEXT_SQL = f"if(string(text) != '', ' ' || replace({CLEAN_TEXT_SQL}, '{_SPACE_MARK}', ' '), '')"
# Larger slices reuse more work across duplicate pre-tokens and common prefixes.
_SLICE_BYTES = 12 << 20
# A path is packed into one integer: cost (in thousandths of a nat) in the high bits, token count in the low bits.
# This keeps sums exact and breaks cost ties in favour of the path with fewer tokens.
_COST_SCALE = 1000
_COUNT_BITS = 32


class UnigramModel:
    """A vocabulary of pieces and their log probabilities, following SentencePiece conventions.

    Texts are prefixed with a space, ``▁`` represents a space, and a pre-token is a run of spaces plus
    everything up to the next space. Out-of-vocabulary characters fall back to one token per UTF-8 byte.
    """

    def __init__(self, log_probs: Mapping[str, float]):
        self._steps = {
            piece.replace(_SPACE_MARK, " "): _path(-score, 1)
            for piece, score in log_probs.items()
        }
        self._fallback_cost = 10 - min(log_probs.values(), default=0)
        if any(" " in piece.lstrip(" ") for piece in self._steps):
            raise ValueError("pieces must not reach across words")

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load the pieces from a SentencePiece model file.

        Unigram files provide log probabilities. BPE files only have merge ranks, which are converted to
        probabilities using Zipf's law, so the resulting counts only approximate those of the BPE algorithm.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = model.get_score(piece_ids)
        if all(score.is_integer() for score in scores):
            normalizer = sum(1 / rank for rank in range(1, len(piece_ids) + 1))
            scores = [
                -math.log(rank * normalizer) for rank in range(1, len(piece_ids) + 1)
            ]
        return cls(dict(zip(model.id_to_piece(piece_ids), scores)))

    def terminals(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and cost (in thousandths of a nat) of each pre-token's best segmentation."""
        order = pc.sort_indices(pretokens).to_numpy()
        paths = np.empty((len(pretokens), 2), np.int64)
        sorted_paths = self._insert_all(
            pretokens.take(order).cast(pa.string()).to_pylist()
        )
        paths[order] = np.fromiter(
            sorted_paths, np.dtype((np.int64, 2)), len(pretokens)
        )
        return paths[:, 1], paths[:, 0]

    def _insert_all(self, pretokens: Sequence[str]) -> Iterator[tuple[int, int]]:
        """Insert sorted pre-tokens. Earlier trie branches are never revisited, so only the current one is stored."""
        branch = ""
        states = [self._root]
        forward_scores = [0]
        for pretoken in pretokens:
            prefix_length = 0
            for branch_char, pretoken_char in zip(branch, pretoken):
                if branch_char != pretoken_char:
                    break
                prefix_length += 1
            del states[prefix_length + 1 :], forward_scores[prefix_length + 1 :]
            state, branch = states[-1], pretoken
            for character in pretoken[prefix_length:]:
                states.append(state := state[character])
                forward_scores.append(
                    min(
                        [
                            forward_scores[offset] + piece_score
                            for offset, piece_score in state.endings
                        ]
                    )
                )
            yield divmod(forward_scores[-1], 1 << _COUNT_BITS)

    @cached_property
    def _root(self) -> _AhoCorasickState:
        prefixes = {
            piece[:length]
            for piece in self._steps
            for length in range(1, len(piece) + 1)
        }
        return _AhoCorasickState(
            "", dict.fromkeys(prefixes), self._steps, self._fallback_cost
        )


class _AhoCorasickState(dict):
    """A state of an Aho-Corasick automaton over the pieces, lazily mapping each character to the next state.

    ``endings`` lists the pieces that end at this state as ``(negative length, packed single-token path)``.
    """

    __slots__ = ("_suffix", "_shared", "endings")

    def __init__(
        self,
        suffix: str,
        states: dict[str, _AhoCorasickState | None],
        steps: Mapping[str, int],
        fallback_cost: float,
    ):
        self._suffix = suffix
        self._shared = (states, steps, fallback_cost)
        self.endings = [
            (offset, steps[suffix[offset:]])
            for offset in range(-len(suffix), 0)
            if suffix[offset:] in steps
        ]
        if suffix and suffix[-1] not in steps:
            self.endings.append((-1, _path(fallback_cost, len(suffix[-1].encode()))))

    def __missing__(self, character: str) -> _AhoCorasickState:
        states = self._shared[0]
        suffix = self._suffix + character
        while len(suffix) > 1 and suffix not in states:
            suffix = suffix[1:]
        if states.get(suffix) is None:
            states[suffix] = _AhoCorasickState(suffix, *self._shared)
        self[character] = states[suffix]
        return states[suffix]


def count_tokens(
    documents: DataFrame, model: UnigramModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns, ``n_pretokens``, ``n_tokens`` and best-path ``log_prob`` for each document.

    Null and empty texts have zero counts. Texts and pre-tokens are never truncated and take linear time.
    Ties between segmentations go to the one with fewer tokens, so duplicate texts always get the same result.
    Each task builds tries from its own rows, so there is no shuffle. A ``carry`` column with the same name
    as a computed column is overwritten. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    field_names = ["n_pretokens", "n_tokens", "log_prob"]

    def count_batch(texts: pa.Array) -> pa.Array:
        pretokens, offsets = _pretokenize(texts)
        terminals = broadcast_model.value.terminals(pretokens.dictionary)
        n_tokens, costs = (
            np.diff(sizes_to_offsets(values[pretokens.indices.to_numpy()])[offsets])
            for values in terminals
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), n_tokens, -costs / _COST_SCALE], field_names
        )

    return_type = "struct<n_pretokens: long, n_tokens: long, log_prob: double>"
    counts_col = make_text_udf(
        documents.sparkSession, count_batch, return_type, _SLICE_BYTES
    )(expr(_NORMALIZED_TEXT_SQL))
    passthrough_cols = (
        col("row")[name].alias(name) for name in carry if name not in field_names
    )
    return wrap_in_struct(documents, counted=counts_col).select(
        *passthrough_cols, "counted.*"
    )


def pretoken_table(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Return each distinct ``pretoken`` with its ``occurrences`` and ``n_tokens``, to diagnose poor vocabulary fit.

    Pre-tokens are pre-aggregated within each task, then sorted into range partitions to maximize prefix sharing.
    """
    spark = documents.sparkSession
    distribute_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch[0][row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch[0], _SLICE_BYTES)
        ):
            pretokens, _ = _pretokenize(texts)
            columns = [
                pretokens.dictionary.cast(pa.string()),
                np.bincount(pretokens.indices.to_numpy()),
            ]
            yield pa.record_batch(columns, ["pretoken", "n"])

    n_tokens_udf = make_text_udf(
        spark, lambda pretokens: broadcast_model.value.terminals(pretokens)[0], "long"
    )
    return (
        documents.selectExpr(f"{_NORMALIZED_TEXT_SQL} AS text")
        .mapInArrow(count_pretokens, "pretoken string, n long")
        .groupBy("pretoken")
        .agg(F.sum("n").alias("occurrences"))
        .sort("pretoken")
        .withColumn("n_tokens", n_tokens_udf("pretoken"))
    )


def _path(cost: float, n_tokens: int) -> int:
    return (round(cost * _COST_SCALE) << _COUNT_BITS) + n_tokens


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the pre-tokens of all texts as one flat array, and each text's offsets into that array."""
    content, text_offsets = get_bytes_and_offsets(texts)
    is_boundary = np.append(content == 0x20, False)
    is_boundary[1:] &= content != 0x20
    is_boundary[text_offsets] = True
    pretoken_offsets = np.flatnonzero(is_boundary)
    return build_binary_array(
        content, pretoken_offsets
    ).dictionary_encode(), np.searchsorted(pretoken_offsets, text_offsets)
