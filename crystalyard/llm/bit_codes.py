"""Binary quantization of rotated vectors, used to prune an exact inner-product search.

The encoding follows Gao and Long, "RaBitQ" (SIGMOD 2024), but uses a deterministic error bound instead of a
probabilistic one. Let y be a mean-centred, rotated vector and u the unit vector of its signs. Then

    y = |y| (a u + sqrt(1 - a^2) e)

where a = <y, u> / |y| is the stored *alignment* and e is a unit vector orthogonal to u. For a query q, popcounts
give <u, q>, and by Cauchy-Schwarz <e, q> is at most the norm of q's component orthogonal to u. The code therefore
gives lower and upper bounds on every score, and only vectors that these bounds cannot prune are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_QUERY_BITS = 4
_ROTATION_PASSES = 3
# Number of most promising candidates to score first, per requested match, to tighten the pruning threshold.
_PROBES_PER_MATCH = 16
# Bounds are widened by this fraction of the maximum possible score, which far exceeds any rounding error.
_TOLERANCE = 1e-6


class QuantizedVectors(NamedTuple):
    """Per-vector sign bits in 64-bit words, distance to the centroid, alignment and dot product with the centroid."""

    code: np.ndarray
    radius: np.ndarray
    alignment: np.ndarray
    offset: np.ndarray

    def take(self, indices: np.ndarray) -> QuantizedVectors:
        """Return the codes of the selected vectors."""
        return QuantizedVectors(*(field[indices] for field in self))


@dataclass(frozen=True)
class BinaryQuantizer:
    """Quantizer defined by a centroid and a seeded rotation that spreads each vector evenly across dimensions."""

    centre: np.ndarray
    seed: int = 0

    @property
    def n_bits(self) -> int:
        """The code length in bits: a power of two and a multiple of the 64-bit word size."""
        return max(64, 1 << (len(self.centre) - 1).bit_length())

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Centre and rotate the rows using random sign flips and Walsh-Hadamard transforms, which need no matrix."""
        rows = np.pad(
            vectors - self.centre, ((0, 0), (0, self.n_bits - len(self.centre)))
        )
        for flips in (
            np.random.PCG64(self.seed).random_raw((_ROTATION_PASSES, self.n_bits)) & 1
        ):
            rows = rows * np.where(flips, 1, -1) / np.sqrt(self.n_bits)
            for _ in range(self.n_bits.bit_length() - 1):
                rows = np.hstack(
                    [rows[:, ::2] + rows[:, 1::2], rows[:, ::2] - rows[:, 1::2]]
                )
        return rows

    def encode(self, vectors: np.ndarray) -> QuantizedVectors:
        """Quantize each row of a matrix."""
        rotated = self.rotated(vectors)
        radius = np.linalg.norm(rotated, axis=1)
        alignment = (
            np.abs(rotated).sum(axis=1)
            / np.sqrt(self.n_bits)
            / np.where(radius > 0, radius, 1)
        )
        return QuantizedVectors(
            _words(rotated > 0),
            radius,
            alignment.clip(max=1),
            (vectors - self.centre) @ self.centre,
        )


class QuantizedBlock:
    """A block of integer vectors and their binary codes. Score ties are broken by lowest row index.

    ``n_scored`` counts the exact inner products computed so far, which measures pruning effectiveness.
    """

    def __init__(
        self, quantizer: BinaryQuantizer, vectors: np.ndarray, codes: QuantizedVectors
    ):
        self._coder = quantizer
        self._vectors = vectors
        self._codes = codes
        self._by_word = np.ascontiguousarray(codes.code.T)
        self._gathered = np.empty_like(vectors)
        self._n_set = np.bitwise_count(codes.code).sum(axis=1, dtype=float)
        self._along = codes.radius * codes.alignment
        self._across = codes.radius * np.sqrt(1 - codes.alignment**2)
        self._longest = codes.radius + np.linalg.norm(quantizer.centre)
        self.n_scored = 0

    def intervals(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the lower and upper score bounds of all vectors for each query."""
        centroid = self._coder.centre
        n_bits = self._coder.n_bits
        rotated = self._coder.rotated(queries)
        minima = rotated.min(axis=1, keepdims=True)
        scales = np.ptp(rotated, axis=1, keepdims=True) / (2**_QUERY_BITS - 1)
        levels = np.rint((rotated - minima) / np.where(scales > 0, scales, 1)).astype(
            np.uint8
        )
        dequantized = minima + scales * levels
        bit_planes = np.stack(
            [_words(levels >> bit & 1) for bit in range(_QUERY_BITS)], axis=1
        )
        errors = np.linalg.norm(rotated - dequantized, axis=1)
        norms = np.linalg.norm(dequantized, axis=1)
        tolerances = _TOLERANCE * (norms + np.linalg.norm(centroid))
        bit_weights = np.repeat(2.0 ** np.arange(_QUERY_BITS), len(self._by_word))
        for i, query in enumerate(queries):
            popcounts = np.bitwise_count(
                self._by_word & bit_planes[i, :, :, None]
            ).reshape(len(bit_weights), -1)
            masked_sum = minima[i] * self._n_set + (scales[i] * bit_weights) @ popcounts
            code_dot = (masked_sum - dequantized[i].sum() / 2) * (2 / np.sqrt(n_bits))
            estimate = self._along * code_dot + self._codes.offset + query @ centroid
            residual = self._across * np.sqrt(
                np.maximum(norms[i] ** 2 - code_dot**2, 0)
            )
            error_bound = (
                residual
                + self._codes.radius * errors[i]
                + self._longest * tolerances[i]
            )
            yield estimate - error_bound, estimate + error_bound

    def best(
        self,
        query: np.ndarray,
        bounds: tuple[np.ndarray, np.ndarray],
        is_eligible: np.ndarray,
        bands: Sequence[tuple[int, int]],
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the indices and scores of the top ``k`` eligible vectors in each ``(floor, ceiling)`` score band."""
        (low, high), max_score = bounds, max(ceiling for _, ceiling in bands)
        threshold = min(floor for floor, _ in bands)
        pending = np.flatnonzero(is_eligible & (high >= threshold) & (low <= max_score))
        if len(pending) <= (n_probes := _PROBES_PER_MATCH * k):
            return _top_k_per_band(pending, self._scores(query, pending), bands, k)
        nearest = np.argpartition(
            np.abs((low + high)[pending] - 2 * min(max_score, high.max())), n_probes
        )[:n_probes]
        probes = pending[nearest]
        pending = np.delete(pending, nearest)
        probe_scores = self._scores(query, probes)
        top_k = _top_k_per_band(probes, probe_scores, bands, k)
        threshold = min(
            scores[-1] if len(scores) == k else floor
            for (_, scores), (floor, _) in zip(top_k, bands)
        )
        pending = pending[high[pending] >= threshold]
        rows = np.concatenate([probes, pending])
        scores = np.concatenate([probe_scores, self._scores(query, pending)])
        candidates = np.flatnonzero((scores >= threshold) & (scores <= max_score))
        return _top_k_per_band(rows[candidates], scores[candidates], bands, k)

    def _scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.n_scored += len(rows)
        # Reuse the buffer: allocating per query would cost more in page faults than the inner products do.
        gathered = self._vectors.take(
            rows, axis=0, out=self._gathered[: len(rows)], mode="clip"
        )
        return np.einsum("ij,j->i", gathered, query).astype(np.int64)


def _top_k_per_band(
    rows: np.ndarray, scores: np.ndarray, bands: Sequence[tuple[int, int]], k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    order = np.lexsort((rows, -scores))
    rows, scores = rows[order], scores[order]
    band_ranges = np.searchsorted(
        -scores, [(-ceiling, 1 - floor) for floor, ceiling in bands]
    ).tolist()
    return [
        (rows[start:stop][:k], scores[start:stop][:k]) for start, stop in band_ranges
    ]


def _words(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint64)
