"""Exact k-nearest-neighbour search over sparse vectors, using a block-max inverted index."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from crystalyard.llm.workers import sizes_to_offsets, iter_slices_by_size, runs

BLOCK_SIZE = 1024

# Weights are quantized to multiples of this, so dot products are exact and summation order cannot affect ties.
_WEIGHT_QUANTUM = 2.0**-24
# Terms in more than this fraction of a block's vectors are stored densely and scored in one matrix multiplication.
_DENSE_THRESHOLD = 0.15
_POSTINGS_PER_BATCH = 1 << 14


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout: offsets (``bounds``) into each one's unique ``terms`` and positive ``weights``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def size(self) -> int:
        """The number of vectors."""
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Return the index of the vector that each entry of ``terms`` belongs to."""
        return np.repeat(np.arange(self.size, dtype=np.int32), np.diff(self.bounds))

    def take(self, indices: np.ndarray) -> SparseVectors:
        """Return the vectors at the given indices."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        positions = runs(self.bounds[indices], sizes)
        return SparseVectors(
            sizes_to_offsets(sizes), self.terms[positions], self.weights[positions]
        )


class BlockMaxIndex:
    """Inverted index that stores each term's maximum weight per block. Vectors get sequential IDs and need norm <= 1.

    The maxima give an upper bound on a query's dot product with any vector in a block, as does the norm of the query
    restricted to the block's terms. Blocks are scanned in order for a batch of queries, and a query skips any block
    whose upper bound does not exceed its current k-th best score. Similar vectors should share a block.
    """

    def __init__(self, blocks: Iterable[SparseVectors]):
        self._blocks = list(map(_PostingBlock, blocks))
        self.n_skipped = 0

    def nearest(
        self, queries: SparseVectors, k: int, n_targets: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` vectors by dot product for each query. Lower IDs win ties.

        If fewer than ``k`` vectors share a term with a query, its row is padded with ID -1 and score 0.
        If ``n_targets`` is set, a query terminates early once none of the first ``n_targets`` vectors can be in
        its top ``k``. Its row then holds the best results so far; all other rows are exact.
        """
        top_ids = np.full((queries.size, k), -1)
        top_scores = np.zeros((queries.size, k))
        unique_terms, term_idx = np.unique(queries.terms, return_inverse=True)
        query_ids = queries.owners().astype(np.intp)
        weights = _quantize_weights(queries.weights)
        block_start = 0
        for block in self._blocks:
            if n_targets is not None and block_start >= n_targets:
                is_active = (
                    ((top_ids >= 0) & (top_ids < n_targets)).any(axis=1).take(query_ids)
                )
                query_ids = query_ids[is_active]
                weights = weights[is_active]
                term_idx = term_idx[is_active]
                is_used = np.bincount(term_idx, minlength=len(unique_terms)) > 0
                unique_terms = unique_terms[is_used]
                term_idx = (np.cumsum(is_used) - 1).take(term_idx)
            list_ids = block.lists_of(unique_terms).take(term_idx)
            hits = np.flatnonzero(list_ids >= 0)
            hit_queries = query_ids.take(hits)
            list_ids = list_ids.take(hits)
            hit_weights = weights.take(hits)
            can_improve = (
                block.bounds(queries.size, hit_queries, list_ids, hit_weights)
                > top_scores[:, -1]
            )
            to_score = np.flatnonzero(can_improve)
            hits = np.flatnonzero(can_improve.take(hit_queries))
            self.n_skipped += queries.size - len(to_score)
            if len(to_score):
                scores = block.scores(
                    len(to_score),
                    (np.cumsum(can_improve) - 1)[hit_queries[hits]],
                    list_ids[hits],
                    hit_weights[hits],
                )
                top_ids[to_score], top_scores[to_score] = _merged(
                    top_ids[to_score], top_scores[to_score], scores, block_start
                )
            block_start += block.size
        return top_ids, top_scores


class _PostingBlock:
    """Posting lists for one block of vectors. Terms missing from the block map to list ID -1."""

    def __init__(self, vectors: SparseVectors):
        self.size = vectors.size
        term_order = np.argsort(vectors.terms, kind="stable")
        vector_ids = vectors.owners()[term_order]
        weights = _quantize_weights(vectors.weights[term_order]).astype(np.float32)
        self._terms, starts, sizes = np.unique(
            vectors.terms[term_order], return_index=True, return_counts=True
        )
        self._maxima = np.maximum.reduceat(weights, starts)
        self._longest = (
            np.sqrt(np.bincount(vector_ids, weights.astype(float) ** 2).max(initial=0))
            + _WEIGHT_QUANTUM
        )

        is_dense = sizes > max(_DENSE_THRESHOLD * self.size, 1)
        self._rows = np.where(is_dense, np.cumsum(is_dense) - 1, -1).astype(np.int32)
        rows = np.repeat(self._rows, sizes)
        self._dense = np.zeros((is_dense.sum(), self.size), np.float32)
        self._dense[rows[rows >= 0], vector_ids[rows >= 0]] = weights[rows >= 0]
        self._starts = sizes_to_offsets(sizes * ~is_dense).astype(np.int32)
        self._owners = vector_ids[rows < 0].astype(np.min_scalar_type(self.size))
        self._weights = weights[rows < 0]

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        if not len(self._terms):
            return np.full(len(terms), -1)
        positions = np.searchsorted(self._terms, terms)
        return np.where(
            self._terms.take(positions, mode="clip") == terms, positions, -1
        )

    def bounds(
        self,
        n_queries: int,
        query_ids: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on each query's score in this block. The arrays have one entry per query term."""
        block_max_bound = np.bincount(
            query_ids, weights * self._maxima.take(list_ids), n_queries
        )
        return np.minimum(
            block_max_bound,
            np.sqrt(np.bincount(query_ids, weights**2, n_queries)) * self._longest,
        )

    def scores(
        self,
        n_queries: int,
        query_ids: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return the dot product of every query with every vector in this block."""
        rows = self._rows.take(list_ids)
        dense_queries = np.zeros((n_queries, len(self._dense) + 1))
        dense_queries[query_ids, rows] = weights
        scores = dense_queries[:, :-1] @ self._dense.astype(float)

        sparse = np.flatnonzero(rows < 0)
        row_offsets = query_ids[sparse] * self.size
        weights = weights[sparse]
        starts = self._starts.take(list_ids[sparse])
        sizes = (self._starts.take(list_ids[sparse] + 1) - starts).astype(np.intp)
        for batch in iter_slices_by_size(sizes, _POSTINGS_PER_BATCH):
            postings = runs(starts[batch], sizes[batch])
            flat_idx = row_offsets[batch].repeat(sizes[batch])
            products = weights[batch].repeat(sizes[batch])
            flat_idx += self._owners.take(postings)
            products *= self._weights.take(postings)
            np.add.at(scores.reshape(-1), flat_idx, products)
        return scores


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    return np.ceil(weights / _WEIGHT_QUANTUM) * _WEIGHT_QUANTUM


def _merged(
    top_ids: np.ndarray, top_scores: np.ndarray, scores: np.ndarray, block_start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the ``scores`` of a block whose vector IDs begin at ``block_start`` into the running top-k results."""
    n_queries, k = top_ids.shape
    is_candidate = scores > top_scores[:, -1:]
    if len(to_prune := np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > k)):
        is_candidate[to_prune] = (
            scores[to_prune] >= np.partition(scores[to_prune], -k, axis=1)[:, -k, None]
        )
    rows, columns = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
    query_ids = np.concatenate([np.repeat(np.arange(n_queries), k), rows])
    all_ids = np.append(top_ids, block_start + columns)
    all_scores = np.append(top_scores, scores[rows, columns])
    order = np.lexsort((-all_scores, query_ids))
    top_k = order[sizes_to_offsets(np.bincount(query_ids))[:-1, None] + np.arange(k)]
    return all_ids[top_k], all_scores[top_k]
