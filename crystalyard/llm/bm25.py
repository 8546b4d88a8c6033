"""A BM25 inverted index with threshold retrieval using block-max WAND.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes" (SIGIR 2011).
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Hashable, Iterable, Iterator, Mapping
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from crystalyard.llm.workers import sizes_to_offsets, runs

K1 = 1.2
B = 0.75
BLOCK_SIZE = 32

# Minimum normalized score for a match; the margin absorbs floating-point error in sums.
MIN_NORMALIZED_SCORE = 1 - 1e-9


class CollectionStats(NamedTuple):
    """Collection-wide BM25 statistics. ``items_with`` holds document frequencies and may omit those equal to 1."""

    n_items: int
    mean_length: float
    items_with: Mapping[Hashable, int]


class Bm25Index:
    """Posting lists with the maximum impact of each list and each block.

    Impacts are normalized by their item's threshold, so any item matches at a score of 1. The threshold
    is the fraction ``min_score_ratios[item]`` of the item's score when queried with its own terms.
    """

    def __init__(
        self,
        keys: np.ndarray,
        items: np.ndarray,
        min_score_ratios: np.ndarray,
        block_size: int = BLOCK_SIZE,
        whole: CollectionStats | None = None,
        is_core: np.ndarray | None = None,
    ):
        """Build the index from one (term key, item ID) pair per term occurrence.

        When indexing one shard of a collection, pass global statistics as ``whole`` to get unsharded scores.
        ``is_core`` marks occurrences whose terms together always retrieve their item, regardless of score ratio.
        """
        n_items = max(len(min_score_ratios), 1)
        self._block_size = block_size
        self._keys, terms = np.unique(keys, return_inverse=True)
        postings, posting_ids, term_freqs = np.unique(
            terms * n_items + items, return_inverse=True, return_counts=True
        )
        terms, self._items = np.divmod(postings, n_items)
        list_sizes = np.bincount(terms)
        lengths = np.bincount(items, minlength=n_items)
        whole = whole or CollectionStats(
            n_items, lengths.mean(), dict(zip(self._keys.tolist(), list_sizes))
        )
        doc_freqs = np.array(
            [whole.items_with.get(key, 1) for key in self._keys.tolist()]
        )
        idf = np.log1p((whole.n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
        saturation = term_freqs + K1 * (
            1 - B + B * lengths[self._items] / (whole.mean_length or 1)
        )
        scores = idf[terms] * term_freqs * (K1 + 1) / saturation
        self.thresholds = min_score_ratios * np.bincount(
            self._items, scores, len(min_score_ratios)
        )
        if is_core is not None:
            core_postings = np.unique(posting_ids[is_core])
            core_scores = np.bincount(
                self._items[core_postings], scores[core_postings], len(min_score_ratios)
            )
            self.thresholds = np.where(
                core_scores > 0,
                np.minimum(self.thresholds, core_scores),
                self.thresholds,
            )
        self._impacts = scores / self.thresholds[self._items]

        self._starts = sizes_to_offsets(list_sizes)
        n_blocks = -(list_sizes // -block_size)
        self._first_blocks = sizes_to_offsets(n_blocks)
        block_starts = np.repeat(self._starts[:-1], n_blocks) + block_size * runs(
            0 * n_blocks, n_blocks
        )
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self.list_maxima = np.maximum.reduceat(self._impacts, self._starts[:-1])

    def terms_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the term ID (posting list index) of each key, or -1 if the key is not indexed."""
        positions = np.searchsorted(self._keys, keys)
        return np.where(np.append(self._keys, -1)[positions] == keys, positions, -1)

    def search(self, terms: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield ``(item, BM25 score)``, in item order, for items whose threshold the distinct query terms reach."""
        cursors = [
            cursor
            for term in terms
            for cursor in self._advance(self._starts[term], term, 0)
        ]
        while True:
            cursors.sort()
            bounds = accumulate(self.list_maxima[term] for _, _, term in cursors)
            pivot = next(
                (
                    cursor[0]
                    for cursor, bound in zip(cursors, bounds)
                    if bound >= MIN_NORMALIZED_SCORE
                ),
                None,
            )
            if pivot is None:
                return
            n_active = bisect_right(cursors, pivot, key=itemgetter(0))
            active, ahead = cursors[:n_active], cursors[n_active:]
            block_maxima, block_ends = zip(
                *(self._block_at(pos, term, pivot) for _, pos, term in active)
            )
            if sum(block_maxima) < MIN_NORMALIZED_SCORE:
                target = min(*block_ends, ahead[0][0] if ahead else sys.maxsize)
            elif active[0][0] < pivot:
                target = pivot
            else:
                if (
                    score := sum(self._impacts[pos] for _, pos, _ in active)
                ) >= MIN_NORMALIZED_SCORE:
                    yield pivot, float(score * self.thresholds[pivot])
                target = pivot + 1
            cursors = ahead + [
                cursor
                for _, pos, term in active
                for cursor in self._advance(pos, term, target)
            ]

    def _advance(self, pos: int, term: int, target: int) -> list[tuple[int, int, int]]:
        """Return the cursor ``[(item, pos, term)]`` at the first item >= ``target``, or ``[]`` if there is none."""
        end = self._starts[term + 1]
        pos = bisect_left(self._items, target, pos, end)
        return [(int(self._items[pos]), pos, term)] if pos < end else []

    def _block_at(self, pos: int, term: int, item: int) -> tuple[float, int]:
        """Return the maximum impact of the block that would contain the item, and the first item ID past that block."""
        start = self._starts[term]
        end = self._starts[term + 1]
        if (pos := bisect_left(self._items, item, pos, end)) == end:
            return 0.0, sys.maxsize
        block = (pos - start) // self._block_size
        last_pos = min(start + (block + 1) * self._block_size, end) - 1
        return (
            self._block_maxima[self._first_blocks[term] + block],
            int(self._items[last_pos]) + 1,
        )
