"""Build bag-of-words examples from a bounded sample of labelled texts, and score stems associated with toxicity."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from crystalyard.llm.corpus import CLEAN_TEXT_SQL, bounded_sample
from crystalyard.llm.neighbours import SparseVectors
from crystalyard.llm.word_hashes import HashedWords, mixed
from crystalyard.llm.workers import sizes_to_offsets, iter_text_slices
from crystalyard.session import checkpoint_to_parquet

# A word's stems are its prefixes of these lengths, including the full word.
STEM_LENGTHS = (*range(3, 10), sys.maxsize)
SLICE_BYTES = 1 << 19

# Minimum fraction of matching MinHash values for near-duplicates; estimates the Jaccard similarity of word bigrams.
_NEAR_DUPLICATE_THRESHOLD = 0.8
_BANDS, _BAND_SIZE = 16, 4
_PREFILTER_SIZE = 1 << 18


class WordCounts:
    """Word counts for a batch of texts: the sorted distinct word ``hashes``, and per-text ``counts`` indexing them."""

    def __init__(self, texts: Sequence[str]):
        self.words = HashedWords(texts)
        self.hashes, word_indices = np.unique(self.words.hashes, return_inverse=True)
        self._specimens, n_distinct = np.empty(len(self.hashes), np.int64), max(
            len(self.hashes), 1
        )
        self._specimens[word_indices] = np.arange(len(word_indices))
        text_indices = np.repeat(np.arange(len(texts)), np.diff(self.words.bounds))
        text_word_keys, counts = np.unique_counts(
            text_indices * n_distinct + word_indices
        )
        bounds = np.searchsorted(text_word_keys, np.arange(len(texts) + 1) * n_distinct)
        self.counts = SparseVectors(bounds, text_word_keys % n_distinct, counts)

    def stems(self) -> np.ndarray:
        """Return one row of stem hashes per distinct word, ordered by stem length and zero-padded."""
        stems = np.column_stack(
            [self.words.prefixes(length, self._specimens) for length in STEM_LENGTHS]
        )
        stems[:, 1:][stems[:, 1:] == stems[:, :-1]] = 0
        return stems

    def spelling(self, word_idx: int) -> str:
        """Return the text of the distinct word at the given index."""
        return self.words.spelling(self._specimens[word_idx])


class TrainingExamples(NamedTuple):
    """Deduplicated labelled texts. ``counts`` refers to words by index into ``vocabulary``, which covers all texts.

    ``families`` holds each example's near-duplicate cluster ID, which is the index of the cluster's first example.
    """

    doc_ids: np.ndarray
    toxic: np.ndarray
    families: np.ndarray
    vocabulary: np.ndarray
    counts: SparseVectors


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Return ``doc_id``, ``toxic`` and the full ``text`` for a sample of labelled texts, ordered by hash.

    The sample is limited by ``max_examples`` and ``max_bytes``. Exact duplicates are merged into one example with
    their majority label. This uses map-side partial aggregation, so large duplicate groups do not cause skew.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(expr("max(boolean(toxic)) AS toxic"))
    )
    deduplicated = checkpoint_to_parquet(
        documents.selectExpr("doc_id", f"{CLEAN_TEXT_SQL} AS text")
        .join(broadcast(bounded_sample(doc_labels, max_examples)), "doc_id")
        .groupBy("text")
        .agg(
            expr("bigint(min(doc_id)) AS doc_id"),
            expr("avg(int(toxic)) >= 0.5 AS toxic"),
        )
        .selectExpr("*", "sha2(text, 256) AS digest", "octet_length(text) AS n_bytes")
    )
    sizes = (
        deduplicated.select("digest", "n_bytes").orderBy("digest").take(max_examples)
    )
    n_sampled = np.searchsorted(
        np.cumsum([row.n_bytes for row in sizes]), max_bytes, "right"
    )
    sampled = deduplicated.filter(
        col("digest") <= (sizes[n_sampled - 1].digest if n_sampled else "")
    )
    return sampled.toArrow().sort_by("digest")


def build_examples(sample: pa.Table) -> tuple[TrainingExamples, np.ndarray]:
    """Return training examples for the output of ``sample_labelled_texts``, and the stems of each vocabulary word."""

    def iter_batches() -> Iterator[WordCounts]:
        yield WordCounts([])
        yield from (
            WordCounts(sample["text"][rows].to_pylist())
            for rows in iter_text_slices(sample["text"], SLICE_BYTES)
        )

    vocabulary = np.unique_counts(
        np.concatenate([batch.hashes for batch in iter_batches()])
    ).values
    stems = np.empty((len(vocabulary), len(STEM_LENGTHS)), np.uint64)
    batch_results = []
    for batch in iter_batches():
        vocab_indices, (bounds, word_indices, counts) = (
            lookup_indices(vocabulary, batch.hashes),
            batch.counts,
        )
        stems[vocab_indices] = batch.stems()
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        batch_results.append(
            (
                np.diff(bounds),
                vocab_indices[word_indices],
                counts,
                _minhash_signatures(batch.words),
            )
        )
    sizes, word_indices, counts, signatures = map(np.concatenate, zip(*batch_results))
    doc_ids, toxic = (sample[name].to_numpy() for name in ("doc_id", "toxic"))
    return (
        TrainingExamples(
            doc_ids,
            toxic,
            _cluster_near_duplicates(signatures),
            vocabulary,
            SparseVectors(sizes_to_offsets(sizes), word_indices, counts),
        ),
        stems,
    )


def score_stems(
    examples: TrainingExamples,
    stems: np.ndarray,
    subset_masks: Sequence[np.ndarray],
    min_lift: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted stems associated with toxicity in any example subset, with per-subset G statistic and lift.

    Both scores are 0 for subsets in which the stem does not qualify. Each distinct word in an example counts as one
    occurrence of its stems, and a near-duplicate cluster is represented by its first example. *Lift* is
    ``(toxic_rate - base_rate) / (1 - base_rate)``. A stem qualifies if its lift reaches ``min_lift`` and its toxic
    occurrences come from at least two clusters, so a single text can never qualify a stem.
    """
    example_indices = examples.counts.owners()
    word_indices = examples.counts.terms
    candidates = np.unique_counts(
        stems[np.unique_counts(word_indices[examples.toxic[example_indices]]).values]
    ).values
    candidates = candidates[candidates > 0]
    stem_indices = np.column_stack(
        [lookup_indices(candidates, column) for column in stems.T]
    )
    stem_word_indices, stem_indices = (
        np.flatnonzero(stem_indices >= 0) // len(STEM_LENGTHS),
        stem_indices[stem_indices >= 0],
    )

    def aggregate_by_stem(
        ufunc: np.ufunc, initial: int, mask: np.ndarray, values: np.ndarray | int
    ) -> np.ndarray:
        by_word = np.full(len(stems), initial, np.int32)
        by_stem = np.full(len(candidates), initial, np.int32)
        ufunc.at(by_word, word_indices[mask], np.int32(values))
        ufunc.at(by_stem, stem_indices, by_word[stem_word_indices])
        return by_stem

    g_stats, lifts = np.zeros((2, len(subset_masks), len(candidates)))
    for subset_mask, g_stat, lift in zip(subset_masks, g_stats, lifts):
        is_representative = subset_mask & (
            examples.families == np.arange(len(subset_mask))
        )
        in_toxic = (is_representative & examples.toxic)[example_indices]
        in_clean = (is_representative & ~examples.toxic)[example_indices]
        n_toxic = aggregate_by_stem(np.add, 0, in_toxic, 1)
        n_clean = aggregate_by_stem(np.add, 0, in_clean, 1)
        first_example = aggregate_by_stem(
            np.minimum, len(subset_mask), in_toxic, example_indices[in_toxic]
        )
        in_multiple_clusters = first_example < aggregate_by_stem(
            np.maximum, 0, in_toxic, example_indices[in_toxic]
        )
        base_rate = ((is_representative & examples.toxic).sum() + 0.5) / (
            is_representative.sum() + 1
        )
        qualifies = in_multiple_clusters & (
            n_toxic >= (base_rate + min_lift * (1 - base_rate)) * (n_toxic + n_clean)
        )
        n_toxic, n_clean, n_total = (
            n_toxic[qualifies],
            n_clean[qualifies],
            (n_toxic + n_clean)[qualifies],
        )
        g_terms = n_toxic * np.log(n_toxic / (base_rate * n_total)), n_clean * np.log(
            n_clean.clip(1) / ((1 - base_rate) * n_total)
        )
        g_stat[qualifies], lift[qualifies] = 2 * sum(g_terms), (
            n_toxic / n_total - base_rate
        ) / (1 - base_rate)
    is_selected = g_stats.any(axis=0)
    return candidates[is_selected], g_stats[:, is_selected], lifts[:, is_selected]


def lookup_indices(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``sorted_hashes``, or -1 if it is absent."""
    indices = np.full(hashes.shape, -1, np.int32)
    is_candidate = np.ones(hashes.shape, bool)
    if len(sorted_hashes) < _PREFILTER_SIZE / 4:
        # Prefiltering on the low bits rejects most hashes far more cheaply than a binary search.
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[sorted_hashes.view(np.int64) & _PREFILTER_SIZE - 1] = True
        is_candidate = prefilter.take(hashes.view(np.int64) & _PREFILTER_SIZE - 1)
    positions = np.searchsorted(sorted_hashes, candidates := hashes[is_candidate])
    indices[is_candidate] = np.where(
        sorted_hashes.take(positions, mode="clip") == candidates, positions, -1
    )
    return indices


def _minhash_signatures(words: HashedWords) -> np.ndarray:
    has_words = np.diff(words.bounds) > 0
    next_hashes = np.roll(words.hashes, -1)
    next_hashes[words.bounds[1:][has_words] - 1] = 0
    bigrams = mixed(words.hashes) + next_hashes
    signatures = np.zeros((len(has_words), _BANDS * _BAND_SIZE), np.uint32)
    for column, multiplier in enumerate(
        np.random.PCG64(0).random_raw(_BANDS * _BAND_SIZE) | 1
    ):
        signatures[has_words, column] = np.minimum.reduceat(
            bigrams * multiplier, words.bounds[:-1][has_words]
        )
    return signatures.reshape(-1, _BANDS, _BAND_SIZE)


def _cluster_near_duplicates(signatures: np.ndarray) -> np.ndarray:
    """Assign cluster IDs, comparing each text only with the first in its LSH bucket so large clusters add no cost."""
    cluster_ids = np.arange(len(signatures))
    for band in signatures.swapaxes(0, 1):
        _, first_indices, bucket_ids = np.unique(
            band, axis=0, return_index=True, return_inverse=True
        )
        is_duplicate = (signatures == signatures[first_indices[bucket_ids]]).mean(
            axis=(1, 2)
        ) >= _NEAR_DUPLICATE_THRESHOLD
        cluster_ids = np.where(
            is_duplicate,
            np.minimum(cluster_ids, first_indices[bucket_ids]),
            cluster_ids,
        )
    while (cluster_ids[cluster_ids] != cluster_ids).any():
        cluster_ids = cluster_ids[cluster_ids]
    return cluster_ids
