"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Each word maps to one term, weighted by ``sqrt(frequency) * idf * boost``. Without boosting, a document's
neighbours would match its topic and language rather than its tone. A word whose stem is associated with toxic
labels (a *selected* stem) therefore maps to that stem, which generalizes to rare inflections, and its boost
grows with the confidence in that association. Any other word is its own term, with a boost of 1.

Neighbour votes are weighted by similarity and calibrated to probabilities with Platt scaling, fitted on
out-of-fold votes. Held-out examples and their near-duplicates are excluded from both the index and the boosts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crystalyard.llm.corpus import CLEAN_TEXT_SQL
from crystalyard.llm.examples import (
    SLICE_BYTES,
    STEM_LENGTHS,
    TrainingExamples,
    WordCounts,
    lookup_indices,
    build_examples,
    sample_labelled_texts,
    score_stems,
)
from crystalyard.llm.neighbours import BLOCK_SIZE, BlockMaxIndex, SparseVectors
from crystalyard.llm.workers import (
    sizes_to_offsets,
    distribute_package,
    iter_text_slices,
    make_text_udf,
)

_NUM_FOLDS = 5
_NUM_LANDMARKS = 256
_QUERIES_PER_BATCH = 256
_PREDICTION_SCHEMA = """struct<score: double, terms: array<string>,
    evidence: array<struct<doc_id: long, toxic: boolean, similarity: double>>>"""


@dataclass(frozen=True)
class ToxicityConfig:
    """Size limits and hyperparameters of the toxicity model.

    ``max_examples`` and ``max_example_bytes`` cap the count and total size of the labelled sample, which bounds all
    collected and broadcast data. For ``min_lift`` see ``score_stems``. A stem's boost is ``max_emphasis`` raised to
    its lift, with the exponent scaled down when the G statistic is below ``full_evidence``. A neighbour's vote is
    weighted by its cosine similarity raised to ``sharpness``; ``doubt`` is the weight of a prior "not toxic" vote.

    ``acquit_early`` enables early termination: the search stops once enough non-toxic examples are closer to a text
    than the closest toxic one, since its vote is then 0 regardless of the exact neighbours. Scores are unchanged,
    but the evidence for such a text lists those examples, which may not be its nearest neighbours.
    """

    max_examples: int = 20_000
    max_example_bytes: int = 64 << 20
    max_emphasis: float = 30.0
    full_evidence: float = 20.0
    min_lift: float = 0.5
    neighbours: int = 9
    sharpness: float = 8.0
    doubt: float = 0.25
    acquit_early: bool = False


def score_toxicity(
    documents: DataFrame, labels: DataFrame, settings: ToxicityConfig = ToxicityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` from 0 to 1, most boosted ``terms`` and neighbours as ``evidence``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Label rows containing nulls are ignored, and an ID
    with conflicting labels is toxic. Document frequencies are computed over all documents; an out-of-vocabulary
    word matches nothing and contributes to the text's norm with a document frequency of 1. A document's
    score depends only on its full text, so duplicates get the same score, and ties between neighbours are
    broken by content. A text that shares no term with any example, such as a null or empty one, gets no
    evidence and the lowest score. If there are no toxic examples, every score is 0. Other columns are
    ignored, and empty input produces no rows.
    """
    spark = documents.sparkSession
    distribute_package(spark)
    sample = sample_labelled_texts(
        documents, labels, settings.max_examples, settings.max_example_bytes
    )
    model = ToxicityModel.fit(sample, settings, partial(_compute_idf, documents))
    broadcast_model = spark.sparkContext.broadcast(model)
    slope, intercept = _fit_platt_scaling(
        _compute_out_of_fold_votes(spark, broadcast_model), model.examples
    )

    def predict(texts: pa.Array) -> list[tuple]:
        votes, terms, evidence = broadcast_model.value.all_voters.judge(
            texts.to_pylist()
        )
        return list(zip(_sigmoid(slope * votes + intercept).tolist(), terms, evidence))

    prediction = make_text_udf(spark, predict, _PREDICTION_SCHEMA, SLICE_BYTES)(
        expr(CLEAN_TEXT_SQL)
    )
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


@dataclass
class ToxicityModel:
    """Fitted state broadcast to tasks. Term IDs cover the vocabulary, then the selected ``stems``, then one unknown-word ID.

    ``panels`` holds the training masks: mask ``f`` excludes fold ``f``, and the last includes every example. ``evidence``
    and ``lifts`` have one row per mask and one column per stem. ``stems_of`` holds each word's selected stem IDs, or -1.
    """

    examples: TrainingExamples
    panels: Sequence[np.ndarray]
    stems: np.ndarray
    stems_of: np.ndarray
    evidence: np.ndarray
    lifts: np.ndarray
    idf: np.ndarray
    settings: ToxicityConfig

    @classmethod
    def fit(
        cls,
        sample: pa.Table,
        settings: ToxicityConfig,
        idf_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> ToxicityModel:
        """Fit on the output of ``sample_labelled_texts``. ``idf_fn(vocabulary, stems)`` returns the IDF of every term."""
        examples, all_stems = build_examples(sample)
        train_masks = [
            examples.families % _NUM_FOLDS != fold for fold in range(_NUM_FOLDS + 1)
        ]
        stems, g_statistics, lifts = score_stems(
            examples, all_stems, train_masks, settings.min_lift
        )
        idf = idf_fn(examples.vocabulary, stems)
        return cls(
            examples,
            train_masks,
            stems,
            lookup_indices(stems, all_stems),
            g_statistics,
            lifts,
            idf,
            settings,
        )

    @cached_property
    def all_voters(self) -> KnnClassifier:
        """The classifier over all examples, built once per worker process."""
        return KnnClassifier(self, panel=_NUM_FOLDS)


class KnnClassifier:
    """k-NN index over the unit vectors of training split ``panel``, with stems and boosts derived from that split only."""

    def __init__(self, model: ToxicityModel, panel: int):
        self._model = model
        self._evidence = _drop_overlapping_stems(
            np.append(model.evidence[panel], 0), model.stems_of
        )
        examples = model.examples
        settings = model.settings
        boost_exponents = np.minimum(
            self._evidence / settings.full_evidence, 1
        ) * np.append(model.lifts[panel], 0)
        self._emphasis = settings.max_emphasis**boost_exponents
        self._scales = model.idf * np.append(
            np.ones(len(examples.vocabulary)), self._emphasis
        )
        blocks = _partition_into_blocks(model, model.panels[panel])
        self._voters = np.concatenate([np.empty(0, np.int64), *blocks])
        self._n_watched = (
            int(examples.toxic[self._voters].sum()) if settings.acquit_early else None
        )
        self._terms_of_words, _ = self._terms(
            np.arange(len(examples.vocabulary)), model.stems_of
        )
        self._index = BlockMaxIndex(map(self._example_vectors, blocks))

    def judge(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, list[list[str]], list[list[tuple]]]:
        """Return each text's toxic share of the weighted vote, its most boosted terms and its neighbours."""
        model = self._model
        word_counts = WordCounts(texts)
        stem_ids = lookup_indices(model.stems, word_counts.stems())
        terms, best_stem_indices = self._terms(
            lookup_indices(model.examples.vocabulary, word_counts.hashes), stem_ids
        )
        votes, evidence = self._vote(
            len(texts),
            lambda batch: self._vectors(word_counts.counts.take(batch), terms),
        )

        boosts = self._emphasis[
            stem_ids[np.arange(len(best_stem_indices)), best_stem_indices]
        ]
        top_terms = []
        for words in np.split(
            word_counts.counts.terms, word_counts.counts.bounds[1:-1]
        ):
            top_words = words[
                (boosts[words] > 1) & (boosts[words] == boosts[words].max(initial=1))
            ]
            top_terms.append(
                sorted(
                    {
                        word_counts.spelling(word)[
                            : STEM_LENGTHS[best_stem_indices[word]]
                        ]
                        + "*"
                        for word in top_words
                    }
                )
            )
        return votes, top_terms, evidence

    def vote_on_examples(self, example_indices: np.ndarray) -> np.ndarray:
        """Return the toxic share of the weighted vote for the given examples."""
        return self._vote(
            len(example_indices),
            lambda batch: self._example_vectors(example_indices[batch]),
        )[0]

    def _vote(
        self, n_texts: int, get_vectors: Callable[[np.ndarray], SparseVectors]
    ) -> tuple[np.ndarray, list[list[tuple]]]:
        examples = self._model.examples
        settings = self._model.settings
        votes = []
        evidence = []
        for batch in _iter_batches(np.arange(n_texts), _QUERIES_PER_BATCH):
            for hits, dot_products in zip(
                *self._index.nearest(
                    get_vectors(batch), settings.neighbours, self._n_watched
                )
            ):
                neighbours, cosines = (
                    self._voters[hits[hits >= 0]],
                    dot_products[hits >= 0].clip(max=1).tolist(),
                )
                toxic = examples.toxic[neighbours].tolist()
                weights = [cosine**settings.sharpness for cosine in cosines]
                votes.append(
                    math.sumprod(weights, toxic) / (sum(weights) + settings.doubt)
                )
                evidence.append(
                    list(zip(examples.doc_ids[neighbours].tolist(), toxic, cosines))
                )
        return np.array(votes, float), evidence

    def _terms(
        self, word_ids: np.ndarray, stem_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's term ID and the column of its selected stem in ``stem_ids``, if it has one."""
        terms = word_ids.astype(np.int32)
        best_stem_indices = np.zeros(len(word_ids), np.int64)
        stemmed = np.flatnonzero((self._evidence > 0)[stem_ids].any(axis=1))
        best_stem_indices[stemmed] = self._evidence[stem_ids[stemmed]].argmax(axis=1)
        terms[stemmed] = (
            len(self._model.examples.vocabulary)
            + stem_ids[stemmed, best_stem_indices[stemmed]]
        )
        return terms, best_stem_indices

    def _example_vectors(self, example_indices: np.ndarray) -> SparseVectors:
        return self._vectors(
            self._model.examples.counts.take(example_indices), self._terms_of_words
        )

    def _vectors(
        self, counts: SparseVectors, word_to_term: np.ndarray
    ) -> SparseVectors:
        """Convert word counts to unit TF-IDF vectors. Words sharing a stem are summed; unknown words stay separate."""
        terms = word_to_term[counts.terms]
        n_terms = len(self._scales)
        stride = n_terms + len(word_to_term)
        keys = counts.owners() * np.int64(stride) + np.where(
            terms >= 0, terms, n_terms + counts.terms
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        row_indices, terms = np.divmod(keys, stride)
        terms = np.where(terms < n_terms, terms, -1).astype(np.int32)
        weights = np.sqrt(np.bincount(inverse, counts.weights)) * self._scales[terms]
        offsets = sizes_to_offsets(np.bincount(row_indices, minlength=counts.size))
        return SparseVectors(
            offsets,
            terms,
            weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
        )


def _partition_into_blocks(model: ToxicityModel, panel: np.ndarray) -> list[np.ndarray]:
    """Partition the examples in the training mask ``panel`` into index blocks.

    Toxic examples come first, so a toxic query can prune most other blocks. The longest non-toxic examples follow, as
    they are similar to most non-toxic texts. Each group is sorted by most common word (a proxy for language), then length.
    """
    (offsets, words, counts), toxic = model.examples.counts, model.examples.toxic

    def get_most_common_word(example: int) -> int:
        span = slice(offsets[example], offsets[example + 1])
        return (
            words[span][(counts[span] / model.idf[words[span]]).argmax()]
            if span.stop > span.start
            else -1
        )

    def batch_by_language(examples: np.ndarray) -> Iterator[np.ndarray]:
        return _iter_batches(
            np.array(sorted(examples, key=get_most_common_word), np.int64), BLOCK_SIZE
        )

    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    positives, negatives = (
        longest_first[(panel & class_mask)[longest_first]]
        for class_mask in (toxic, ~toxic)
    )
    return [
        *batch_by_language(positives),
        *batch_by_language(negatives[:_NUM_LANDMARKS]),
        *batch_by_language(negatives[_NUM_LANDMARKS:]),
    ]


def _drop_overlapping_stems(
    g_statistics: np.ndarray, stem_ids: np.ndarray
) -> np.ndarray:
    """Zero the G statistic of every stem that is outranked by another stem of the same word.

    Ties go to the longest stem, because a shorter one would also match harmless words.
    """
    candidates = stem_ids[(g_statistics > 0)[stem_ids].any(axis=1), ::-1]
    is_outranked = (
        np.arange(candidates.shape[1])
        != g_statistics[candidates].argmax(axis=1)[:, None]
    )
    return np.where(
        np.isin(np.arange(len(g_statistics)), candidates[is_outranked]), 0, g_statistics
    )


def _compute_idf(
    documents: DataFrame, vocabulary: np.ndarray, stems: np.ndarray
) -> np.ndarray:
    broadcast_terms = documents.sparkSession.sparkContext.broadcast((vocabulary, stems))
    n_terms = len(vocabulary) + len(stems)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Count documents per term within a partition. Term ID ``n_terms`` holds the total document count."""
        totals = np.zeros(n_terms + 1, np.int64)
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_text_slices(batch["text"], SLICE_BYTES)
        ):
            np.add.at(
                totals,
                _distinct_terms_per_text(
                    WordCounts(texts.to_pylist()), *broadcast_terms.value
                ),
                1,
            )
            totals[-1] += len(texts)
        yield pa.record_batch({"term": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = documents.selectExpr(f"{CLEAN_TEXT_SQL} AS text").mapInArrow(
        count_doc_frequencies, "term long, n long"
    )
    terms, sums = (
        column.to_numpy()
        for column in partial_counts.groupBy("term").sum("n").toArrow().columns
    )
    doc_frequencies = np.zeros(n_terms + 1)
    doc_frequencies[terms] = sums
    n_documents, doc_frequencies[-1] = doc_frequencies[-1], 1
    return 1 + np.log((1 + n_documents) / (1 + doc_frequencies))


def _distinct_terms_per_text(
    word_counts: WordCounts, vocabulary: np.ndarray, stems: np.ndarray
) -> np.ndarray:
    """Return the term IDs of vocabulary words and selected stems, deduplicated within each text."""
    word_ids = lookup_indices(vocabulary, word_counts.hashes)[word_counts.counts.terms]
    stem_ids = lookup_indices(stems, word_counts.stems())
    stemmed = np.flatnonzero((stem_ids >= 0).any(axis=1)[word_counts.counts.terms])
    matched_stems = stem_ids[word_counts.counts.terms[stemmed]]
    text_stem_keys = (
        word_counts.counts.owners()[stemmed, None] * np.int64(len(stems))
        + matched_stems
    )[matched_stems >= 0]
    return np.append(
        word_ids[word_ids >= 0],
        len(vocabulary) + np.unique(text_stem_keys) % max(len(stems), 1),
    )


def _compute_out_of_fold_votes(
    spark: SparkSession, model: Broadcast[ToxicityModel]
) -> pa.Table:
    """Return one ``example`` per near-duplicate group with its out-of-fold ``vote``. Runs one task per fold."""

    def score_folds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_ids = model.value.examples.families
        for fold in (fold for batch in batches for fold in batch["id"].to_pylist()):
            held_out = np.unique(group_ids[group_ids % _NUM_FOLDS == fold])
            votes = KnnClassifier(model.value, panel=fold).vote_on_examples(held_out)
            yield pa.record_batch({"example": held_out, "vote": votes})

    return (
        spark.range(_NUM_FOLDS, numPartitions=_NUM_FOLDS)
        .mapInArrow(score_folds, "example long, vote double")
        .toArrow()
    )


def _fit_platt_scaling(
    held_out: pa.Table, examples: TrainingExamples
) -> tuple[float, float]:
    """Fit Platt scaling to the held-out votes and return its slope and intercept."""
    toxic = examples.toxic[held_out["example"].to_numpy()]
    if not toxic.any():
        return 0.0, -np.inf
    features = np.column_stack([held_out["vote"].to_numpy(), np.ones(len(toxic))])
    targets = np.where(
        toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2)
    )
    # Weak L2 regularization towards a near-identity calibration stabilizes the fit when there are few examples.
    prior, l2_penalty = np.array([6.0, -3.0]), 0.05
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _sigmoid(features @ coefficients)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(
            hessian,
            features.T @ (probabilities - targets)
            + l2_penalty * (coefficients - prior),
        )
    return max(float(coefficients[0]), 0.0), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _iter_batches(indices: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (indices[start : start + size] for start in range(0, len(indices), size))
