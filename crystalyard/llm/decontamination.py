"""Detect benchmark items in training text with per-passage BM25 retrieval followed by overlap verification.

Terms are word trigrams, ignoring case, punctuation and spacing; a shorter question or answer forms a single
term. Passages overlap by half, so every span of up to ``PASSAGE_STRIDE`` words is fully contained in one of
them. Indexes are loaded on the executors, so documents are never shuffled. A benchmark too large for one index
is sharded into several of bounded size, which tasks build and write to the shared scratch directory. Terms are
hashes, so each text is tokenized once regardless of the number of shards. Term statistics are always computed
over the full benchmark, so sharding does not affect scores.
"""

from __future__ import annotations

import math
import pickle
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    collect_set,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from crystalyard.llm.bm25 import MIN_NORMALIZED_SCORE, Bm25Index, CollectionStats
from crystalyard.llm.corpus import CLEAN_TEXT_SQL
from crystalyard.llm.word_hashes import HashedWords, mixed
from crystalyard.llm.workers import (
    ddl_to_arrow_type,
    sizes_to_offsets,
    create_file,
    open_file,
    runs,
    distribute_package,
    iter_text_slices,
)
from crystalyard.session import new_scratch_dir, checkpoint_to_parquet
from crystalyard.sources import files

TERM_NGRAM_SIZE = 3
PASSAGE_STRIDE = 64

_INDEX_CACHE_SIZE = 8
_SLICE_BYTES = 1 << 18
_ITEM_OVERHEAD_BYTES = 16
_LEAK_SCHEMA = """struct<item_id: long, bm25: double, question_overlap: double, answer_overlap: double,
    matched_words: long, longest_run: long>"""


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds that define a leak.

    A passage retrieves an item if its BM25 score reaches the lowest of: ``min_score_share`` of the item's
    self-score, the average score of ``enough_terms`` of its terms, and the score of its question and answer
    occurring separately. A word of the item is matched if it is part of an n-gram of ``match_words`` words that
    also occurs in or near those passages. The item has leaked if any of the following holds:

    - at least ``min_overlap`` of its question or answer is matched, with at least ``min_matched`` words in total;
    - ``min_run`` consecutive words are matched, or all of its words are;
    - a complete question or answer of at least ``min_alone`` words is matched;
    - the complete answer follows the complete question, with a gap of at most their combined word count minus
      two (a one-word gap is always allowed). A short item therefore needs both parts to match, so neither a
      generic question nor "None of the above" counts as a leak on its own.

    In scripts without spaces, each character is a word and has a weight of 0.5 towards the three word-count
    minimums. ``index_bytes`` is the target size of the item text in each index shard.
    """

    min_score_share: float = 0.35
    enough_terms: int = 8
    match_words: int = 5
    min_overlap: float = 0.6
    min_matched: int = 10
    min_run: int = 13
    min_alone: int = 8
    index_bytes: int = 4 << 20


def find_leaks(
    documents: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per document and leaked benchmark item, with the best BM25 score and overlap metrics.

    ``items`` must have ``item_id`` and either ``text`` or ``question`` and ``answer``; ``text`` takes precedence.
    A text is split into question and answer at its last question mark; if it has none, its last quarter is
    treated as the answer. An overlap is null if the item lacks that part. Null parts are treated as empty, and
    items are deduplicated. A single-word item only matches a document consisting of that word, and an empty
    item never matches. Documents are never truncated. Null and empty documents have no leaks, duplicate
    documents are each reported, and all matching items are returned. Other columns are ignored. The result is
    empty if either input is empty.
    """
    return documents.select("doc_id", inline(_leak_column(items, criteria)))


def drop_contaminated(
    documents: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return the documents with no leaks according to ``find_leaks``, preserving all columns."""
    return documents.filter(size(_leak_column(items, criteria)) == 0)


class Passages:
    """Concatenated word hashes for a batch of texts, zero-padded so that no passage spans two texts."""

    def __init__(self, texts: Sequence[str]):
        words = HashedWords(texts)
        self.sizes = np.diff(words.bounds)
        self.bounds = sizes_to_offsets(
            self.sizes + PASSAGE_STRIDE + -self.sizes % PASSAGE_STRIDE
        )
        self.words = np.zeros(self.bounds[-1], np.uint64)
        self.words[runs(self.bounds[:-1], self.sizes)] = words.hashes


class _BenchmarkItem(NamedTuple):
    """A tokenized benchmark item. If ``has_parts`` is false, its last quarter serves as a proxy for the answer."""

    words: np.ndarray
    weights: np.ndarray
    n_asked: int
    has_parts: bool

    def parts(self) -> list[np.ndarray]:
        return [
            part
            for part in np.split(self.words, [self.n_asked] if self.has_parts else [])
            if len(part)
        ]

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the term hashes within the parts, and those spanning their boundary, which a document may lack."""
        part_terms = [
            _hash_ngrams(part, min(len(part), TERM_NGRAM_SIZE)) for part in self.parts()
        ]
        boundary_words = self.words[
            max(self.n_asked - TERM_NGRAM_SIZE + 1, 0) : self.n_asked
            + TERM_NGRAM_SIZE
            - 1
        ]
        boundary_terms = _hash_ngrams(
            boundary_words if len(part_terms) == 2 else boundary_words[:0],
            TERM_NGRAM_SIZE,
        )
        return np.concatenate([boundary_terms[:0], *part_terms]), boundary_terms


class ItemMatcher:
    """A BM25 index over rows of ``item_id``, ``question`` and ``answer``.

    If the answer is null, the last quarter of the question is used instead. When ``items`` is a single shard,
    ``collection_stats`` provides the statistics of the full benchmark.
    """

    def __init__(
        self,
        items: Sequence[Row],
        criteria: LeakCriteria,
        collection_stats: CollectionStats | None = None,
    ):
        self._criteria = criteria
        self._ids = [item_id for item_id, _, _ in items]
        self._items = list(_tokenize_items([parts for _, *parts in items]))
        self._widths = {TERM_NGRAM_SIZE} | {
            min(len(part), TERM_NGRAM_SIZE)
            for item in self._items
            for part in item.parts()
        }
        term_groups = [terms for item in self._items for terms in item.terms()]
        sizes = np.array(list(map(len, term_groups)), np.int64)
        item_indices, is_boundary = np.divmod(
            np.repeat(np.arange(len(term_groups)), sizes), 2
        )
        thresholds = np.minimum(
            criteria.min_score_share,
            criteria.enough_terms / (sizes[::2] + sizes[1::2]).clip(1),
        )
        all_terms = np.concatenate([np.empty(0, np.int64), *term_groups])
        self._index = Bm25Index(
            all_terms,
            item_indices,
            thresholds,
            whole=collection_stats,
            is_core=is_boundary == 0,
        )

    def leaks(self, passages: Passages) -> list[list[tuple]]:
        """Return the list of leaks for each text."""
        bounds, candidates = passages.bounds, {}
        for start, terms in self._promising_passages(passages.words):
            doc_idx = int(np.searchsorted(bounds, start, "right")) - 1
            for item_idx, score in self._index.search(terms):
                if len(self._items[item_idx].words) > 1 or passages.sizes[doc_idx] == 1:
                    candidates.setdefault((doc_idx, item_idx), []).append(
                        (start, score)
                    )
        leaks_by_doc = [[] for _ in passages.sizes]
        for (doc_idx, item_idx), hits in sorted(candidates.items()):
            doc_words = passages.words[bounds[doc_idx] : bounds[doc_idx + 1]]
            starts, scores = np.array(hits).T
            offsets = (starts - bounds[doc_idx]).astype(int)
            contexts = [
                doc_words[max(offset - PASSAGE_STRIDE, 0) : offset + 3 * PASSAGE_STRIDE]
                for offset in offsets
            ]
            if overlaps := _verify_leak(
                self._items[item_idx], contexts, self._criteria
            ):
                leaks_by_doc[doc_idx].append(
                    (self._ids[item_idx], scores.max(), *overlaps)
                )
        return leaks_by_doc

    def _promising_passages(self, words: np.ndarray) -> Iterator[tuple[int, set[int]]]:
        """Yield the start offset and term IDs of each passage that has a WAND pivot.

        This vectorizes the first step of WAND across all passages: a passage is skipped if the score upper
        bounds of its posting lists sum to less than the threshold.
        """
        term_matrix = np.full((len(words), len(self._widths)), -1)
        for column, ngram_size in enumerate(self._widths):
            term_matrix[: len(words) - ngram_size + 1, column] = self._index.terms_of(
                _hash_ngrams(words, ngram_size)
            )
        positions = np.nonzero(term_matrix >= 0)[0]
        terms = term_matrix[term_matrix >= 0]
        upper_bounds = np.bincount(
            positions // PASSAGE_STRIDE,
            self._index.list_maxima[terms],
            len(words) // PASSAGE_STRIDE + 1,
        )
        for start in PASSAGE_STRIDE * np.flatnonzero(
            (upper_bounds[:-1] > 0)
            & (upper_bounds[:-1] + upper_bounds[1:] >= MIN_NORMALIZED_SCORE)
        ):
            lo, hi = np.searchsorted(positions, [start, start + 2 * PASSAGE_STRIDE])
            yield start, set(terms[lo:hi].tolist())


def _verify_leak(
    item: _BenchmarkItem, contexts: Sequence[np.ndarray], criteria: LeakCriteria
) -> tuple | None:
    """Return the question overlap, answer overlap, matched word count and longest run, or None if not a leak."""
    matched, longest_run = _match_ngrams(item.words, contexts, criteria.match_words)
    if len(parts := item.parts()) == 2 and any(
        _answer_follows_question(*parts, context) for context in contexts
    ):
        matched[:], longest_run = True, max(longest_run, *map(len, parts))
    part_matches = list(
        zip(np.split(matched, [item.n_asked]), np.split(item.weights, [item.n_asked]))
    )
    overlaps = [float(mask.mean()) if len(mask) else None for mask, _ in part_matches]
    meets_min_overlap = (
        max(overlap or 0 for overlap in overlaps) >= criteria.min_overlap
    )
    has_leaked = (
        (meets_min_overlap and item.weights @ matched >= criteria.min_matched)
        or longest_run * item.weights.mean() >= criteria.min_run
        or matched.all()
        or (
            item.has_parts
            and any(
                mask.all() and weights.sum() >= criteria.min_alone
                for mask, weights in part_matches
            )
        )
    )
    return (*overlaps, int(matched.sum()), longest_run) if has_leaked else None


def _answer_follows_question(
    question: np.ndarray, answer: np.ndarray, context: np.ndarray
) -> bool:
    def find_occurrences(part: np.ndarray) -> list[int]:
        return [
            pos
            for pos in np.flatnonzero(context == part[0])
            if np.array_equal(context[pos : pos + len(part)], part)
        ]

    max_gap = max(len(question) + len(answer) - 2, 1)
    answer_starts = find_occurrences(answer)
    return any(
        0 <= a_start - q_start - len(question) <= max_gap
        for q_start in find_occurrences(question)
        for a_start in answer_starts
    )


def _match_ngrams(
    words: np.ndarray, contexts: Sequence[np.ndarray], ngram_size: int
) -> tuple[np.ndarray, int]:
    """Return a mask of the words covered by an n-gram found in ``contexts``, and the longest matched run length.

    ``ngram_size`` is capped at the number of words.
    """
    ngram_size = min(ngram_size, len(words))
    context_ngrams = {
        ngram
        for context in contexts
        for ngram in _iter_ngrams(context.tolist(), ngram_size)
    }
    matched = np.zeros(len(words), bool)
    longest_run = 0
    streak = 0
    for pos, ngram in enumerate(_iter_ngrams(words.tolist(), ngram_size)):
        streak = streak + 1 if ngram in context_ngrams else 0
        if streak:
            matched[pos : pos + ngram_size], longest_run = True, max(
                longest_run, streak + ngram_size - 1
            )
    return matched, longest_run


def _leak_column(items: DataFrame, criteria: LeakCriteria) -> Column:
    """Build an array column of the leaks found in ``text``."""
    uris = _write_indexes(items, criteria)
    leaks_type = ddl_to_arrow_type(f"array<{_LEAK_SCHEMA}>")

    def search(texts: pa.Array) -> pa.Array:
        leaks_by_doc = [[] for _ in range(len(texts))]
        batches = [
            (rows, Passages(texts[rows].to_pylist()))
            for rows in iter_text_slices(texts, _SLICE_BYTES)
        ]
        for matcher in map(_load_index, uris):
            for rows, passages in batches:
                for leaks, shard_leaks in zip(
                    leaks_by_doc[rows], matcher.leaks(passages)
                ):
                    leaks.extend(shard_leaks)
        return pa.array(leaks_by_doc, leaks_type)

    return arrow_udf(search, f"array<{_LEAK_SCHEMA}>")(expr(CLEAN_TEXT_SQL))


@lru_cache(maxsize=_INDEX_CACHE_SIZE)
def _load_index(uri: str) -> ItemMatcher:
    with open_file(uri) as file:
        return pickle.loads(file.read())


def _write_indexes(items: DataFrame, criteria: LeakCriteria) -> list[str]:
    """Build the index shards on the executors, write them to the shared scratch directory and return their URIs."""
    spark = items.sparkSession
    distinct_items = _normalize_items(items).distinct()
    text = concat_ws(" ", "question", "answer")
    distribute_package(spark)
    tokenized = checkpoint_to_parquet(
        distinct_items.withColumn(
            "terms", arrow_udf(_item_terms, "array<long>")("question", "answer")
        )
    )
    n_items, mean_length, n_bytes = tokenized.agg(
        count("*"), avg(size("terms")), F.sum(octet_length(text) + _ITEM_OVERHEAD_BYTES)
    ).first()
    n_shards = math.ceil((n_bytes or 1) / criteria.index_bytes)
    sharded = tokenized.withColumn(
        "index", pmod(xxhash64(*distinct_items.columns), lit(n_shards))
    )
    shared_terms = (
        sharded.selectExpr("index", "explode(array_distinct(terms)) AS term")
        .groupBy("term")
        .agg(count("*").alias("n_items"), collect_set("index").alias("indexes"))
        .filter("n_items > 1")
        .selectExpr("explode(indexes) AS index", "term", "n_items")
    )
    index_dir = files.to_arrow_uri(spark, new_scratch_dir(spark))
    columns = distinct_items.columns

    def write_index(
        key: tuple[pa.Scalar], shard_items: pa.Table, terms: pa.Table
    ) -> pa.Table:
        item_rows = sorted(
            zip(*(shard_items[name].to_pylist() for name in columns)), key=repr
        )
        doc_freqs = dict(zip(terms["term"].to_pylist(), terms["n_items"].to_pylist()))
        matcher = ItemMatcher(
            item_rows, criteria, CollectionStats(n_items, mean_length, doc_freqs)
        )
        # Each task attempt writes to a unique path, so a partially written file is never read.
        uri = posixpath.join(index_dir, f"{key[0].as_py()}-{uuid.uuid4().hex}.index")
        with create_file(uri) as file:
            file.write(pickle.dumps(matcher))
        return pa.table({"uri": [uri]})

    by_shard = (
        sharded.drop("terms").groupBy("index").cogroup(shared_terms.groupBy("index"))
    )
    return sorted(
        row.uri for row in by_shard.applyInArrow(write_index, "uri string").collect()
    )


def _normalize_items(items: DataFrame) -> DataFrame:
    if "text" in items.columns:
        text = f"replace({CLEAN_TEXT_SQL}, '\N{FULLWIDTH QUESTION MARK}', '?')"
        answer_sql = f"substring_index({text}, '?', -1)"
        question_sql = f"if(contains({text}, '?'), left({text}, length({text}) - length({answer_sql})), {text})"
        part_exprs = question_sql, f"if(contains({text}, '?'), {answer_sql}, NULL)"
    else:
        part_exprs = (
            f"make_valid_utf8(coalesce(string({name}), ''))"
            for name in ("question", "answer")
        )
    return items.selectExpr("bigint(item_id)", *part_exprs).toDF(
        "item_id", "question", "answer"
    )


def _tokenize_items(
    qa_pairs: Sequence[Sequence[str | None]],
) -> Iterator[_BenchmarkItem]:
    """Yield a tokenized item for each (question, answer) pair."""
    for batch in batched(qa_pairs, 1000):
        words = HashedWords([part or "" for pair in batch for part in pair])
        weights = np.where(words.is_unspaced, 0.5, 1)
        for (_, answer), start, answer_start, stop in zip(
            batch, *(words.bounds[offset::2] for offset in range(3))
        ):
            question_length = (
                answer_start
                - start
                - ((answer_start - start) // 4 if answer is None else 0)
            )
            yield _BenchmarkItem(
                words.hashes[start:stop],
                weights[start:stop],
                int(question_length),
                answer is not None,
            )


def _item_terms(questions: pa.Array, answers: pa.Array) -> pa.Array:
    items = _tokenize_items(list(zip(questions.to_pylist(), answers.to_pylist())))
    return pa.array(
        [np.concatenate(item.terms()) for item in items], pa.list_(pa.int64())
    )


def _hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of each n-gram of ``ngram_size`` words."""
    hashes = words[: max(len(words) - ngram_size + 1, 0)]
    for offset in range(1, ngram_size):
        hashes = mixed(hashes) + words[offset : offset + len(hashes)]
    return hashes.view(np.int64)


def _iter_ngrams(words: list, ngram_size: int) -> Iterator[tuple]:
    return zip(*(islice(words, offset, None) for offset in range(ngram_size)))
