"""Near-duplicate detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within a given Hamming distance only if their Hamming balls of half that radius (rounded
up) intersect. Each distinct fingerprint therefore emits all variants in its ball, the variants are shuffled,
and close fingerprints that share a variant are connected by an edge.

Variants are partitioned into *cells* (hash buckets) by a hash that is linear over XOR. The 2,081 variants of
a radius-2 ball then map to a few dozen cells. Only one record, the fingerprint, is shuffled to each of those
cells, and the receiving task regenerates the variants from it.
"""

from __future__ import annotations

import math
from functools import cache, partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh64_intdigest

from crystalyard.llm.corpus import SKEW_THRESHOLD_ROWS, CLEAN_TEXT_SQL, wrap_in_struct
from crystalyard.llm.workers import (
    iter_slices_by_size,
    runs,
    distribute_package,
    make_text_udf,
)
from crystalyard.operators.components import label_connected_components
from crystalyard.operators.skew import salted_lookup
from crystalyard.session import checkpoint_to_parquet, task_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
VARIANTS_PER_CELL = 1 << 20

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_MIN_CELL_BITS = 9


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and the group's ``n_documents`` for each document.

    A group is a connected component of documents whose fingerprints differ by at most ``max_distance`` bits.
    Its ID is its smallest ``doc_id``, which is null only if all of them are. Texts are never
    truncated. Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate
    rows are kept and share a group; different texts are not grouped just because they share a ``doc_id``.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprint_col = fingerprint(documents.sparkSession, shingle_words).alias(
        "fingerprint"
    )
    hashed_df = checkpoint_to_parquet(
        documents.select(
            "doc_id", fingerprint_col, monotonically_increasing_id().alias("row_id")
        )
    )
    members_df, groups_df = _group_fingerprints(hashed_df, max_distance)
    group_lookup_df = salted_lookup(
        members_df.select("fingerprint", "name"),
        groups_df,
        ["name"],
        min_rows=SKEW_THRESHOLD_ROWS,
    )
    joined_df = salted_lookup(
        hashed_df, group_lookup_df, ["fingerprint"], min_rows=SKEW_THRESHOLD_ROWS
    )
    return joined_df.selectExpr(
        "doc_id", "fingerprint", "first.doc_id AS component_id", "n_documents"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row from each ``near_duplicate_groups`` group, with all its columns unchanged.

    The row with the smallest ``doc_id`` (nulls last) is kept, with ties broken by the smallest fingerprint.
    """
    fingerprint_col = fingerprint(documents.sparkSession, shingle_words)
    hashed_df = checkpoint_to_parquet(
        wrap_in_struct(
            documents,
            doc_id=col("doc_id"),
            fingerprint=fingerprint_col,
            row_id=monotonically_increasing_id(),
        )
    )
    _, groups_df = _group_fingerprints(hashed_df, max_distance)
    return hashed_df.join(
        groups_df.select("first.row_id"), "row_id", "left_semi"
    ).select("row.*")


def fingerprint(spark: SparkSession, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text``, the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Duplicate shingles count once per
    occurrence, and a text shorter than a shingle is treated as a single shingle. Tied bits are 0.
    """
    simhash_udf = make_text_udf(
        spark, partial(_compute_fingerprints, shingle_words), "long"
    )
    return simhash_udf(expr(CLEAN_TEXT_SQL).cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    variants_per_cell: int = VARIANTS_PER_CELL,
) -> DataFrame:
    """Return unique edges ``(a, b)`` between distinct ``fingerprint`` values within ``max_distance``.

    The edges produce the same connected components as the full set of close pairs, but transitively implied
    edges are omitted, so no fingerprint adds more edges than it has variants.
    """
    spark = fingerprints.sparkSession
    radius = math.ceil(max_distance / 2)
    distribute_package(spark)
    n_variants = fingerprints.count() * sum(
        math.comb(64, n_flips) for n_flips in range(radius + 1)
    )
    cell_bits = max((n_variants // variants_per_cell).bit_length(), _MIN_CELL_BITS)
    xor_fold_sql = " ^ ".join(
        f"shiftrightunsigned(fingerprint, {shift})" for shift in range(0, 64, cell_bits)
    )
    cell_deltas_sql = ", ".join(
        f"{delta}L" for delta in np.unique(_hamming_ball(radius, cell_bits)[1])
    )

    def find_cell_edges(cell_table: pa.Table) -> pa.Table:
        cell_fingerprints = cell_table["fingerprint"].to_numpy().view(np.uint64)
        edges = _find_edges_in_cell(
            cell_fingerprints,
            cell_table["cell"][0].as_py(),
            cell_bits,
            max_distance,
            2 * variants_per_cell,
        )
        return pa.table(list(edges.view(np.int64)), ["a", "b"])

    return (
        fingerprints.selectExpr(
            "fingerprint", f"({xor_fold_sql}) & {(1 << cell_bits) - 1}L AS home"
        )
        .selectExpr("*", f"explode(array({cell_deltas_sql})) AS move")
        .selectExpr("home ^ move AS cell", "fingerprint")
        .repartition(task_count(spark), "cell")
        .groupBy("cell")
        .applyInArrow(find_cell_edges, "a long, b long")
    )


def _group_fingerprints(
    hashed_df: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct fingerprints with their group label ``name``, and each group's ``first`` row and size."""
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint", "row_id"
    )
    distinct_df = checkpoint_to_parquet(
        hashed_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        )
    )
    labels_df = label_connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "name")
    members_df = checkpoint_to_parquet(
        distinct_df.join(labels_df, "fingerprint", "left").withColumn(
            "name", coalesce("name", "fingerprint")
        )
    )
    return members_df, members_df.groupBy("name").agg(
        F.min("first").alias("first"), F.sum("n").alias("n_documents")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> np.ndarray:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row_bits, text in zip(fingerprint_bits, texts.to_pylist()):
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        row_bits[:] = 2 * bit_counts > len(hashes)
    return np.packbits(fingerprint_bits).view(np.int64)


def _xor_fold(values: np.ndarray, cell_bits: int) -> np.ndarray:
    """Compute each value's cell by XORing its groups of ``cell_bits`` bits."""
    groups = values >> np.arange(0, 64, cell_bits, dtype=np.uint64)[:, None]
    return np.bitwise_xor.reduce(groups) & ((1 << cell_bits) - 1)


@cache
def _hamming_ball(radius: int, cell_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all masks with up to ``radius`` bits set and the XOR delta each applies to a cell, sorted by delta."""
    bits = [1 << position for position in range(64)]
    masks = np.array(
        [
            sum(flipped)
            for n_flips in range(radius + 1)
            for flipped in combinations(bits, n_flips)
        ],
        np.uint64,
    )
    cell_deltas = _xor_fold(masks, cell_bits)
    return masks[np.argsort(cell_deltas)], np.sort(cell_deltas)


def _find_edges_in_cell(
    fingerprints: np.ndarray,
    cell: int,
    cell_bits: int,
    max_distance: int,
    variants_per_pass: int,
) -> np.ndarray:
    """Find edges between fingerprints that share a variant in this cell, about ``variants_per_pass`` at a time."""
    masks, cell_deltas = _hamming_ball(math.ceil(max_distance / 2), cell_bits)
    required_deltas = _xor_fold(fingerprints, cell_bits) ^ np.uint64(cell)
    starts = np.searchsorted(cell_deltas, required_deltas)
    sizes = np.searchsorted(cell_deltas, required_deltas, "right") - starts
    batches = list(iter_slices_by_size(sizes, variants_per_pass))

    def expand_variants(batch: slice, pass_index: int) -> np.ndarray:
        sources = np.repeat(fingerprints[batch], sizes[batch])
        expanded = np.stack(
            [sources ^ masks[runs(starts[batch], sizes[batch])], sources]
        )
        return (
            expanded
            if len(batches) == 1
            else expanded[:, expanded[0] % 1_000_003 % len(batches) == pass_index]
        )

    passes = (
        np.hstack([expand_variants(batch, pass_index) for batch in batches])
        for pass_index in range(len(batches))
    )
    return np.hstack(
        [
            _find_colliding_pairs(variants, sources, max_distance)
            for variants, sources in passes
        ]
    )


def _find_colliding_pairs(
    variants: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Pair each variant's fingerprints with its anchor, the smallest of them within ``max_distance // 2`` of it.

    A pair collides at several variants but is emitted only at its canonical midpoint, which deduplicates edges
    without a shuffle. If that midpoint has a smaller anchor, both endpoints are close to the anchor and,
    by induction, connected through it.
    """
    sorted_variants = np.sort(variants)
    duplicate_variants = pa.array(
        np.unique(sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]])
    )
    has_collision = pc.is_in(pa.array(variants), duplicate_variants).to_numpy(
        zero_copy_only=False
    )
    variants = variants[has_collision]
    fingerprints = fingerprints[has_collision]
    order = np.lexsort(
        (
            fingerprints,
            np.bitwise_count(variants ^ fingerprints) > max_distance // 2,
            variants,
        )
    )
    variants = variants[order]
    fingerprints = fingerprints[order]
    anchors = fingerprints[np.searchsorted(variants, variants)]

    diff_bits = anchors ^ fingerprints
    is_close = np.bitwise_count(diff_bits) <= max_distance
    for _ in range(max_distance // 2):
        diff_bits &= diff_bits - 1
    return np.stack([anchors, fingerprints])[
        :, is_close & (anchors < fingerprints) & (fingerprints ^ diff_bits == variants)
    ]
