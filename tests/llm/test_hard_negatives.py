"""Test hard negative mining against brute-force scoring, and the score bounds used to prune candidates."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from crystalyard.llm import hard_negatives
from crystalyard.llm.bit_codes import QuantizedBlock, BinaryQuantizer
from crystalyard.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.compare import rows, find_unscalable_operators
from tests.llm.corpora import read_shared_rows, table, with_conflicting_columns

INTERNAL_COLUMNS = "vector is_anchor bands code radius offset row_block anchor_block rank x total".split()


def run_mining(
    spark,
    embeddings,
    anchor_stride: int,
    config: MiningConfig = MiningConfig(),
    label_type: pa.DataType = pa.int32(),
):
    input_df = table(
        spark,
        embeddings,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=label_type,
    )
    input_df = with_conflicting_columns(input_df.repartition(3)).withColumns(
        {name: lit("theirs") for name in INTERNAL_COLUMNS}
    )
    result_df = mine_hard_negatives(
        input_df, col("vec_id") % anchor_stride == 0, config
    )
    assert not find_unscalable_operators(result_df)
    return rows(result_df)


def reference_triples(
    embeddings, anchor_stride: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in embeddings
    ]
    triples = []
    for anchor_id, anchor, anchor_label in (
        row for row in vectors if row[0] % anchor_stride == 0
    ):
        scored = [
            (math.sumprod(anchor[: len(v)], v[: len(anchor)]), vec_id, label)
            for vec_id, v, label in vectors
        ]
        scored = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label
        ][: config.positives]:
            candidates = [
                (score, vec_id)
                for score, vec_id, label in scored
                if label != anchor_label
                and config.min_percent * positive_score
                <= 100 * score
                <= config.max_percent * positive_score
            ]
            for rank, (score, vec_id) in enumerate(candidates[: config.negatives], 1):
                triples.append(
                    (anchor_id, positive_id, rank, vec_id, positive_score, score)
                )
    return sorted(triples)


def generate_clustered_vectors(
    n_rows: int, dimension: int, n_clusters: int, spread: float
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(dimension)
    labels = rng.integers(n_clusters, size=n_rows)
    points = (
        0.5
        + rng.normal(size=(n_clusters, dimension))[labels]
        + spread * rng.normal(size=(n_rows, dimension))
    )
    return points / np.sqrt(dimension), labels


@pytest.mark.parametrize("dimension", [1, 5, 64, 200])
def test_exact_scores_are_within_bounds(dimension):
    rng = np.random.default_rng(dimension)
    vectors = np.rint(
        rng.normal(size=(400, dimension)) * 10.0 ** rng.integers(-1, 7, (400, 1))
    ).astype(np.int64)
    for centroid in (
        vectors.mean(axis=0),
        np.zeros(dimension),
        vectors[0].astype(float),
    ):
        quantizer = BinaryQuantizer(centroid)
        assert np.allclose(
            np.linalg.norm(quantizer.rotated(vectors), axis=1),
            np.linalg.norm(vectors - centroid, axis=1),
        )
        block = QuantizedBlock(quantizer, vectors, quantizer.encode(vectors))
        for query, (low, high) in zip(vectors, block.intervals(vectors)):
            assert (low <= vectors @ query).all() and (vectors @ query <= high).all()


def test_bounds_prune_most_dot_products_on_clustered_vectors_without_losing_matches():
    vectors = np.floor(
        256 * generate_clustered_vectors(20_000, 128, 100, 0.3)[0]
    ).astype(np.int64)
    quantizer = BinaryQuantizer(vectors.mean(axis=0))
    block = QuantizedBlock(quantizer, vectors, quantizer.encode(vectors))
    for query, interval in zip(vectors[:50], block.intervals(vectors[:50])):
        ((top_indices, _),) = block.best(
            query, interval, np.ones(len(vectors), bool), [(-(2**62), 2**62)], 5
        )
        assert (
            top_indices.tolist()
            == np.argsort(-vectors @ query, kind="stable")[:5].tolist()
        )
    assert block.n_scored < 0.05 * 50 * len(vectors)


def test_triples_match_brute_force_on_shared_embeddings(spark):
    embeddings = read_shared_rows(
        "embeddings", "vec_id", "embedding", "label", scale="sf0.1"
    )
    assert run_mining(spark, embeddings, 50) == reference_triples(embeddings, 50) != []


def test_triples_match_brute_force_with_small_tiles_and_skewed_labels_and_vectors(
    spark,
):
    points, clusters = generate_clustered_vectors(600, 70, 6, 0.8)
    points[::3] = points[0]
    labels = [
        "hot" if i % 2 else f"group {cluster}" for i, cluster in enumerate(clusters)
    ]
    embeddings = list(zip(range(-300, 300), points.tolist(), labels))
    config = MiningConfig(
        scale=8,
        positives=3,
        negatives=4,
        min_percent=10,
        max_percent=100,
        block_components=70 * 50,
    )
    assert (
        run_mining(spark, embeddings, 5, config, pa.string())
        == reference_triples(embeddings, 5, config)
        != []
    )


def test_pilot_tiles_prune_most_candidates_from_remaining_tiles(spark, monkeypatch):
    def spy_ranked(matches, k):
        candidate_counts.append(matches.count())
        return original_ranked(matches, k)

    candidate_counts = []
    original_ranked = hard_negatives._ranked
    monkeypatch.setattr(hard_negatives, "_ranked", spy_ranked)
    points, clusters = generate_clustered_vectors(10_000, 8, 2, 2.0)
    embeddings = list(zip(range(10_000), points.tolist(), clusters.tolist()))
    hundred_block_config = MiningConfig(block_components=8 * 100)
    triples = run_mining(spark, embeddings, 1000, hundred_block_config)
    assert triples == reference_triples(embeddings, 1000) and len(triples) == 500
    assert sum(candidate_counts) < 30 * len(triples)


def test_finds_all_positives_for_labels_absent_from_most_tiles(spark):
    points, clusters = generate_clustered_vectors(400, 16, 150, 0.7)
    embeddings = list(zip(range(400), points.tolist(), clusters.tolist()))
    assert run_mining(spark, embeddings, 3) == reference_triples(embeddings, 3) != []


def test_score_bands_are_inclusive_and_ties_break_by_lowest_index():
    vectors = np.tile(np.arange(-20, 21), 10)[:, None]
    quantizer = BinaryQuantizer(vectors.mean(axis=0))
    query = np.array([1])
    block = QuantizedBlock(quantizer, vectors, quantizer.encode(vectors))
    bands = [(5, 5), (-3, 7), (-20, -20), (21, 30)]
    is_eligible = np.arange(len(vectors)) > 0
    matches = block.best(
        query, next(block.intervals(query[None])), is_eligible, bands, 2
    )
    assert [top_indices.tolist() for top_indices, _ in matches] == [
        [25, 66],
        [27, 68],
        [41, 82],
        [],
    ]


def test_drops_invalid_rows_and_deduplicates_ids(spark):
    points, labels = generate_clustered_vectors(60, 4, 3, 1.0)
    valid_rows = list(zip(range(60), points.tolist(), labels.tolist()))
    valid_rows += [
        (60, [], 0),
        (61, [0.0] * 4, 1),
        (62, [1.0], 2),
        (64, [4e6] * 4, 0),
        (65, [3e6] * 4, 0),
    ]
    valid_rows += [(66, [2e6] * 4, 1), (68, [0.01] * 3000, 1), (70, [1.0] * 4, 99)]
    invalid_rows = [
        (None, [1.0] * 4, 0),
        (80, None, 0),
        (82, [1.0] * 4, None),
        (84, [1.0, None], 0),
    ]
    invalid_rows += [
        (86, [math.nan], 0),
        (88, [1.0, -math.inf], 1),
        (90, [1e30] * 4, 2),
    ]
    duplicate_rows = [*valid_rows[:10], (70, [2.0] * 4, 0)]
    assert run_mining(
        spark, valid_rows + invalid_rows + duplicate_rows, 2
    ) == reference_triples(valid_rows, 2)


@pytest.mark.parametrize(
    "embeddings",
    [[], [(1, [1.0], 0), (3, [1.0], 0)], [(2, [], 0), (4, [], 0), (5, [], 1)]],
)
def test_handles_empty_input_no_anchors_and_empty_vectors(spark, embeddings):
    assert run_mining(spark, embeddings, 2) == reference_triples(embeddings, 2)
