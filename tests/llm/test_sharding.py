"""Tests for hierarchical rendezvous hashing: weighted balance, limited data movement and contiguous slots."""

from __future__ import annotations

import math
import re
import struct
import zlib
from collections import Counter
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from crystalyard.llm import queries, sharding
from crystalyard.llm.sharding import ShardNode, build_uniform_tree
from crystalyard.sources import files
from tests.compare import sort_rows, physical_plan, rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    read_shared_rows,
)
from tests.tables import get_scale_dir

N_KEYS = 40_000


@pytest.fixture
def keys(spark):
    return spark.range(N_KEYS, numPartitions=2).toDF("doc_id")


def assert_contiguous_slots(placements: list[tuple[int, int]]) -> None:
    shard_sizes = Counter(shard for shard, _ in placements)
    assert sorted(placements) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(keys):
    tree = [
        ShardNode("east", "a", 0, 1),
        ShardNode("east", "a", 1, 3),
        ShardNode("east", "b", 2, 2),
        ShardNode("it's west", "a", 7, 4),
    ]
    sizes_df = keys.groupBy(sharding.placement(col("doc_id"), tree).shard).count()
    assert dict(rows(sizes_df)) == pytest.approx(
        {leaf.shard: N_KEYS * leaf.weight / 10 for leaf in tree}, rel=0.05
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(sizes_df))


def test_adding_region_moves_only_its_share_of_keys(keys):
    moves = rows(
        sharding.count_shard_moves(keys, build_uniform_tree(8), build_uniform_tree(9))
    )
    assert [move[:2] for move in moves] == [(shard, 8) for shard in range(8)]
    assert sum(move[2] for move in moves) == pytest.approx(N_KEYS / 9, rel=0.05)


def test_rebalancing_is_limited_to_reweighted_subtrees(keys):
    def get_shard_moves(weights: dict[int, float]) -> set[tuple[int, int]]:
        reweighted_tree = [
            replace(leaf, weight=weights.get(leaf.shard, 1))
            for leaf in build_uniform_tree(12)
        ]
        return {
            move[:2]
            for move in rows(
                sharding.count_shard_moves(
                    keys, build_uniform_tree(12), reweighted_tree[::-1]
                )
            )
        }

    assert get_shard_moves({0: 1.5, 1: 0.5}) == {(1, 0)}
    assert {target for _, target in get_shard_moves({0: 3})} <= {0, 1, 2, 3}


def test_edge_cases_and_hot_key_get_contiguous_slots_regardless_of_partitioning(
    spark, workspace
):
    hot_key_rows = [(7, str(n % 5)) for n in range(300)]
    documents_df = make_documents_df(
        spark,
        [
            *make_edge_case_documents(),
            *((doc_id, "x") for doc_id in range(200)),
            *hot_key_rows,
        ],
    )
    assigned_df = sharding.assign_shards(documents_df, build_uniform_tree(5))
    assert rows(assigned_df.drop("region", "rack", "shard", "slot")) == rows(
        documents_df.drop("shard", "slot")
    )
    assert_contiguous_slots(rows(assigned_df.select("shard", "slot")))
    assert rows(assigned_df) == rows(
        sharding.assign_shards(documents_df.repartition(5), build_uniform_tree(5))
    )

    sharding.write_shards(assigned_df, workspace)
    assert rows(
        spark.read.parquet(files.verbatim(workspace)).select(assigned_df.columns)
    ) == rows(assigned_df)


def test_empty_input_returns_no_rows_and_invalid_tree_raises(spark):
    assert (
        rows(
            sharding.assign_shards(make_documents_df(spark, []), build_uniform_tree(1))
        )
        == []
    )
    for tree in ([], build_uniform_tree(1) * 2, [ShardNode("east", "a", 0, 0)]):
        with pytest.raises(ValueError):
            sharding.placement(lit(1), tree)


def test_shard_placement_query_assigns_every_document(spark):
    actual = queries.shard_placement(spark, get_scale_dir("sf0.01")).collect()
    assert sort_rows(row[:4] for row in actual) == sort_rows(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in read_shared_rows("documents", "doc_id", "text")
    )
    assert_contiguous_slots([(row.shard, row.slot) for row in actual])
    assert {row.shard for row in actual} == set(range(8))
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {8}


def test_placement_matches_reference_tree_traversal(spark):
    tree = [
        replace(leaf, weight=1 + leaf.shard % 4 / 2)
        for leaf in build_uniform_tree(14, shards_per_rack=3)
    ]

    def hash_parts(*parts: bytes) -> int:
        state = 42
        for part in parts:
            state = xxhash.xxh64_intdigest(part, state)
        return state

    def reference_shard(key: int) -> int:
        leaves, path, seed = tree, [], struct.pack("<Q", hash_parts(str(key).encode()))
        for depth, level in enumerate(("region", "rack", "shard")):
            candidates = []
            for name in {getattr(leaf, level) for leaf in leaves}:
                subtree_leaves = [
                    leaf for leaf in leaves if getattr(leaf, level) == name
                ]
                label = struct.pack("<i", name) if level == "shard" else name.encode()
                uniform = (
                    (hash_parts(seed, struct.pack("<i", depth), *path, label) >> 11) + 1
                ) / 2**53
                candidates.append(
                    (
                        -math.log(uniform)
                        / sum(leaf.weight for leaf in subtree_leaves),
                        [*path, label],
                        subtree_leaves,
                    )
                )
            _, path, leaves = min(candidates)
        return leaves[0].shard

    assigned_df = spark.range(3000).select(
        "id", sharding.placement(col("id"), tree).shard
    )
    assert rows(assigned_df) == [(key, reference_shard(key)) for key in range(3000)]
