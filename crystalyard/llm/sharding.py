"""Assign rows to shards by hierarchical weighted rendezvous hashing, using native Spark expressions.

Each row is routed from the root to a region, a rack and a shard. At each level, every child gets an
exponentially distributed score derived from the row's key and the child's name and weight, and the lowest
score is selected (Weil et al., "CRUSH", SC 2006). A child's score is independent of its siblings, so a
topology change only moves rows into or out of the subtrees whose weights changed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    count,
    expr,
    lit,
    ln,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from crystalyard.functions.sql_text import literal, evaluate_once
from crystalyard.llm.corpus import wrap_in_struct
from crystalyard.operators.ordering import with_row_number

_TOPOLOGY_LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class ShardNode:
    """A leaf of the topology tree: a shard's region, rack, ID and relative share of the keys."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[ShardNode]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region only moves rows to that shard. Adding one to an existing region also
    increases that region's weight, so some rows move to or from its other shards as well.
    """
    return [
        ShardNode(
            f"region-{shard // shards_per_rack // racks_per_region}",
            f"rack-{shard // shards_per_rack}",
            shard,
        )
        for shard in range(n_shards)
    ]


def placement(key: Column, tree: Sequence[ShardNode]) -> Column:
    """Return a key's ``region``, ``rack`` and ``shard``. Keys are hashed as strings, and null is a valid key."""
    if not tree or len({leaf.shard for leaf in tree}) < len(tree):
        raise ValueError("a tree needs at least one shard, and each shard once")
    if not all(0 < leaf.weight < math.inf for leaf in tree):
        raise ValueError("shard weights must be positive and finite")
    seed = xxhash64(key.cast("string"))

    def select_leaf(children: Column, path: tuple[Column, ...]) -> Column:
        def score_child(child: Column, index: Column) -> Column:
            child_hash = xxhash64(seed, lit(len(path)), *path, child["name"])
            uniform = (shiftrightunsigned(child_hash, 11) + 1) / float(1 << 53)
            return struct(
                (-ln(uniform) / child.weight).alias("time"), index.alias("winner")
            )

        def visit_child(child: Column) -> Column:
            child_path = (*path, child["name"])
            if len(child_path) < len(_TOPOLOGY_LEVELS):
                return select_leaf(child.children, child_path)
            return struct(
                *(
                    name.alias(level)
                    for name, level in zip(child_path, _TOPOLOGY_LEVELS)
                )
            )

        selected_child = children[array_min(transform(children, score_child)).winner]
        return transform(array(selected_child), visit_child)[0]

    return select_leaf(expr(_subtrees_sql(tree, _TOPOLOGY_LEVELS)), ())


def assign_shards(
    df: DataFrame, tree: Sequence[ShardNode], key: str = "doc_id"
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, the zero-based row number within each shard in key order.

    Rows with duplicate or null keys share a shard but get distinct slots, with ties broken by row
    content. Text columns are passed through unchanged. Slots are computed over evenly sized range
    partitions, so neither a whole shard nor a hot key goes through a single task. Existing columns with any
    of the four names are overwritten, and empty input returns an empty DataFrame.
    """
    placed_df = wrap_in_struct(
        df.drop(*_TOPOLOGY_LEVELS, "slot"),
        place=evaluate_once(placement(col(key), tree)),
    ).select(
        "row",
        "place.*",
        xxhash64(col("row").cast("string")).alias("content"),
        spark_partition_id().alias("salt"),
    )
    numbered_df = with_row_number(
        placed_df, ["shard", col("row")[key], "content", "salt"], "number"
    )
    shard_offsets_df = broadcast(
        numbered_df.groupBy("shard").agg(F.min("number").alias("first_number"))
    )
    return numbered_df.join(shard_offsets_df, "shard").selectExpr(
        "row.*", *_TOPOLOGY_LEVELS, "number - first_number AS slot"
    )


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new partitioned Parquet directory, one contiguous slot range per file."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        *_TOPOLOGY_LEVELS, "slot"
    )
    sorted_df.write.partitionBy(*_TOPOLOGY_LEVELS).parquet(output_dir)


def count_shard_moves(
    df: DataFrame,
    old_tree: Sequence[ShardNode],
    new_tree: Sequence[ShardNode],
    key: str = "doc_id",
) -> DataFrame:
    """Count the rows that a topology change would move, per ``from_shard`` and ``to_shard``."""
    source, target = (placement(col(key), tree).shard for tree in (old_tree, new_tree))
    by_shard_pair = df.groupBy(source.alias("from_shard"), target.alias("to_shard"))
    return by_shard_pair.agg(count("*").alias("n_rows")).filter(
        "from_shard != to_shard"
    )


def _subtrees_sql(leaves: Sequence[ShardNode], levels: Sequence[str]) -> str:
    """Return a SQL array literal of the subtrees rooted at ``levels[0]``."""
    get_name, nodes = attrgetter(levels[0]), []
    for name, group in groupby(sorted(leaves, key=get_name), get_name):
        subtree_leaves = list(group)
        weight = f"{math.fsum(leaf.weight for leaf in subtree_leaves)!r}D AS weight"
        if levels[1:]:
            nodes.append(
                f"struct({literal(name)} AS name, {weight}, {_subtrees_sql(subtree_leaves, levels[1:])} AS children)"
            )
        else:
            nodes.append(f"struct({name:d} AS name, {weight})")
    return f"array({', '.join(nodes)})"
