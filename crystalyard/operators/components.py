"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each pass
every vertex is labelled with the lowest-hash vertex in its neighbourhood, and vertices with the same
label are merged. The graph shrinks by a constant factor on average, so even one long chain needs only a
logarithmic number of passes. Here the neighbourhood is everything connected within a bounded-size block
of edges, which reaches much further than one hop and eliminates most passes.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod

from crystalyard.operators.skew import lookup
from crystalyard.session import checkpoint, checkpoint_to_parquet

EDGES_PER_BLOCK = 250_000


def group_connected_members(
    memberships: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Group the ``member`` values that share a ``link`` value, directly or transitively.

    Returns each ``member`` with its ``component`` (the smallest member of its group) and the
    group's ``n_members``. Isolated members are omitted. A link with n members produces
    n - 1 edges rather than all pairs.
    """
    hubs = (
        memberships.groupBy("link")
        .agg(F.min("member").alias("hub"), count("*").alias("n_linked"))
        .where("n_linked > 1")
    )
    star_edges = lookup(memberships, hubs, ["link"], "inner").where("member != hub")
    labels = label_connected_components(
        star_edges.selectExpr("hub AS a", "member AS b"), edges_per_block
    )
    components = labels.groupBy("name").agg(
        F.min("vertex").alias("component"), count("*").alias("n_members")
    )
    return lookup(labels, components, ["name"]).selectExpr(
        "vertex AS member", "component", "n_members"
    )


def label_connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK, seed: int = 0
) -> DataFrame:
    """Return each ``vertex`` of the edges ``(a, b)``, with a ``name`` label that uniquely identifies its component."""
    edges = checkpoint_to_parquet(edges.distinct())
    n_blocks = max(math.ceil(edges.count() / edges_per_block), 1)
    blocks = edges.withColumn("block", pmod(F.hash("a", "b"), lit(n_blocks)))
    block_labels = _names_within_blocks(blocks.repartition(n_blocks, "block"), seed)
    if n_blocks == 1:
        return checkpoint_to_parquet(block_labels)

    min_hash_label = expr(f"min(struct(xxhash64({seed}, name), name)).name AS name")
    resolved = checkpoint_to_parquet(
        block_labels.groupBy("vertex").agg(
            min_hash_label, expr("min(name) != max(name) AS contested")
        )
    )
    labels = resolved.drop("contested")
    if resolved.where("contested").isEmpty():
        return labels

    relabelled = lookup(
        lookup(edges, labels.toDF("a", "new_a"), ["a"]),
        labels.toDF("b", "new_b"),
        ["b"],
    )
    contracted = relabelled.where("new_a != new_b").selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )
    final_labels = label_connected_components(
        contracted, edges_per_block, seed + 1
    ).toDF("name", "final_name")
    merged = lookup(labels, final_labels, ["name"]).selectExpr(
        "vertex", "coalesce(final_name, name) AS name"
    )
    return checkpoint(merged)


def _names_within_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Label each vertex with the lowest-hash vertex it is connected to within each ``block`` of edges.

    Blocks are groups rather than partitions, so the progress of a pass does not depend on physical partitioning.
    """

    # Nested so it is pickled by value and executors don't need this package installed.
    def label_vertices(edges: pd.DataFrame) -> pd.DataFrame:
        codes, vertices = pd.factorize(np.concatenate([edges.a, edges.b]))
        hashes = np.empty(len(vertices), dtype=np.int64)
        hashes[codes] = np.concatenate([edges.hash_a, edges.hash_b])
        hash_order = np.argsort(hashes)
        endpoints = np.argsort(hash_order)[codes].reshape(2, -1)

        root = np.arange(len(vertices))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
        return pd.DataFrame(
            {"vertex": vertices[hash_order], "name": vertices[hash_order[root]]}
        )

    hashed = blocks.selectExpr(
        "block",
        "a",
        "b",
        f"xxhash64({seed}, a) AS hash_a",
        f"xxhash64({seed}, b) AS hash_b",
    )
    return hashed.groupBy("block").applyInPandas(
        label_vertices, blocks.selectExpr("a AS vertex", "b AS name").schema
    )
