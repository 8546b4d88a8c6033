"""Approximate nearest-neighbour search for powder patterns, by cosine similarity of their peak lists.

Similar patterns share their strong peaks, so each pattern gets one blocking key for each of its strongest peaks.
Rows are sorted by that peak, then by the pattern's other strong peaks, and split into fixed-size blocks.
Similarities are computed only within a block. Patterns that share a rare peak are compared with each other; for a
peak shared by millions, a block holds the patterns whose next strongest peaks also match. The cost is thus linear
in the number of patterns, and neither a common peak nor a group of identical patterns can cause task skew.

Similarities are exact, but a true neighbour is missed if it never shares a block with the pattern.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from crystalyard.functions.sql_text import let, evaluate_once
from crystalyard.operators.ordering import with_row_number
from crystalyard.session import task_count

BLOCK_SIZE = 1024
NUM_BLOCKING_KEYS = 8

_NUM_WEIGHT_BUCKETS = 6
_POSITION_BATCH_SIZE = 4096


def find_nearest_patterns(
    peaks: DataFrame,
    k: int = 5,
    block_size: int = BLOCK_SIZE,
    num_blocking_keys: int = NUM_BLOCKING_KEYS,
) -> DataFrame:
    """Return up to ``k`` neighbours per ``id`` as ``match_id``, with ``similarity`` and a 1-based rank ``match_no``.

    ``peaks`` has ``id``, ``x`` and a positive ``relative_intensity``; intensities at the same position are summed.
    Matches share at least one position, and ties are broken by ID. Increasing ``block_size`` or
    ``num_blocking_keys`` improves recall.
    """
    numbered_vectors = with_row_number(
        _explode_blocking_keys(_build_unit_vectors(peaks), num_blocking_keys),
        ["under", "id"],
        "place",
    )
    blocks = numbered_vectors.selectExpr(
        f"place DIV {block_size} AS block", "id", "peaks.x", "peaks.weight"
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_top_k_in_block(block: pa.Table) -> pa.Table:
        block = block.take(np.unique(block["id"].to_numpy(), return_index=True)[1])
        row_indices = pc.list_parent_indices(block["x"]).to_numpy()
        weights = pc.list_flatten(block["weight"]).to_numpy()
        positions, col_indices = np.unique(
            pc.list_flatten(block["x"]).to_numpy(), return_inverse=True
        )
        similarities = np.zeros((len(block), len(block)))
        for batch_start in range(0, len(positions), _POSITION_BATCH_SIZE):
            vectors = np.zeros(
                (len(block), min(_POSITION_BATCH_SIZE, len(positions) - batch_start))
            )
            in_batch = (col_indices >= batch_start) & (
                col_indices < batch_start + _POSITION_BATCH_SIZE
            )
            vectors[row_indices[in_batch], col_indices[in_batch] - batch_start] = (
                weights[in_batch]
            )
            similarities += vectors @ vectors.T
        np.fill_diagonal(similarities, 0)
        top_k = np.argsort(-similarities, axis=1, kind="stable")[:, :k]
        query_rows, ranks = np.nonzero(
            np.take_along_axis(similarities, top_k, axis=1) > 0
        )
        columns = (
            block["id"].take(query_rows),
            block["id"].take(top_k[query_rows, ranks]),
            similarities[query_rows, top_k[query_rows, ranks]].clip(max=1),
        )
        return pa.table(list(columns), ["id", "match_id", "similarity"])

    candidates = (
        blocks.repartition(task_count(peaks.sparkSession), "block")
        .groupBy("block")
        .applyInArrow(
            find_top_k_in_block, "id string, match_id string, similarity double"
        )
    )
    rank_window = Window.partitionBy("id").orderBy(desc("similarity"), "match_id")
    return (
        candidates.repartition("id")
        .groupBy("id", "match_id")
        .agg(F.max("similarity").alias("similarity"))
        .select(
            "id",
            "match_id",
            row_number().over(rank_window).alias("match_no"),
            "similarity",
        )
        .filter(col("match_no") <= k)
    )


def _build_unit_vectors(peaks: DataFrame) -> DataFrame:
    """Collect each ID's ``peaks`` into an L2-normalized array of ``(weight, x)``, sorted by descending weight."""
    normalized_sql = let(
        norm="sqrt(aggregate(peaks, 0D, (total, peak) -> total + peak.weight * peak.weight))",
        result="transform(peaks, peak -> struct(peak.weight / norm AS weight, peak.x AS x))",
    )
    return (
        peaks.filter("relative_intensity > 0 AND NOT isnan(relative_intensity)")
        .repartition("id")
        .groupBy("id", "x")
        .agg(F.sum("relative_intensity").alias("weight"))
        .groupBy("id")
        .agg(expr("sort_array(collect_list(struct(weight, x)), false) AS peaks"))
        .withColumn("peaks", evaluate_once(expr(normalized_sql)))
    )


def _explode_blocking_keys(vectors: DataFrame, num_blocking_keys: int) -> DataFrame:
    """Return one row per vector for each of its strongest peaks, with the blocking key in the ``under`` column."""
    key_sql = let(
        others="filter(slice(peaks, 1, 3), peak -> peak.x != leader.x)",
        result=f"""struct(leader.x AS first, get(others, 0).x AS second,
            int(leader.weight * {_NUM_WEIGHT_BUCKETS}) AS class, get(others, 1).x AS third, leader.weight AS weight)""",
    )
    return vectors.withColumn(
        "under",
        expr(
            f"explode(transform(slice(peaks, 1, {num_blocking_keys}), leader -> {key_sql}))"
        ),
    )
