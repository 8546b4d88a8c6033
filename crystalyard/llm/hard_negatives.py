"""Mine hard negatives for contrastive training: rows with a different label that score close to a positive.

Vectors are quantized to integers, so scores are exact and reproducible across machines. Each row is stored
once with its binary code; see ``bit_codes``. Anchors and rows are hash-partitioned into blocks, independently of
their labels and vectors, and each pair of blocks forms a tile of bounded size that is searched by one task. A tile
emits only its local top-k matches that reach the score threshold set by a few pilot tiles. No broadcast is needed,
and only the centroid of the vectors is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from crystalyard.functions.sql_text import evaluate_once
from crystalyard.llm.bit_codes import QuantizedBlock, BinaryQuantizer, QuantizedVectors
from crystalyard.llm.workers import (
    build_binary_array,
    get_bytes_and_offsets,
    distribute_package,
)
from crystalyard.session import checkpoint_to_parquet, task_count

# Upper bound on squared vector norms, so that every score and partial sum fits in 64 bits.
_SCORE_LIMIT = 1 << 62
_QUANTIZED_SCHEMA = (
    "struct<code: binary, radius: double, alignment: double, offset: double>"
)
_MATCH_COLUMNS = ("anchor_id", "band_id", "band_score", "vec_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Selection and partitioning settings for hard negative mining.

    Each component x is quantized to ``floor(scale * x)``. Each anchor gets up to ``positives`` positives, and each
    positive gets up to ``negatives`` negatives scoring between ``min_percent`` and ``max_percent`` of its score; a
    higher score is more likely a missing label than a true negative. Each of a tile's two blocks holds at most about
    ``block_components`` vector components, which bounds task memory. Neither ``block_components`` nor the rotation
    ``seed`` affects the result.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    block_components: int = 1 << 21
    seed: int = 0


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, settings: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with both scores and the negative's ``rank``.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label``; other columns are used only by ``is_anchor``.
    Positives are the top-scoring other rows with the anchor's label. Scores are inner products, ranks start at 1,
    and ties are broken by the smaller ID. The result is identical to that of a brute-force search.

    A row is excluded if its ID, label, vector or any component is null, if a component is not finite, or if the
    vector is large enough for scores to overflow 64 bits. Shorter vectors, including empty ones, are zero-padded.
    Rows are deduplicated by ID, keeping the greatest label and vector, so duplicates do not affect the result. An
    anchor with no positive or no negatives in range produces no rows. Empty input produces an empty result.
    """
    grid = _SearchGrid(
        _to_integer_vectors(embeddings, is_anchor, settings.scale), settings
    )
    unbounded_bands = array(
        _score_band(lit(0), lit(0), lit(-_SCORE_LIMIT), lit(_SCORE_LIMIT))
    )
    positives = grid.search(
        grid.anchors.withColumn("bands", unbounded_bands),
        settings.positives,
        same_label=True,
    )

    def percent_of_score(percent: int) -> Column:
        return col("score").cast("decimal(19, 0)") * percent / 100

    score_bounds = ceil(percent_of_score(settings.min_percent)), F.floor(
        percent_of_score(settings.max_percent)
    )
    bands = (
        positives.withColumn(
            "band", _score_band(col("vec_id"), col("score"), *score_bounds)
        )
        .filter("band.floor <= band.ceiling")
        .groupBy(col("anchor_id").alias("vec_id"))
        .agg(collect_list("band").alias("bands"))
    )
    return grid.search(
        checkpoint_to_parquet(grid.anchors.join(bands, "vec_id")),
        settings.negatives,
        same_label=False,
    ).selectExpr(
        "anchor_id",
        "band_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "band_score AS positive_score",
        "score AS negative_score",
    )


class _GridAxis(NamedTuple):
    """One axis of the search grid: its column name, total block count and the range of blocks to search."""

    name: str
    n_blocks: int
    searched: range


class _SearchGrid:
    """Checkpointed rows and their binary codes, searched in tiles of one anchor block by one row block."""

    def __init__(self, vectors: DataFrame, settings: MiningConfig):
        self._spark = vectors.sparkSession
        distribute_package(self._spark)
        means = (
            vectors.selectExpr("posexplode(vector)").groupBy("pos").avg("col").collect()
        )
        self._coder = BinaryQuantizer(
            np.array([mean for _, mean in sorted(means)] or [0.0]), settings.seed
        )
        deduplicated = vectors.groupBy("vec_id").agg(
            F.max(struct("label", "vector", "is_anchor")).alias("row")
        )
        quantized = deduplicated.select("vec_id", "row.*").withColumn(
            "codes", _make_quantize_udf(self._coder)("vector")
        )
        self._rows = checkpoint_to_parquet(
            quantized.select(*vectors.columns, "codes.*")
        )
        self.anchors = self._rows.filter("is_anchor").select(
            "vec_id", "label", "vector"
        )

        n_rows, n_anchors = self._rows.agg(count("*"), count_if("is_anchor")).first()
        rows_per_block = max(settings.block_components // len(self._coder.centre), 1)
        self._anchor_blocks = max(math.ceil(n_anchors / rows_per_block), 1)
        min_blocks_for_parallelism = (
            2 * self._spark.sparkContext.defaultParallelism / self._anchor_blocks
        )
        self._row_blocks = math.ceil(
            max(n_rows / rows_per_block, min_blocks_for_parallelism, 2)
        )

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` other rows scoring within each of an anchor's ``bands``.

        A pilot pass searches sqrt(n) of the n row blocks. No row below its k-th best score can be in the global
        top k, so that score becomes the band's lower bound for the remaining blocks. Their score intervals then
        prune more candidates, and each band produces about 2k * sqrt(n) matches instead of k * n.
        """
        n_pilot_blocks = math.isqrt(self._row_blocks)
        pilot_matches = checkpoint_to_parquet(
            _ranked(self._matches(anchors, range(n_pilot_blocks), k, same_label), k)
        )
        remaining_matches = self._matches(
            _raise_score_floors(anchors, pilot_matches, k),
            range(n_pilot_blocks, self._row_blocks),
            k,
            same_label,
        )
        return _ranked(remaining_matches.unionByName(pilot_matches.drop("rank")), k)

    def _matches(
        self, anchors: DataFrame, row_blocks: range, k: int, same_label: bool
    ) -> DataFrame:
        """Return the local top-k matches of each tile in the given row blocks."""
        anchor_axis = _GridAxis(
            "anchor_block", self._anchor_blocks, range(self._anchor_blocks)
        )
        row_axis = _GridAxis("row_block", self._row_blocks, row_blocks)
        anchors_by_tile = self._tiled(anchors, anchor_axis, row_axis)
        rows_by_tile = self._tiled(self._rows, row_axis, anchor_axis)
        quantizer = self._coder

        def search_tile(tile_anchors: pa.Table, tile_rows: pa.Table) -> pa.Table:
            return _search_tile(
                quantizer, tile_anchors, tile_rows.sort_by("vec_id"), k, same_label
            )

        return anchors_by_tile.cogroup(rows_by_tile).applyInArrow(
            search_tile, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
        )

    def _tiled(
        self, df: DataFrame, hash_axis: _GridAxis, replica_axis: _GridAxis
    ) -> GroupedData:
        """Group rows by tile, hashing each to one block of ``hash_axis`` and replicating it along ``replica_axis``."""
        # Re-alias the columns to avoid self-join ambiguity, since both sides derive from the same table.
        replicated = df.select(
            *(col(name).alias(name) for name in df.columns),
            pmod(xxhash64("vec_id"), lit(hash_axis.n_blocks))
            .cast("int")
            .alias(hash_axis.name),
            explode(
                sequence(lit(replica_axis.searched[0]), lit(replica_axis.searched[-1]))
            ).alias(replica_axis.name),
        ).filter(
            col(hash_axis.name).between(hash_axis.searched[0], hash_axis.searched[-1])
        )
        # Tiles are few and equally sized, so assign them round-robin; hash partitioning would leave many tasks idle.
        with_tile_id = replicated.withColumn(
            "tile", col("row_block") * self._anchor_blocks + col("anchor_block")
        )
        return with_tile_id.repartitionById(task_count(self._spark), "tile").groupBy(
            "tile"
        )


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("anchor_id", "band_id").orderBy(
        desc("score"), "vec_id"
    )
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _raise_score_floors(
    anchors: DataFrame, pilot_matches: DataFrame, k: int
) -> DataFrame:
    """Raise each band's floor to its k-th best pilot score, leaving bands with fewer than ``k`` matches unchanged."""
    thresholds = (
        pilot_matches.filter(col("rank") == k)
        .groupBy(col("anchor_id").alias("vec_id"))
        .agg(map_from_entries(collect_list(struct("band_id", "score"))).alias("bars"))
    )

    def raise_floor(band: Column) -> Column:
        return band.withField(
            "floor", greatest(band["floor"], try_element_at("bars", band["id"]))
        )

    return (
        anchors.join(thresholds, "vec_id", "left")
        .withColumn("bands", transform("bands", raise_floor))
        .drop("bars")
    )


def _to_integer_vectors(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    projected = embeddings.select(
        col("vec_id").cast("long"),
        "label",
        "embedding",
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    # The norm filter also drops invalid components: a null makes the sum null, and Spark orders NaN above all numbers.
    squared_norm = f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({scale} * double(x)) + 1, 2))"
    valid_rows = projected.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {squared_norm} < {_SCORE_LIMIT}"
    )
    vector = expr(f"transform(embedding, x -> int(floor({scale} * double(x))))")
    return valid_rows.select(
        "vec_id", "label", evaluate_once(vector).alias("vector"), "is_anchor"
    )


def _score_band(
    band_id: Column, score: Column, floor: Column, ceiling: Column
) -> Column:
    fields = {"id": band_id, "score": score, "floor": floor, "ceiling": ceiling}
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _make_quantize_udf(quantizer: BinaryQuantizer) -> Callable[[str], Column]:
    def encode(vectors: pa.Array) -> pa.Array:
        code, *factors = quantizer.encode(
            _to_padded_matrix(vectors, len(quantizer.centre))
        )
        packed = build_binary_array(
            code.ravel(), np.arange(len(code) + 1) * code.shape[1]
        )
        return pa.StructArray.from_arrays([packed, *factors], QuantizedVectors._fields)

    return arrow_udf(encode, _QUANTIZED_SCHEMA)


def _search_tile(
    quantizer: BinaryQuantizer,
    anchors: pa.Table,
    rows: pa.Table,
    k: int,
    same_label: bool,
) -> pa.Table:
    matches = [np.empty((0, len(_MATCH_COLUMNS)), np.int64)]
    if len(anchors) and len(rows):
        code = np.frombuffer(
            get_bytes_and_offsets(rows["code"].combine_chunks())[0].tobytes(), np.uint64
        ).reshape(len(rows), -1)
        quantized = QuantizedVectors(
            code, *(rows[name].to_numpy() for name in QuantizedVectors._fields[1:])
        )
        vectors, queries = (
            _to_padded_matrix(table["vector"], len(quantizer.centre))
            for table in (rows, anchors)
        )
        row_labels, anchor_labels = (
            pc.index_in(table["label"], rows["label"].unique()).fill_null(-1).to_numpy()
            for table in (rows, anchors)
        )
        row_ids = rows["vec_id"].to_numpy()
        anchor_ids = anchors["vec_id"].to_pylist()
        bands = anchors["bands"].to_pylist()
        all_indices = [(np.arange(len(anchors)), np.arange(len(rows)))]
        for anchor_indices, row_indices in (
            _group_indices_by_label(anchor_labels, row_labels)
            if same_label
            else all_indices
        ):
            block = QuantizedBlock(
                quantizer, vectors[row_indices], quantized.take(row_indices)
            )
            block_ids = row_ids[row_indices]
            block_labels = row_labels[row_indices]
            for i, interval in zip(
                anchor_indices, block.intervals(queries[anchor_indices])
            ):
                is_eligible = (
                    block_ids != anchor_ids[i]
                    if same_label
                    else block_labels != anchor_labels[i]
                )
                score_bounds = [(band["floor"], band["ceiling"]) for band in bands[i]]
                top_indices, scores = zip(
                    *block.best(queries[i], interval, is_eligible, score_bounds, k)
                )
                band_rows = np.array(
                    [(anchor_ids[i], band["id"], band["score"]) for band in bands[i]]
                )
                band_rows = band_rows.repeat(list(map(len, top_indices)), axis=0)
                matches.append(
                    np.column_stack(
                        [
                            band_rows,
                            block_ids[np.concatenate(top_indices)],
                            np.concatenate(scores),
                        ]
                    )
                )
    return pa.table(dict(zip(_MATCH_COLUMNS, np.concatenate(matches).T)))


def _group_indices_by_label(*label_arrays: np.ndarray) -> Iterator[list[np.ndarray]]:
    """For each label ID present in both arrays, yield its indices in each array in ascending order."""
    sort_orders = [np.argsort(labels, kind="stable") for labels in label_arrays]
    sorted_labels = [labels[order] for labels, order in zip(label_arrays, sort_orders)]
    for label in np.intersect1d(*label_arrays):
        yield [
            order[slice(*np.searchsorted(labels, [label, label + 1]))]
            for order, labels in zip(sort_orders, sorted_labels)
        ]


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Return the vectors as a zero-padded matrix: int32 if their inner products cannot overflow it, else int64."""
    matrix = np.zeros((len(vectors), dimension), np.int64)
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dimension) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return (
        matrix.astype(np.int32)
        if (matrix**2).sum(axis=1).max(initial=0) < 1 << 31
        else matrix
    )
