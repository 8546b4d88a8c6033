"""Pack documents into fixed-length training sequences using an island-model genetic algorithm.

Chunks are hash-partitioned into *pools* of bounded size, so every pool reflects the corpus's length
distribution. Several islands evolve packings of each pool as separate Spark groups. Between epochs, a
shuffle migrates each island's best packing to the next island in a ring. The search uses only chunk
lengths; token IDs stay in the checkpointed table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    crc32,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from crystalyard.llm.bin_evolution import Island
from crystalyard.llm.corpus import CLEAN_TEXT_SQL
from crystalyard.llm.tokenizing import BYTES_PER_CALL, broadcast_encoder
from crystalyard.llm.workers import (
    build_binary_array,
    runs,
    distribute_package,
    iter_text_slices,
)
from crystalyard.session import default_settings, checkpoint_to_parquet, task_count

CAPACITY = 4096

# Token IDs compress well because half their bytes are zero. Small Arrow batches leave worker memory for the encoder.
_TOKENIZATION_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_ISLAND_SCHEMA = "pool long, island long, sizes array<long>, genomes array<array<long>>, cost array<long>, emptiest long"


@dataclass(frozen=True)
class SearchConfig:
    """Genetic algorithm parameters. Each island generates ``offspring`` new genomes per epoch.

    Larger pools offer more ways to fill a sequence but converge more slowly.
    """

    pool_size: int = 8192
    islands: int = 4
    population: int = 3
    epochs: int = 3
    offspring: int = 40
    seed: int = 0


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return one row per chunk from ``chunk_documents``, with its assigned ``sequence_id`` and ``offset``.

    Null or empty text yields a chunk containing only ``end_id``. Duplicate rows are packed separately under
    the same ``doc_id``, which may be null. The search is seeded and ties are broken by row order, so the
    same files and settings produce the same packing. Other columns are ignored, and empty input
    produces no chunks.
    """
    chunks = chunk_documents(documents, tokenizer_path, end_id, capacity)
    with default_settings(documents.sparkSession, _TOKENIZATION_CONF):
        checkpointed = checkpoint_to_parquet(
            chunks.withColumn("item", monotonically_increasing_id())
        )
    placements = pack_items(checkpointed.select("item", "length"), capacity, config)
    return checkpointed.join(placements, "item").select(
        *chunks.columns, "sequence_id", "offset"
    )


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split anything over ``capacity`` into full chunks and a remainder.

    Each chunk has its ``doc_id``, its index ``piece``, its ``start`` offset in the document, its ``length``,
    its binary token ``ids`` and their checksum ``ids_crc32``.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[rows]
            for batch in batches
            for rows in iter_text_slices(batch["text"], BYTES_PER_CALL)
        ):
            ids, doc_offsets = encoder().encode(batch["text"], end_id)
            n_chunks = -(np.diff(doc_offsets) // -capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_idx = runs(np.zeros_like(n_chunks), n_chunks)
            offsets = np.append(doc_offsets[doc_idx] + chunk_idx * capacity, len(ids))
            columns = [
                batch["doc_id"].take(doc_idx),
                chunk_idx.astype(np.int32),
                chunk_idx * capacity,
                np.diff(offsets),
            ]
            yield pa.record_batch(
                [*columns, build_binary_array(ids, offsets)],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{CLEAN_TEXT_SQL} AS text"
    )
    chunks = texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def pack_items(
    items: DataFrame, capacity: int = CAPACITY, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each unique ``item``, whose ``length`` must be 1 to ``capacity``.

    A sequence takes its smallest item as its ID and is filled contiguously from offset 0. Each pool wastes
    about half a sequence, so the least-filled sequences of all pools are repacked together for as long as
    that reduces the pool count. ``items`` should be materialized because it is read three times.
    """
    packed = items.filter(col("length") >= capacity).selectExpr(
        "item", "item AS sequence_id", "0L AS offset"
    )
    pending = items.filter(col("length") < capacity)
    prev_n_pools = math.inf
    while True:
        placed, n_pools = _pack_in_pools(pending, capacity, config)
        if not 1 < n_pools < prev_n_pools:
            return packed.union(placed.select(packed.columns))
        placed = checkpoint_to_parquet(placed)
        prev_n_pools = n_pools
        packed = packed.union(placed.filter("NOT in_emptiest").select(packed.columns))
        pending = placed.filter("in_emptiest")


def evolve_islands(pools: DataFrame, capacity: int, config: SearchConfig) -> DataFrame:
    """Evolve packings of each pool's ``sizes`` and return the final ``genomes`` per ``pool`` and ``island``, best first.

    ``cost`` and ``emptiest`` describe the best genome, which is also copied to the next island between epochs.
    """
    distribute_package(pools.sparkSession)
    island_expr = f"explode(sequence(0L, {config.islands - 1}L)) AS island"
    empty_islands = pools.selectExpr(
        "pool", island_expr, "sizes", "cast(array() AS array<array<long>>) AS genomes"
    )
    islands = _run_epoch(empty_islands, capacity, config, 0)
    for epoch in range(1, config.epochs):
        elite = f"struct((island + 1) % {config.islands} AS island, slice(genomes, 1, 1) AS genomes)"
        with_migrants = islands.selectExpr(
            "pool", f"inline(array(struct(island, genomes), {elite}))", "sizes"
        )
        islands = _run_epoch(with_migrants, capacity, config, epoch)
    return islands


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence, with binary ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concat_ids = (
        "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids"
    )
    sequences = chunks.groupBy("sequence_id").agg(sorted_parts)
    return sequences.selectExpr(
        "sequence_id", concat_ids, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def _pack_in_pools(
    items: DataFrame, capacity: int, config: SearchConfig
) -> tuple[DataFrame, int]:
    """Return the item placements and the pool count. ``in_emptiest`` flags each pool's least-filled sequence."""
    n_pools = max(math.ceil(items.count() / config.pool_size), 1)
    pools = checkpoint_to_parquet(
        items.groupBy(pmod(xxhash64("item"), lit(n_pools)).alias("pool"))
        .agg(sort_array(collect_list(struct("length", "item"))).alias("members"))
        .selectExpr(
            "pool",
            "members.item AS items",
            "cast(members.length AS array<long>) AS sizes",
        )
    )
    sequence_window = Window.partitionBy("pool", "genome")
    columns = {
        "sequence_id": F.min("item").over(sequence_window),
        "offset": F.sum("length").over(sequence_window.orderBy("item")) - col("length"),
    }
    best = expr(
        "min_by(struct(genomes[0] AS genome, emptiest), struct(cost, island)) AS best"
    )
    best_genomes = (
        evolve_islands(pools, capacity, config)
        .groupBy("pool")
        .agg(best)
        .select("pool", "best.*")
    )
    placed = pools.join(best_genomes, "pool").select(
        "pool",
        "emptiest",
        inline(arrays_zip("items", "sizes", "genome")).alias(
            "item", "length", "genome"
        ),
    )
    return (
        placed.withColumns(columns | {"in_emptiest": expr("genome = emptiest")}),
        n_pools,
    )


def _run_epoch(
    populations: DataFrame, capacity: int, config: SearchConfig, epoch: int
) -> DataFrame:
    """Evolve each island's genomes for one epoch, initializing its population if it is empty."""

    def evolve(rows: pa.Table) -> pa.Table:
        pool = rows["pool"][0].as_py()
        island_id = rows["island"][0].as_py()
        sizes = rows["sizes"][0].values.to_numpy()
        island = Island(
            sizes,
            capacity,
            np.random.default_rng([config.seed, pool, island_id, epoch]),
        )
        # Sort so that task retries are deterministic regardless of shuffle order.
        genomes = sorted(
            (genome.values.to_numpy() for row in rows["genomes"] for genome in row),
            key=np.ndarray.tobytes,
        )
        fittest = island.evolve(
            genomes or island.founders(config.population),
            config.population,
            config.offspring,
        )
        state = {
            "pool": pool,
            "island": island_id,
            "sizes": sizes,
            "genomes": fittest,
            "cost": island.cost(fittest[0]),
        }
        return pa.Table.from_pylist(
            [state | {"emptiest": np.bincount(fittest[0], sizes).argmin()}]
        )

    partitioned = populations.repartition(
        task_count(populations.sparkSession), "pool", "island"
    )
    return partitioned.groupBy("pool", "island").applyInArrow(evolve, _ISLAND_SCHEMA)
