"""Tests that sequence packing preserves all tokens, respects capacity and outperforms best-fit decreasing."""

from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from crystalyard.llm import packing, queries
from crystalyard.llm.bin_evolution import Island
from crystalyard.llm.packing import SearchConfig
from crystalyard.llm.tokenizing import resolve_tokenizer_path
from tests.compare import sort_rows, rows
from tests.llm.corpora import (
    Document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_shared_rows,
    table,
)
from tests.tables import get_scale_dir

TOKENIZER_FILE = "word_bpe_49k.json"


def reference_pieces(documents: list[Document], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    pieces = []
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_ids),
                    piece_ids.tobytes(),
                    zlib.crc32(piece_ids),
                )
            )
    return sort_rows(pieces)


def count_sequences(placements: list[tuple[int, int, int]], capacity: int) -> int:
    """Count the sequences in ``(sequence_id, offset, length)`` rows.

    Asserts that each sequence is contiguous from offset 0 and does not exceed ``capacity``.
    """
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        *offsets, total = accumulate((length for _, length in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces] and total <= capacity
    return len(sequences)


def generate_triplet_sizes(n_bins: int) -> list[int]:
    """Generate item sizes in triplets that sum to exactly 1,000, a hard case for greedy bin packing."""
    rng, sizes = random.Random(1), []
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        sizes += [first, second, 1000 - first - second]
    return sizes


def test_packed_sequences_preserve_token_ids(spark):
    documents = [
        *make_edge_case_documents(),
        *((n, generate_text(n, n % 40)) for n in range(100)),
        (700, "a " * 63),
        (701, "a " * 64),
    ]
    config = SearchConfig(pool_size=40, islands=2, epochs=2, offspring=5)
    pieces_df = packing.pack_documents(
        make_documents_df(spark, documents),
        resolve_tokenizer_path(TOKENIZER_FILE),
        1,
        64,
        config,
    ).checkpoint()
    assert rows(pieces_df.drop("sequence_id", "offset")) == reference_pieces(
        documents, 64
    )

    sequences = dict(
        rows(packing.assemble_sequences(pieces_df).select("sequence_id", "ids"))
    )
    assert count_sequences(
        rows(pieces_df.select("sequence_id", "offset", "length")), 64
    ) == len(sequences)
    for sequence_id, offset, ids in rows(
        pieces_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_island_search_beats_best_fit_decreasing_and_is_deterministic(spark):
    sizes = generate_triplet_sizes(60)
    island = Island(np.array(sizes), 1000, np.random.default_rng(0))
    n_greedy_bins, _ = island.cost(island.founders(1)[0])
    items_df = table(spark, enumerate(sizes), item=pa.int64(), length=pa.int64())
    first, second = (
        rows(packing.pack_items(items_df.repartition(n), 1000)) for n in (2, 5)
    )
    assert first == second and [item for item, _, _ in first] == list(range(len(sizes)))
    assert (
        count_sequences(
            [(sequence_id, offset, sizes[item]) for item, sequence_id, offset in first],
            1000,
        )
        <= n_greedy_bins - 4
    )


def test_best_packing_migrates_to_next_island_each_epoch(spark):
    sizes = random.Random(2).choices(range(200, 500), k=200)
    pools_df = table(spark, [(0, sizes)], pool=pa.int64(), sizes=pa.list_(pa.int64()))
    configs = (
        SearchConfig(islands=5, population=9, epochs=epochs, offspring=0)
        for epochs in (1, 2)
    )
    before, after = (
        dict(
            rows(
                packing.evolve_islands(pools_df, 1000, config).select("island", "cost")
            )
        )
        for config in configs
    )
    assert (
        before
        != after
        == {
            island: min(before[island], before[(island - 1) % 5]) for island in range(5)
        }
    )


def test_leftover_items_are_repacked_across_pools(spark):
    items_df = spark.range(200).selectExpr("id AS item", "10L AS length")
    packed_df = packing.pack_items(items_df, 100, SearchConfig(pool_size=30, epochs=1))
    assert (
        count_sequences(rows(packed_df.selectExpr("sequence_id", "offset", "10")), 100)
        == 20
    )


def test_crossover_produces_valid_packings_and_respects_lower_bound():
    rng = np.random.default_rng(3)
    for _ in range(200):
        capacity = int(rng.integers(2, 60))
        island = Island(
            rng.integers(1, capacity + 1, rng.integers(1, 50)), capacity, rng
        )
        child = island.crossover(*island.founders(2))
        loads = np.bincount(child, island.sizes)
        assert (
            0 < loads.min()
            and loads.max() <= capacity
            and len(loads) >= island.fewest_bins()
        )


def test_empty_input_returns_no_pieces(spark):
    assert (
        rows(
            packing.pack_documents(
                make_documents_df(spark, []), resolve_tokenizer_path(TOKENIZER_FILE), 1
            )
        )
        == []
    )


def test_packed_pieces_query_uses_minimum_number_of_sequences(spark):
    expected = reference_pieces(
        read_shared_rows("documents", "doc_id", "text", scale="sf0.001"), 4096
    )
    actual = rows(queries.packed_pieces(spark, get_scale_dir("sf0.001")))
    assert [row[:5] for row in actual] == [(*row[:4], row[5]) for row in expected]
    n_sequences = count_sequences([(row[5], row[6], row[3]) for row in actual], 4096)
    assert n_sequences == math.ceil(sum(row[3] for row in expected) / 4096)


def test_small_instances_match_brute_force_optimum(spark):
    def brute_force_min_bins(sizes: list[int], loads: tuple[int, ...] = ()) -> int:
        if not sizes:
            return len(loads)
        candidates = (
            loads[:n] + (load + sizes[0],) + loads[n + 1 :]
            for n, load in enumerate((*loads, 0))
        )
        return min(
            brute_force_min_bins(sizes[1:], candidate)
            for candidate in candidates
            if max(candidate) <= 100
        )

    rng, hard_instances = random.Random(5), []
    while len(hard_instances) < 2:
        sizes = [rng.randint(18, 55) for _ in range(10)]
        island = Island(np.array(sizes), 100, np.random.default_rng(0))
        if island.cost(island.founders(1)[0])[0] > brute_force_min_bins(sizes):
            hard_instances.append(sizes)
    for sizes in hard_instances:
        packed = rows(
            packing.pack_items(
                table(spark, enumerate(sizes), item=pa.int64(), length=pa.int64()), 100
            )
        )
        placements = [
            (sequence_id, offset, sizes[item]) for item, sequence_id, offset in packed
        ]
        assert count_sequences(placements, 100) == brute_force_min_bins(sizes)
