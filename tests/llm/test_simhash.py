"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from crystalyard.llm import queries, simhash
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

MASK_64_BITS = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    vertices: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_groups(documents: list[Document]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in documents
    ]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )
    expected = []
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                fingerprint,
                min((key for key in member_ids if key is not None), default=None),
                len(member_ids),
            )
        )
    return sort_rows(expected)


@pytest.mark.parametrize(
    ("distance", "variants_per_cell"),
    [(4, 2**20), (4, 2000), (3, 2**20), (1, 2**20), (0, 9)],
)
def test_edges_yield_same_connected_components_as_brute_force(
    spark, distance, variants_per_cell
):
    rng = random.Random(distance)

    def flip_random_bits(value: int, n_flips: int, positions: range = range(64)) -> int:
        return value ^ sum(1 << position for position in rng.sample(positions, n_flips))

    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(flip_random_bits(chain[-1], rng.randint(1, 5)))
    clustered = [
        flip_random_bits(center, rng.randint(0, 6), range(0, 64, 3))
        for center in (0, MASK_64_BITS)
        for _ in range(150)
    ]
    fingerprints = {*chain, *clustered}
    signed_df = table(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        fingerprint=pa.int64(),
    )
    edges = [
        (a & MASK_64_BITS, b & MASK_64_BITS)
        for a, b in rows(
            simhash.find_near_duplicate_edges(signed_df, distance, variants_per_cell)
        )
    ]
    assert len(edges) == len(set(edges)) and set(edges) <= set(
        find_close_pairs(fingerprints, distance)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_groups_edge_cases_and_large_duplicate_cluster(spark):
    documents = [
        *make_edge_case_documents(),
        (5, generate_text(905, 30_000).upper() + " tail"),
        (None, generate_text(1, 50)),
    ]
    documents += [(1000 + n, "the very same words again") for n in range(400)]
    actual = rows(simhash.near_duplicate_groups(make_documents_df(spark, documents)))
    assert sort_rows(
        (doc_id, fingerprint & MASK_64_BITS, *rest)
        for doc_id, fingerprint, *rest in actual
    ) == reference_groups(documents)


def test_deduplication_keeps_one_row_per_group(spark):
    duplicates = [
        (None, generate_text(910, 60)),
        (5, generate_text(905, 30_000) + " tail"),
        (None, "ONE"),
    ]
    documents_df = make_documents_df(spark, make_edge_case_documents() + duplicates)
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    deduplicated_rows = rows(deduplicated_df)
    assert set(deduplicated_rows) <= set(rows(documents_df))
    assert [row[0] for row in deduplicated_rows] == [
        None,
        -(2**63),
        5,
        901,
        904,
        906,
        907,
        908,
        908,
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows(simhash.near_duplicate_groups(make_documents_df(spark, []))) == []


def test_simhash_groups_query_matches_brute_force(spark):
    expected = reference_groups(
        read_shared_rows("documents", "doc_id", "text", scale="sf0.001")
    )
    actual = rows(queries.simhash_groups(spark, get_scale_dir("sf0.001")))
    assert actual == [
        (doc_id, f"{fingerprint:016x}", *rest)
        for doc_id, fingerprint, *rest in expected
    ]
