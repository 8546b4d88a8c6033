"""Tests that token files round-trip the tokenizer's token IDs exactly and in order."""

from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crystalyard.llm import queries, token_files
from crystalyard.llm.token_files import TokenFileReader
from crystalyard.llm.tokenizing import resolve_tokenizer_path
from tests.compare import sort_rows, rows
from tests.llm.corpora import (
    Document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_shared_rows,
)
from tests.tables import get_scale_dir

TOKENIZER_FILE = "byte_bpe_50k.json"


def reference_encode(
    documents: list[Document], eos_id: int
) -> list[tuple[int | None, bytes]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    return [
        (
            doc_id,
            np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id],
                "<u4",
            ).tobytes(),
        )
        for doc_id, text in documents
    ]


@pytest.mark.parametrize(
    ("plane_bits", "chunk_ids", "end_id"), [(8, 1000, 0), (1, 333, 2**32 - 1)]
)
def test_edge_case_documents_round_trip_in_order(
    spark, workspace, plane_bits, chunk_ids, end_id
):
    documents = [
        *make_edge_case_documents(),
        *((n * 7 % 50, generate_text(n, 30)) for n in range(50)),
    ]
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE)
    token_files.write_token_files(
        make_documents_df(spark, documents),
        workspace,
        tokenizer_path,
        end_id,
        plane_bits,
        chunk_ids,
    )
    assert len(list(Path(workspace).glob("*.ids"))) > 1
    Path(workspace, "part-000000-lost.ids").write_bytes(
        b"left by a task whose executor was lost"
    )

    stored_rows = sorted(
        rows(token_files.read_token_files(spark, workspace)), key=lambda row: row[1]
    )
    doc_ids, offsets, lengths, ids = zip(*stored_rows)
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(
        reference_encode(documents, end_id)
    )
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert list(offsets) == list(accumulate(lengths, initial=0))[:-1]
    assert [4 * length for length in lengths] == list(map(len, ids))


def test_range_reads_load_only_overlapping_chunks_and_detect_corruption(
    spark, workspace
):
    documents = [(1, generate_text(1, 3000))]
    token_files.write_token_files(
        make_documents_df(spark, documents),
        workspace,
        resolve_tokenizer_path(TOKENIZER_FILE),
        0,
        chunk_ids=500,
    )
    (path,) = Path(workspace).glob("*.ids")
    content = bytearray(path.read_bytes())
    expected = np.frombuffer(reference_encode(documents, 0)[0][1], "<u4")
    assert len(content) < 2 * len(expected)

    # Simulate corruption by flipping a bit in the first chunk's checksum.
    content[content.index(zlib.crc32(expected[:500]).to_bytes(8, "little"))] ^= 1
    reader = TokenFileReader(pa.BufferReader(bytes(content)))
    for start, stop in [(500, 501), (999, 1001), (500, 1000), (700, len(expected))]:
        assert reader.read(start, stop).tolist() == expected[start:stop].tolist()
    with pytest.raises(ValueError, match="checksum"):
        reader.read(499, 501)
    with pytest.raises(ValueError, match="complete"):
        TokenFileReader(pa.BufferReader(bytes(content[:-1])))


def test_empty_input_writes_empty_corpus_and_overwrite_raises(spark, workspace):
    token_files.write_token_files(
        make_documents_df(spark, []),
        workspace,
        resolve_tokenizer_path(TOKENIZER_FILE),
        0,
    )
    assert rows(token_files.read_token_files(spark, workspace)) == []
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            make_documents_df(spark, []),
            workspace,
            resolve_tokenizer_path(TOKENIZER_FILE),
            0,
        )


def test_token_id_files_query_matches_reference(spark):
    encoded_documents = reference_encode(
        sorted(read_shared_rows("documents", "doc_id", "text", scale="sf0.001")), 0
    )
    offsets = accumulate((len(ids) // 4 for _, ids in encoded_documents), initial=0)
    expected = [
        (doc_id, offset, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), offset in zip(encoded_documents, offsets)
    ]
    assert rows(queries.token_id_files(spark, get_scale_dir("sf0.001"))) == expected
