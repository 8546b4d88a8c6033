"""Read and write a tokenized corpus as files of compressed bit or byte planes.

The token IDs in a file form a single stream, split into fixed-size chunks. Each chunk is transposed so
that a plane holds the same bit or byte of every ID, and each plane is compressed as one zstandard frame.
Every plane therefore gets its own entropy tables, and planes that the vocabulary never uses are not stored.

File layout, with all numbers stored as little-endian 64-bit integers:

1. the frames of all chunks;
2. the chunk index: for each chunk, the CRC-32 of its IDs followed by the file offsets that delimit its frames;
3. the document table: for each document, its ``doc_id``, a null flag for the ``doc_id``, and its token count;
4. the footer: bits per plane, plane count, IDs per chunk, chunk count, document count, and ``MAGIC``.

The Parquet table ``manifest`` lists a directory's files in order. Each task attempt writes its own file,
and only attempts that Spark commits are listed, so lost executors do not affect the result.
"""

from __future__ import annotations

import math
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from crystalyard.llm.corpus import CLEAN_TEXT_SQL
from crystalyard.llm.tokenizing import BYTES_PER_CALL, ID_TYPE, broadcast_encoder
from crystalyard.llm.workers import (
    build_binary_array,
    sizes_to_offsets,
    create_file,
    iter_slices_by_size,
    open_file,
    distribute_package,
    iter_text_slices,
)
from crystalyard.operators.ordering import with_running_totals
from crystalyard.session import checkpoint_to_parquet, task_count
from crystalyard.sources import files

MAGIC = b"IDPLANE1"
CHUNK_IDS = 1 << 16

_FOOTER = struct.Struct("<5q8s")
_INT64_DTYPE = np.dtype("<i8")
_IDS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class ChunkLayout:
    """Parameters for splitting token IDs into chunks and planes. ``plane_bits`` is 1 or 8."""

    plane_bits: int
    n_planes: int
    chunk_ids: int

    def to_planes(self, ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the planes of a chunk, least significant first."""
        for plane in range(self.n_planes):
            plane_values = (ids >> plane * self.plane_bits).astype(np.uint8)
            yield (
                np.packbits(plane_values & 1) if self.plane_bits == 1 else plane_values
            )

    def from_planes(self, planes: Iterable[bytes], n_ids: int) -> np.ndarray:
        """Reconstruct token IDs from their planes; the inverse of ``to_planes``."""
        ids = np.zeros(n_ids, ID_TYPE)
        for plane, content in enumerate(planes):
            plane_values = np.frombuffer(content, np.uint8)
            plane_values = (
                np.unpackbits(plane_values, count=n_ids)
                if self.plane_bits == 1
                else plane_values
            )
            ids |= plane_values.astype(ID_TYPE) << plane * self.plane_bits
        return ids


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    plane_bits: int = 8,
    chunk_ids: int = CHUNK_IDS,
) -> None:
    """Write each document's token IDs followed by ``end_id``, in ascending ``doc_id`` order with nulls last.

    A null or empty text is written as just ``end_id``, and a long text can span any number of chunks.
    Rows with a duplicate ``doc_id`` are all written, ordered by a hash of their text, and
    may be split across files. Other columns are ignored, and empty input produces an empty manifest.
    ``output_dir`` must be a new directory.
    """
    spark = documents.sparkSession
    if plane_bits not in (1, 8):
        raise ValueError("a plane holds 1 bit or 8 bits of each id")
    if files.exists(spark, posixpath.join(output_dir, "manifest")):
        raise FileExistsError(f"{output_dir} already holds token files")
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    uri = files.to_arrow_uri(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.ids"
        n_planes = math.ceil(
            max(get_encoder().largest_id, end_id, 1).bit_length() / plane_bits
        )
        encoded_batches = (
            (
                batch["doc_id"][row_slice],
                *get_encoder().encode(batch["text"][row_slice], end_id),
            )
            for batch in chain([first_batch], batches)
            for row_slice in iter_text_slices(batch["text"], BYTES_PER_CALL)
        )
        with create_file(f"{uri}/{file_name}") as file:
            n_tokens = _write_file(
                file, ChunkLayout(plane_bits, n_planes, chunk_ids), encoded_batches
            )
        yield pa.record_batch(
            {"part": [partition_id], "file": [file_name], "n_tokens": [n_tokens]}
        )

    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "salt"]
    part_files_df = checkpoint_to_parquet(
        documents.selectExpr("bigint(doc_id) AS doc_id", f"{CLEAN_TEXT_SQL} AS text")
        .selectExpr("*", "xxhash64(text) AS text_hash", "spark_partition_id() AS salt")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, "part long, file string, n_tokens long")
    )
    manifest_df = with_running_totals(
        part_files_df, ["part"], end="n_tokens"
    ).selectExpr("file", "end - n_tokens AS start", "n_tokens")
    manifest_df.write.parquet(posixpath.join(output_dir, "manifest"))


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global token offset ``start``, ``n_tokens`` and binary ``ids``."""
    distribute_package(spark)
    uri = files.to_arrow_uri(spark, input_dir)

    def read_part_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{uri}/{entry['file']}") as file:
                yield from TokenFileReader(file).documents(entry["start"])

    manifest_df = spark.read.parquet(
        files.verbatim(posixpath.join(input_dir, "manifest"))
    )
    repartitioned_df = manifest_df.repartitionByRange(task_count(spark), "start")
    return repartitioned_df.mapInArrow(
        read_part_files, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFileReader:
    """Random-access reader for an open token file, for use in Spark tasks and data loaders."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        *layout, n_chunks, n_documents, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        if magic != MAGIC:
            raise ValueError("not a complete token file")
        self._layout = ChunkLayout(*layout)
        index_width = self._layout.n_planes + 2
        metadata_size = (
            n_chunks * index_width + n_documents * 3
        ) * _INT64_DTYPE.itemsize
        chunk_index, doc_table = np.split(
            np.frombuffer(
                file.read_at(metadata_size, footer_offset - metadata_size), _INT64_DTYPE
            ),
            [n_chunks * index_width],
        )
        self._index = chunk_index.reshape(-1, index_width)
        self._table = doc_table.reshape(-1, 3)
        self._bounds = sizes_to_offsets(self._table[:, 2])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the file's token IDs at offsets ``[start, stop)``, reading only the chunks that contain them."""
        if not 0 <= start < stop <= self._bounds[-1]:
            raise IndexError(f"ids {start} to {stop} are not in the file")
        first_chunk, offset = divmod(start, self._layout.chunk_ids)
        chunk_numbers = range(first_chunk, (stop - 1) // self._layout.chunk_ids + 1)
        return np.concatenate(
            [self._chunk(chunk_number) for chunk_number in chunk_numbers]
        )[offset : offset + stop - start]

    def documents(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield this file's documents in size-bounded batches, using the ``read_token_files`` schema."""
        for row_slice in iter_slices_by_size(self._table[:, 2], _IDS_PER_BATCH):
            (doc_ids, is_null, sizes), offsets = (
                self._table[row_slice].T,
                self._bounds[row_slice.start : row_slice.stop + 1],
            )
            ids = build_binary_array(
                self.read(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            columns = [
                pa.array(doc_ids, mask=is_null > 0),
                base_offset + offsets[:-1],
                sizes,
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def _chunk(self, chunk_number: int) -> np.ndarray:
        checksum, *offsets = self._index[chunk_number].tolist()
        content = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = (
            zstandard.decompress(content[start - offsets[0] : end - offsets[0]])
            for start, end in pairwise(offsets)
        )
        n_ids = min(
            self._layout.chunk_ids,
            self._bounds[-1] - chunk_number * self._layout.chunk_ids,
        )
        ids = self._layout.from_planes(planes, n_ids)
        if zlib.crc32(ids) != checksum:
            raise ValueError(f"chunk {chunk_number} does not match its checksum")
        return ids


def _write_file(
    file: pa.NativeFile,
    layout: ChunkLayout,
    encoded_batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> int:
    """Write batches of ``(doc_ids, ids, offsets)`` and return the number of tokens written."""
    compressor = zstandard.ZstdCompressor(level=3)
    chunk_index = []
    doc_tables = []

    def write_chunk(ids: np.ndarray) -> None:
        entry = [zlib.crc32(ids), file.tell()]
        for plane in layout.to_planes(ids):
            file.write(compressor.compress(plane))
            entry.append(file.tell())
        chunk_index.append(entry)

    buffered_ids = np.empty(0, ID_TYPE)
    for doc_ids, ids, offsets in encoded_batches:
        doc_tables.append(
            np.column_stack([doc_ids.fill_null(0), doc_ids.is_null(), np.diff(offsets)])
        )
        buffered_ids = np.concatenate([buffered_ids, ids])
        *full_chunks, buffered_ids = np.split(
            buffered_ids, range(layout.chunk_ids, len(buffered_ids), layout.chunk_ids)
        )
        for chunk in full_chunks:
            write_chunk(chunk)
    write_chunk(buffered_ids)
    doc_table = np.concatenate(doc_tables).astype(_INT64_DTYPE)
    file.write(np.array(chunk_index, _INT64_DTYPE).tobytes() + doc_table.tobytes())
    file.write(_FOOTER.pack(*astuple(layout), len(chunk_index), len(doc_table), MAGIC))
    return int(doc_table[:, 2].sum())
