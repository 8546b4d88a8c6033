"""Utilities for running this package's NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
import posixpath
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from crystalyard.session import new_scratch_dir
from crystalyard.sources import files

_PACKAGE_DIR = Path(__file__).parent.parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-sources.zip"
_DISTRIBUTE_LOCK = threading.Lock()

SLICE_BYTES = 2 << 20


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, including those that start later."""
    with _DISTRIBUTE_LOCK:
        if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        path = posixpath.join(new_scratch_dir(spark), _ARCHIVE_NAME)
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], Sequence],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``batch_fn``, which takes a size-limited slice of texts and returns one value per text."""
    distribute_package(spark)
    arrow_type = ddl_to_arrow_type(return_type)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(batch_fn(texts[rows]), arrow_type)
            for rows in iter_text_slices(texts, slice_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply_in_slices, return_type)


def ddl_to_arrow_type(ddl: str) -> pa.DataType:
    """Convert a Spark DDL type or schema to an Arrow type. Requires the session, so it cannot be called in a task."""
    return to_arrow_type(DataType.fromDDL(ddl))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``slice_bytes`` plus one text, to limit task memory usage."""
    return iter_slices_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)


def iter_slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``target_size`` plus one item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the per-text offsets."""
    _, offsets_buffer, data_buffer = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``values``, split at the given element offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing; see ``files.to_arrow_uri``."""
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for range reads."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)
