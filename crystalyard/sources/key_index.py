"""Look up the keys of a small batch in a large stored table without a full scan.

An index is a Parquet copy of immutable rows, partitioned by a hash bucket of the key and written with
Bloom filters on that key. A lookup opens only the buckets of its keys, and the filters then skip most of
those without decoding them. Indexes are derived data. Each is built lazily when a small batch first needs it,
so jobs that do a full scan anyway never incur that cost.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, lit, pmod, xxhash64

from crystalyard.operators.skew import counted
from crystalyard.sources import files

BUCKET_COLUMN = "key_bucket"
BUCKET_BYTES = 2 << 20
# Bucket counts are powers of two, so a key's bucket for any smaller count follows from its bucket for this one.
MAX_BUCKETS = 1 << 14

_MIN_BUCKETS = 4
# Above this many keys, false positives would make a batch match most Bloom filters.
_MAX_PUSHDOWN_KEYS = 500
_BLOOM_FILTER_OPTIONS = {
    "enabled": "true",
    "fpp": "0.0002",
    "expected.ndv": str(BUCKET_BYTES // 8),
}
_FINISHED = "finished-"


def hash_bucket(key: str, n_buckets: int) -> Column:
    """Return the hash bucket of a key column."""
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")


def compute_bucket_count(size: float) -> int:
    """Return the smallest power of two above ``size`` (measured in buckets), capped at ``MAX_BUCKETS``."""
    return min(1 << int(size).bit_length(), MAX_BUCKETS)


def read_buckets(spark: SparkSession, schema: str, folders: Iterable[str]) -> DataFrame:
    """Read the given bucket directories without listing any others."""
    paths = list(map(files.verbatim, folders))
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else files.empty_dataframe(spark, schema)
    )


class IndexLookup:
    """A checkpointed batch of ``rows`` to match against stored data on ``join_keys``.

    Stored data is indexed by the first join key, and is never shuffled when the batch is small. ``is_small``
    indicates that the join keys, or the ``weighed`` columns if given, are small enough to broadcast.
    ``metrics`` are aggregated in the same pass.
    """

    def __init__(
        self,
        rows: DataFrame,
        join_keys: Sequence[str],
        weighed: Sequence[str] = (),
        **metrics: Column,
    ):
        self._on = list(join_keys)
        batch = counted(
            rows,
            weighed=weighed or join_keys,
            buckets=collect_set(hash_bucket(join_keys[0], MAX_BUCKETS)),
            **metrics,
        )
        self.rows = batch.rows
        self.n_rows = batch.n_rows
        self.metrics = batch.metrics
        self.is_small = batch.is_small
        self._buckets = batch.metrics["buckets"]

    def matching(self, stored_df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that match the batch, using a broadcast semi join if it is small."""
        return (
            stored_df.join(broadcast(self.rows.select(self._on)), self._on, "left_semi")
            if self.is_small
            else stored_df
        )

    def absent_from(self, stored_df: DataFrame) -> DataFrame:
        """Return the batch rows whose keys are not in ``stored_df``."""
        existing_keys_df = self.matching(stored_df.select(self._on)).distinct()
        return self.rows.join(
            broadcast(existing_keys_df) if self.is_small else existing_keys_df,
            self._on,
            "left_anti",
        )

    def gains_by_index(self, n_bytes: int) -> bool:
        """Return whether an index would skip most of ``n_bytes`` of data. The matches are the same either way."""
        n_buckets = compute_bucket_count(n_bytes / BUCKET_BYTES)
        is_selective = (
            self.n_rows <= _MAX_PUSHDOWN_KEYS
            or len(self._buckets_among(n_buckets)) <= n_buckets / 2
        )
        return n_buckets >= _MIN_BUCKETS and is_selective

    def through_index(
        self, stored_df: DataFrame, n_bytes: int, index_root: str
    ) -> DataFrame:
        """Read a superset of the matching rows from the index under ``index_root``, building it if needed.

        ``stored_df`` must be immutable, and ``n_bytes`` is its size.
        """
        spark = stored_df.sparkSession
        key = self._on[0]
        n_buckets = compute_bucket_count(n_bytes / BUCKET_BYTES)
        index_dir = _ensure_index(
            stored_df, key, n_buckets, posixpath.join(index_root, f"{key}-{n_buckets}")
        )
        bucket_dirs = (
            posixpath.join(index_dir, f"{BUCKET_COLUMN}={bucket}")
            for bucket in self._buckets_among(n_buckets)
        )
        candidates_df = read_buckets(
            spark,
            stored_df.schema.toDDL(),
            (folder for folder in bucket_dirs if files.exists(spark, folder)),
        )
        return self.filtering(candidates_df)

    def filtering(self, stored_df: DataFrame) -> DataFrame:
        """Push the keys down to a Parquet scan if its Bloom filters can use them. Non-matching rows may remain."""
        return (
            stored_df.filter(col(self._on[0]).isin(self._listed_keys))
            if self.n_rows <= _MAX_PUSHDOWN_KEYS
            else stored_df
        )

    def _buckets_among(self, n_buckets: int) -> set[int]:
        return {bucket % n_buckets for bucket in self._buckets}

    @cached_property
    def _listed_keys(self) -> list:
        return [key for (key,) in self.rows.select(self._on[0]).collect()]


def _ensure_index(rows: DataFrame, key: str, n_buckets: int, path: str) -> str:
    """Return the index directory, building the index if needed.

    Each build attempt writes to its own directory and is committed by a marker file.
    """
    spark = rows.sparkSession
    for marker in files.names_in(spark, path, prefix=_FINISHED):
        return posixpath.join(path, marker.removeprefix(_FINISHED))
    attempt_id = uuid.uuid4().hex
    options = {
        f"parquet.bloom.filter.{name}#{key}": value
        for name, value in _BLOOM_FILTER_OPTIONS.items()
    }
    bucketed_df = rows.withColumn(
        BUCKET_COLUMN, hash_bucket(key, n_buckets)
    ).repartition(n_buckets, BUCKET_COLUMN)
    bucketed_df.write.options(**options).partitionBy(BUCKET_COLUMN).parquet(
        posixpath.join(path, attempt_id)
    )
    files.touch(spark, posixpath.join(path, _FINISHED + attempt_id))
    return posixpath.join(path, attempt_id)
