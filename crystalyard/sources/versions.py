"""Versioned storage that stays consistent when a job fails mid-write.

Parquet and text directories are not transactional, so state is never modified in place. Each write goes
to a new ``version=N`` directory and becomes visible only once its commit marker exists. Nothing is deleted:
superseded and uncommitted versions are left to the storage retention policy, which must preserve the empty
files in ``_claims``. Each table supports only one writer at a time.
"""

from __future__ import annotations

import posixpath
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from crystalyard.operators.skew import newest
from crystalyard.session import compressed_writer, run_concurrently
from crystalyard.sources import files
from crystalyard.sources.key_index import IndexLookup

FOLD_AT = 32

_VERSION_PREFIX = "version="
_COMMIT_MARKER_PREFIX = "_COVERS_FROM_"


class Versions:
    """Manages the numbered version directories under a path.

    A committed version has a ``_COVERS_FROM_<k>`` marker, meaning that it covers all versions from ``k`` up
    to its own number. A delta covers only itself, while a full overwrite covers all earlier versions too.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @contextmanager
    def create(self, covers_from: int | None = 0) -> Iterator[str]:
        """Yield the path of a new version directory and commit it if the block succeeds.

        By default the version supersedes all earlier ones; with ``covers_from=None`` it is appended as a delta.
        """
        version = self._last_number() + 1
        files.touch(self.spark, self._claim(version))
        yield self._folder(version)
        first_covered = version if covers_from is None else covers_from
        files.touch(
            self.spark,
            posixpath.join(
                self._folder(version), f"{_COMMIT_MARKER_PREFIX}{first_covered}"
            ),
        )

    def current(self) -> list[str]:
        """Return the committed directories that make up the table, oldest first. Other versions are safe to delete."""
        return [self._folder(version) for _, version in self._spans()]

    def last(self) -> str | None:
        """Return the latest committed directory, or None if there is none."""
        return next(
            (self._folder(version) for _, version in self._spans_backwards()), None
        )

    def near(
        self, lookup: IndexLookup, read: Callable[[list[str]], DataFrame]
    ) -> DataFrame:
        """Return a superset of the rows in ``read(current())`` matching ``lookup``, using an index for large versions."""
        full_scan_dirs, indexed_dfs = [], []
        for version_dir in self.current():
            n_bytes = files.get_size_bytes(self.spark, version_dir)
            if lookup.gains_by_index(n_bytes):
                index_dir = posixpath.join(
                    self.path, "indexes", posixpath.basename(version_dir)
                )
                indexed_dfs.append(
                    lookup.through_index(read([version_dir]), n_bytes, index_dir)
                )
            else:
                full_scan_dirs.append(version_dir)
        return reduce(DataFrame.unionByName, indexed_dfs, read(full_scan_dirs))

    def fold(self, merge: Callable[[list[str], str], None]) -> None:
        """Compact with ``merge(source_dirs, target_dir)`` whenever ``FOLD_AT`` versions of similar span accumulate.

        Tiered compaction keeps the number of directories to read small and write amplification logarithmic.
        """
        while len(recent_spans := self._spans()[-FOLD_AT:]) == FOLD_AT:
            oldest_length, newest_length = (
                version - first_covered + 1
                for first_covered, version in (recent_spans[0], recent_spans[-1])
            )
            if oldest_length >= FOLD_AT * newest_length:
                return
            with self.create(covers_from=recent_spans[0][0]) as target_dir:
                merge(
                    [self._folder(version) for _, version in recent_spans], target_dir
                )

    def _spans(self) -> list[tuple[int, int]]:
        return list(self._spans_backwards())[::-1]

    def _spans_backwards(self) -> Iterator[tuple[int, int]]:
        """Yield ``(first_covered, version)`` for each current version, newest first, skipping superseded ones."""
        version = self._last_number()
        while version > 0:
            for marker_name in files.names_in(
                self.spark, self._folder(version), prefix=_COMMIT_MARKER_PREFIX
            ):
                first_covered = int(marker_name.removeprefix(_COMMIT_MARKER_PREFIX))
                yield first_covered, version
                version = first_covered
            version -= 1

    def _last_number(self) -> int:
        """Find the highest claimed version. Numbers are contiguous, so exponential search avoids a directory listing."""

        def is_unclaimed(version: int) -> bool:
            return not (
                files.exists(self.spark, self._claim(version))
                or files.exists(self.spark, self._folder(version))
            )

        upper_bound = 1
        while not is_unclaimed(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_unclaimed
            )
            - 1
        )

    def _claim(self, version: int) -> str:
        return posixpath.join(self.path, "_claims", str(version))

    def _folder(self, version: int) -> str:
        return posixpath.join(self.path, f"{_VERSION_PREFIX}{version}")


class SnapshotTable:
    """A Parquet table that is fully overwritten on each save."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = Versions(spark, path)

    def exists(self) -> bool:
        """Return whether a snapshot has been committed."""
        return self.versions.last() is not None

    def save(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table and return it read back from storage. ``rows`` may be derived from ``load``."""
        with self.versions.create() as version_dir:
            compressed_writer(rows).partitionBy(*partition_by).parquet(version_dir)
        saved_df = self.spark.read.schema(rows.schema).parquet(
            files.verbatim(version_dir)
        )
        return saved_df.select(rows.columns) if partition_by else saved_df

    def load(self, schema: str) -> DataFrame:
        """Return the latest committed snapshot, or an empty DataFrame if there is none."""
        version_dirs = self.versions.current()
        if not version_dirs:
            return files.empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(files.verbatim(version_dirs[0]))


class KeyedTable:
    """A merge-on-read Parquet table with one row per key, updated by writing only the changed rows.

    Upserts are idempotent and their cost is proportional to the size of the change. Readers take each key
    from the latest version that contains it. Enable ``compact`` (compressed writes) only for tables with large
    rows, since a version's size in bytes determines whether it is indexed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        compact: bool = False,
    ):
        self.spark = spark
        self.versions = Versions(spark, path)
        self.schema = schema
        self.keys = keys
        self.partition_by = partition_by
        self.compact = compact

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return self.versions.last() is not None

    def upsert(
        self, changes_df: DataFrame, *prerequisites: Callable[[], None]
    ) -> DataFrame:
        """Upsert rows and return them read back from storage. Keys must be unique within ``changes_df``.

        ``prerequisites`` run concurrently with the write, which is committed only if they all succeed.
        """
        with self.versions.create(covers_from=None) as version_dir:
            run_concurrently(
                self.spark, lambda: self._write(changes_df, version_dir), *prerequisites
            )
        self.versions.fold(
            lambda source_dirs, target_dir: self._write(
                self._merged(self._read(source_dirs), len(source_dirs)), target_dir
            )
        )
        return self._read([version_dir]).drop("version")

    def load(
        self,
        near: IndexLookup | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows, or at least those matching ``near``, whose lookup columns must be immutable per key.

        ``narrow`` may drop or shrink columns before the versions are merged. It must keep the keys and ``version``.
        """
        version_dirs = self.versions.current()
        rows = (
            self._read(version_dirs)
            if near is None
            else near.matching(self.versions.near(near, self._read))
        )
        return self._merged(narrow(rows) if narrow else rows, len(version_dirs))

    def unmerged(self) -> DataFrame:
        """Scan the current versions without deduplicating by key. The result may include superseded rows."""
        return self._read(self.versions.current()).drop("version")

    def _merged(self, rows: DataFrame, n_versions: int) -> DataFrame:
        return (newest(rows, self.keys, ["version"]) if n_versions > 1 else rows).drop(
            "version"
        )

    def _read(self, version_dirs: list[str]) -> DataFrame:
        schema = f"{self.schema}, version bigint"
        if not version_dirs:
            return files.empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.versions.path)
        return reader.parquet(*map(files.verbatim, version_dirs))

    def _write(self, rows: DataFrame, version_dir: str) -> None:
        (compressed_writer(rows) if self.compact else rows.write).partitionBy(
            *self.partition_by
        ).parquet(version_dir)
