"""Tables derived from the accumulated dataset and updated incrementally from its changes."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from crystalyard.operators.holdings import (
    CENSUS_SCHEMA,
    census_changes,
    sum_count_deltas,
)
from crystalyard.sources import files
from crystalyard.sources.saved_dataset import DatasetStore
from crystalyard.sources.versions import Versions

_DATASET_VERSION_MARKER = "_dataset_version"


class DerivedTable:
    """A table stored as Parquet increments, each recording the dataset version it was computed up to.

    Rows and version marker are committed atomically, so each change is processed exactly once even if a job fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = Versions(spark, path)

    def dataset_version(self) -> str | None:
        """Return the last processed dataset version. The next update reads it, so it must be retained."""
        version_dir = self.versions.last()
        return (
            version_dir
            and files.read_bytes(
                self.spark, posixpath.join(version_dir, _DATASET_VERSION_MARKER)
            ).decode()
        )

    def _follow(
        self, dataset: DatasetStore, transform: Callable[[DataFrame], DataFrame]
    ) -> str | None:
        """Transform and save unprocessed changes. Return the new version directory, or None if already up to date."""
        processed_version = self.dataset_version()
        current_version = dataset.version()
        if processed_version == current_version:
            return None
        with self.versions.create(covers_from=None) as version_dir:
            self._write(
                transform(dataset.changes(processed_version, current_version)),
                version_dir,
                current_version,
            )
        return version_dir

    def _write(self, df: DataFrame, version_dir: str, dataset_version: str) -> None:
        df.write.parquet(version_dir)
        files.write_bytes(
            self.spark,
            posixpath.join(version_dir, _DATASET_VERSION_MARKER),
            dataset_version.encode(),
        )


class CompoundCounts(DerivedTable):
    """Entry counts per compound, stored as signed deltas that are summed on read."""

    def update(self, dataset: DatasetStore) -> None:
        """Save the count deltas since the last update. Unchanged dataset buckets are not read."""
        self._follow(dataset, census_changes)
        self.versions.fold(
            lambda version_dirs, target: self._write(
                self._net(version_dirs), target, self.dataset_version()
            )
        )

    def load(self) -> DataFrame:
        """Return one row per ``reduced_formula`` in the dataset as of the last update."""
        return self._net(self.versions.current())

    def _net(self, version_dirs: Sequence[str]) -> DataFrame:
        if not version_dirs:
            return files.empty_dataframe(self.spark, CENSUS_SCHEMA)
        return sum_count_deltas(
            self.spark.read.schema(CENSUS_SCHEMA).parquet(
                *map(files.verbatim, version_dirs)
            )
        )
