"""Numbered deltas of the accumulated dataset, so that consumers can sync a replica without a full reload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crystalyard.operators.skew import newest
from crystalyard.sources import files
from crystalyard.sources.followers import DerivedTable
from crystalyard.sources.saved_dataset import ENTRY_SCHEMA, DatasetStore

_RELEASE_SCHEMA = f"{ENTRY_SCHEMA}, change string, version bigint"


class ReleaseStore(DerivedTable):
    """A change log in which each release holds the entries added, revised or withdrawn since the previous one."""

    def publish(self, dataset: DatasetStore) -> DataFrame:
        """Publish the changes since the last release as a new release and return its rows, read back from storage."""
        release_dir = self._follow(
            dataset, lambda changes_df: changes_df.select("id", "new.*", "change")
        )
        return self._read([release_dir] if release_dir else [])

    def after(self, release: int = 0) -> DataFrame:
        """Return the rows of all releases after the given one, each with its ``change`` type and ``release`` number."""
        df = self._read(self.versions.current())
        return df.filter(df.release > release)

    def catch_up(self, snapshot_df: DataFrame, release: int) -> DataFrame:
        """Bring a snapshot taken at ``release`` up to date by merging in the changes from all later releases."""
        latest_changes_df = newest(self.after(release), ["id"], ["release"])
        return snapshot_df.join(latest_changes_df, "id", "left_anti").unionByName(
            latest_changes_df.filter("change != 'withdrawn'").select(
                snapshot_df.columns
            )
        )

    def _read(self, release_dirs: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(_RELEASE_SCHEMA).option(
            "basePath", self.versions.path
        )
        df = (
            reader.parquet(*map(files.verbatim, release_dirs))
            if release_dirs
            else files.empty_dataframe(self.spark, _RELEASE_SCHEMA)
        )
        return df.withColumnRenamed("version", "release")
