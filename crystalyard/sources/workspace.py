"""The output directory, which holds all job outputs and the state persisted between runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crystalyard.session import new_scratch_dir
from crystalyard.sources.artifact_store import ArtifactStore
from crystalyard.sources.dataset_csv import DatasetArchive
from crystalyard.sources.followers import CompoundCounts
from crystalyard.sources.ledger import Ledger
from crystalyard.sources.pattern_archive import PatternArchive
from crystalyard.sources.releases import ReleaseStore
from crystalyard.sources.saved_dataset import DatasetStore
from crystalyard.sources.versions import KeyedTable, SnapshotTable
from crystalyard.sources.work_queue import WorkQueue


class Workspace:
    """Provides access to the tables in an output directory. Jobs that use the same directory share state.

    If ``folder`` is omitted, a new directory under ``spark.checkpoint.dir`` is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_dir(spark)

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the workspace."""
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} points outside the workspace")
        return f"{self.folder.rstrip('/')}/{name}"

    def within(self, name: str) -> Workspace:
        """Return a nested workspace with its own tables and reports."""
        return Workspace(self.spark, self.path(name))

    def ledger(self, initial_lines: DataFrame | None = None) -> Ledger:
        """Return the text ledger of downloaded IDs, seeding it with ``initial_lines`` if it does not exist yet."""
        ledger = Ledger(self.spark, self.path("ledger"))
        if initial_lines is not None and not ledger.exists():
            ledger.replace(initial_lines)
        return ledger

    def work_queue(self) -> WorkQueue:
        """Return the queue of IDs that a stream has published for the downloader."""
        return WorkQueue(self.spark, self.path("work_queue"))

    def artifacts(self) -> ArtifactStore:
        """Return the store of CIFs, images and XY exports."""
        return ArtifactStore(self.spark, self.path("artifacts"))

    def patterns(self) -> PatternArchive:
        """Return the archive of powder patterns received by each run."""
        return PatternArchive(
            self.spark, self.path("pattern_requests"), self.artifacts().payloads
        )

    def dataset(self) -> DatasetStore:
        """Return the cumulative dataset of all harvests and refreshes."""
        return DatasetStore(self.spark, self.path("dataset"))

    def releases(self) -> ReleaseStore:
        """Return the store of published changes to the cumulative dataset."""
        return ReleaseStore(self.spark, self.path("releases"))

    def census(self) -> CompoundCounts:
        """Return the per-compound counts of the cumulative dataset."""
        return CompoundCounts(self.spark, self.path("census"))

    def archive(self, name: str) -> DatasetArchive:
        """Return an archive of per-run CSV datasets."""
        return DatasetArchive(self.spark, self.path(name))

    def snapshots(self, name: str) -> SnapshotTable:
        """Return a table that is fully overwritten on each save."""
        return SnapshotTable(self.spark, self.path(name))

    def keyed_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a table that supports upserts by key."""
        return KeyedTable(self.spark, self.path(name), schema, keys, partition_by)

    def report(self, name: str, df: DataFrame) -> None:
        """Write rows that a job quarantined, rather than failing on them, to ``reports/<name>``."""
        self.snapshots(f"reports/{name}").save(df)
