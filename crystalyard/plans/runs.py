"""Jobs that process all recorded runs, each in its own mode and using its own responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crystalyard.operators import runs, worklist
from crystalyard.operators.search import parse_search_hits
from crystalyard.operators.skew import size_aware_lookup
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.workspace import Workspace

RUN_ARCHIVE = "run_datasets"
PREVIEW_ARCHIVE = "preview_datasets"


def run_datasets(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Build every run's dataset and archive it under its own path.

    Reading a path is last-write-wins, but the archive and the result contain the rows of all runs.
    """
    landing = LandingZone(spark, data_dir)
    datasets = _build_run_datasets(
        landing,
        _build_normal_worklist(landing).unionByName(_build_test_worklist(landing)),
    )
    Workspace(spark, workspace).archive(RUN_ARCHIVE).save(
        datasets.rows(), datasets.writers
    )
    return datasets.rows()


def preview_dataset(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Build datasets for test runs only and archive them separately from the production datasets."""
    landing = LandingZone(spark, data_dir)
    test_runs_df = landing.runs.filter("test_mode")
    test_chunks_df = size_aware_lookup(
        landing.chunks, test_runs_df.select("run_id"), ["run_id"], "left_semi"
    )
    datasets = runs.run_datasets(
        _build_test_worklist(landing), test_runs_df, test_chunks_df, landing.elements
    )
    Workspace(spark, workspace).archive(PREVIEW_ARCHIVE).save(
        datasets.rows(), datasets.writers
    )
    return datasets.rows().drop("dataset_path")


def lost_dataset_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows lost when a resumed run overwrote a file with only its new rows."""
    landing = LandingZone(spark, data_dir)
    return _build_run_datasets(landing, _build_normal_worklist(landing)).lost_rows()


def consolidate_datasets(
    spark: SparkSession, data_dir: str, *, workspace: str
) -> DataFrame:
    """Merge the archived datasets of normal runs into a master table with one row per ID."""
    output = Workspace(spark, workspace)
    normal_runs_df = LandingZone(spark, data_dir).runs.filter("NOT test_mode")
    archived_df = output.archive(RUN_ARCHIVE).all_runs()
    return output.snapshots("master_dataset").save(
        runs.consolidate_saved_rows(archived_df, normal_runs_df)
    )


def run_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's output folder and dataset file, and the number of runs that share that file."""
    return runs.resolve_run_folders(LandingZone(spark, data_dir).runs)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each normal run's ledger size, searches, hits, pending IDs, batches, chunks and stored files."""
    landing = LandingZone(spark, data_dir)
    return runs.summarize_runs(
        landing.runs, landing.searches, landing.downloads, landing.recorded
    )


def _build_normal_worklist(landing: LandingZone) -> DataFrame:
    hit_counts_df = worklist.count_ids_per_run(parse_search_hits(landing.searches))
    return worklist.mark_pending(hit_counts_df, landing.runs, landing.recorded).drop(
        "stored_at"
    )


def _build_test_worklist(landing: LandingZone) -> DataFrame:
    test_ids_df = worklist.get_test_run_ids(landing.runs, landing.ledger)
    return worklist.count_ids_per_run(test_ids_df).withColumn("pending", lit(True))


def _build_run_datasets(
    landing: LandingZone, worklist_df: DataFrame
) -> runs.RunDatasets:
    return runs.run_datasets(
        worklist_df, landing.runs, landing.chunks, landing.elements
    )
