"""Process multiple runs at once, using each run's own responses and the shared ledger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit

from crystalyard.functions.elements import PeriodicTable
from crystalyard.functions.outcomes import is_structure_download
from crystalyard.functions.paths import dataset_path, run_folder
from crystalyard.operators.datasets import DATASET_COLUMNS
from crystalyard.operators.formulas import (
    drop_invalid_formulas,
    apply_per_distinct_formula,
    with_reduced_formula,
)
from crystalyard.operators.ordering import SplitWindow, with_running_totals
from crystalyard.operators.properties import flag_formula_headers, get_latest_properties
from crystalyard.operators.responses import get_search_outcomes
from crystalyard.operators.search import parse_search_hits
from crystalyard.operators.skew import (
    lookup,
    newest,
    repeat_rows,
    size_aware_lookup,
    with_group_size,
)
from crystalyard.operators.worklist import (
    BATCH_SIZE,
    CHUNK_SIZE,
    count_ids_per_run,
    mark_pending,
)
from crystalyard.session import checkpoint, run_concurrently

START_ORDER = ["started_at", "run_id"]


@dataclass(frozen=True)
class RunDatasets:
    """The datasets written by a set of runs.

    ``writers`` holds the ``run_id``, ``started_at`` and ``dataset_path`` of each run that writes a file,
    even an empty one. ``counted`` holds each distinct row of those files with its ``run_id``,
    ``dataset_path`` and occurrence count, ``n_listed``.
    """

    writers: DataFrame
    counted: DataFrame

    def rows(self) -> DataFrame:
        """Return the rows of all files, including duplicates."""
        return repeat_rows(self.counted, "n_listed")

    def lost_rows(self) -> DataFrame:
        """Return the IDs lost when a dataset path was overwritten, with the run that overwrote them."""
        window = SplitWindow(["dataset_path"], START_ORDER)
        writers = window.following(window.slice(self.writers), "run_id", "replaced_by")
        written_rows = size_aware_lookup(
            self.counted.select("run_id", "dataset_path", "id", "reduced_formula"),
            writers.select("run_id", "started_at", "replaced_by"),
            ["run_id"],
        )
        return (
            newest(written_rows, ["dataset_path", "id"], START_ORDER)
            .filter("replaced_by IS NOT NULL")
            .selectExpr(
                "dataset_path",
                "id",
                "reduced_formula",
                "run_id AS written_by",
                "replaced_by",
            )
        )


def run_datasets(
    worklist: DataFrame, runs: DataFrame, chunks: DataFrame, elements: PeriodicTable
) -> RunDatasets:
    """Build the dataset for every run with pending IDs.

    ``worklist`` has one row per ``run_id`` and ``id``, with the number of times the run found or listed
    the ID (``n_listed``) and whether it is ``pending``. Only pending IDs get properties. Rows without a
    valid formula are dropped unless validation was impossible: either the run's accepted responses
    lack the formula column, or it is a test run with no accepted responses.
    """
    properties = get_latest_properties(chunks, per=["run_id", "id"]).withColumn(
        "pending", lit(True)
    )
    (worklist, writers), properties = run_concurrently(
        worklist.sparkSession,
        lambda: _materialize_work_and_writers(worklist, runs, chunks),
        lambda: checkpoint(
            apply_per_distinct_formula(
                with_reduced_formula, checkpoint(properties), elements, ["run_id", "id"]
            )
        ),
    )
    candidates = size_aware_lookup(worklist, writers, ["run_id"], "inner").filter(
        "pending OR keeps_all"
    )
    dataset_rows = (
        lookup(candidates, properties, ["run_id", "id", "pending"])
        .filter("keeps_all OR reduced_formula IS NOT NULL")
        .select("run_id", "dataset_path", *DATASET_COLUMNS, "n_listed")
    )
    return RunDatasets(writers.drop("keeps_all"), checkpoint(dataset_rows))


def _materialize_work_and_writers(
    worklist: DataFrame, runs: DataFrame, chunks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Checkpoint ``worklist`` and the runs with pending IDs, adding each run's path and ``keeps_all`` flag."""
    worklist = checkpoint(worklist.select("run_id", "id", "n_listed", "pending"))
    formula_flags = (
        flag_formula_headers(chunks)
        .groupBy("run_id")
        .agg(bool_or("has_formula").alias("has_formula"))
    )
    writers = (
        runs.join(
            worklist.filter("pending").select("run_id").distinct(),
            "run_id",
            "left_semi",
        )
        .join(formula_flags, "run_id", "left")
        .select(
            *START_ORDER,
            dataset_path().alias("dataset_path"),
            expr("coalesce(NOT has_formula, test_mode) AS keeps_all"),
        )
    )
    return worklist, checkpoint(writers)


def consolidate_saved_rows(saved_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per ID, from the latest of ``runs`` that saved a valid formula for it.

    ``n_runs`` counts the runs that saved the ID, and ``n_formulas`` their distinct reduced formulas.
    """
    valid_rows = (
        drop_invalid_formulas(saved_rows).select("run_id", *DATASET_COLUMNS).distinct()
    )
    timestamped = size_aware_lookup(
        valid_rows, runs.select(START_ORDER), ["run_id"], "inner", costly_rows=True
    )
    per_formula = newest(
        timestamped,
        ["id", "reduced_formula"],
        START_ORDER,
        count("*").alias("n_agreeing"),
    )
    counts = [F.sum("n_agreeing").alias("n_runs"), count("*").alias("n_formulas")]
    return newest(per_formula, ["id"], START_ORDER, *counts).select(
        *DATASET_COLUMNS, "run_id", "n_runs", "n_formulas"
    )


def resolve_run_folders(runs: DataFrame) -> DataFrame:
    """Return each run's folder and dataset path, and the number of runs that share that path."""
    run_paths = runs.select(
        "run_id", run_folder().alias("folder"), dataset_path().alias("dataset_path")
    )
    return with_group_size(run_paths, ["dataset_path"], ["run_id"], "n_sharing")


def compute_run_progress(
    hits: DataFrame, runs: DataFrame, downloads: DataFrame, recorded_ids: DataFrame
) -> DataFrame:
    """For each non-test run with hits, count its hits, its pending IDs and how many of those were stored."""
    stored_ids = (
        downloads.filter(is_structure_download())
        .selectExpr("run_id", "id", "true AS stored_here")
        .distinct()
    )
    return (
        mark_pending(
            count_ids_per_run(hits).join(stored_ids, ["run_id", "id"], "left"),
            runs,
            recorded_ids,
        )
        .groupBy("run_id")
        .agg(
            F.sum("n_listed").alias("n_hits"),
            count("*").alias("n_distinct"),
            expr("count_if(pending) AS n_pending"),
            expr("count_if(pending AND stored_here) AS n_stored"),
            expr("count_if(pending AND stored_at IS NULL) AS n_never_stored"),
        )
    )


def compute_ledger_sizes(runs: DataFrame, recorded_ids: DataFrame) -> DataFrame:
    """Return the number of IDs in the shared ledger at the start of each run.

    Computes a running total over the union of run starts and ledger inserts. The initial ledger has a
    null timestamp and sorts first. On ties, a run start sorts before the inserts, which it did not see.
    """
    insert_counts = (
        recorded_ids.groupBy(expr("IF(in_ledger, NULL, stored_at) AS at"))
        .agg(count("*").alias("n_new"))
        .withColumn("run_id", lit(None).cast("bigint"))
    )
    events = insert_counts.unionByName(
        runs.selectExpr("started_at AS at", "0L AS n_new", "run_id")
    )
    sizes = with_running_totals(events, ["at", "n_new", "run_id"], ledger_size="n_new")
    return sizes.filter("run_id IS NOT NULL").select("run_id", "ledger_size")


def summarize_runs(
    runs: DataFrame, searches: DataFrame, downloads: DataFrame, recorded_ids: DataFrame
) -> DataFrame:
    """Return progress counts for every non-test run, defaulting to zero for runs without responses."""
    search_counts = (
        get_search_outcomes(searches)
        .groupBy("run_id")
        .agg(
            count("*").alias("n_searches"),
            expr("count_if(outcome != 'ok') AS n_failed"),
        )
    )
    return (
        compute_ledger_sizes(runs.filter("NOT test_mode"), recorded_ids)
        .join(search_counts, "run_id", "left")
        .join(
            compute_run_progress(
                parse_search_hits(searches), runs, downloads, recorded_ids
            ),
            "run_id",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "run_id",
            "ledger_size",
            "n_searches",
            "n_failed",
            "n_hits",
            "n_distinct",
            "n_pending",
            f"(n_pending + {BATCH_SIZE - 1}) DIV {BATCH_SIZE} AS n_batches",
            f"(n_pending + {CHUNK_SIZE - 1}) DIV {CHUNK_SIZE} AS n_chunks",
            "n_stored",
        )
    )
