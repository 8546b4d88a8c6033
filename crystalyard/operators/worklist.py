"""Find the IDs pending download, overall and per run, and batch them into requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    when,
)

from crystalyard.functions.ids import is_entry_id, numeric_sort_keys
from crystalyard.functions.outcomes import is_structure_download
from crystalyard.operators.ordering import with_row_number
from crystalyard.operators.skew import lookup, size_aware_lookup

# Number of IDs per download session, per property request, and per test run without explicit IDs.
BATCH_SIZE = 1000
CHUNK_SIZE = 500
SAMPLE_SIZE = 5


def filter_valid_ids(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``id`` consists of ASCII digits."""
    return df.filter(is_entry_id("id"))


def deduplicate_ids(hits: DataFrame) -> DataFrame:
    """Return the distinct IDs, so that an entry found by several searches is downloaded only once."""
    return hits.select("id").distinct()


def pending_ids(hits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the distinct IDs in the search hits that are not in the ledger."""
    return deduplicate_ids(hits).join(ledger, "id", "left_anti")


def aggregate_found_ids(hits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each found ID with its ``n_hits`` and ``pending`` flag, which is all the search data a run needs."""
    tagged_ids = hits.selectExpr("id", "true AS is_hit").union(
        ledger.selectExpr("id", "false")
    )
    hit_counts = tagged_ids.groupBy("id").agg(
        count_if("is_hit").alias("n_hits"), bool_and("is_hit").alias("pending")
    )
    return hit_counts.filter("n_hits > 0")


def sample_ledger_ids(ledger: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Return the ``size`` smallest valid IDs in the ledger, so that test runs are deterministic."""
    return filter_valid_ids(ledger).orderBy(*numeric_sort_keys("id")).limit(size)


def assign_id_batches(ids: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Assign distinct IDs to batches in numeric order. ``batch`` and ``pos`` are 1-based."""
    if size < 1:
        raise ValueError("a batch holds at least one ID")
    return with_row_number(ids, numeric_sort_keys("id"), "place").selectExpr(
        "id", f"place DIV {size} + 1 AS batch", f"int(place % {size}) + 1 AS pos"
    )


def build_property_chunks(ids: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Collect distinct IDs into numbered chunks. Order is preserved because responses are matched by position."""
    return (
        assign_id_batches(ids, size)
        .groupBy(col("batch").alias("chunk_no"))
        .agg(expr("sort_array(collect_list(struct(pos, id))).id AS ids"))
    )


def get_recorded_ids(downloads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the history of the shared ledger: its initial IDs and those added by a CIF download.

    ``in_ledger`` flags the initial IDs, and ``stored_at`` is the time of the first CIF download, if any.
    """
    cif_downloads = downloads.filter(is_structure_download()).selectExpr(
        "id", "false AS listed", "received_at"
    )
    return (
        cif_downloads.union(ledger.selectExpr("id", "true", "NULL"))
        .groupBy("id")
        .agg(
            bool_or("listed").alias("in_ledger"),
            F.min("received_at").alias("stored_at"),
        )
    )


def count_ids_per_run(ids: DataFrame) -> DataFrame:
    """Count the rows per ``run_id`` and ``id`` as ``n_listed``."""
    return ids.groupBy("run_id", "id").agg(count("*").alias("n_listed"))


def mark_pending(
    hits: DataFrame, runs: DataFrame, recorded_ids: DataFrame
) -> DataFrame:
    """Return the hits of known non-test runs, flagged ``pending`` if the ID was unrecorded when the run started."""
    run_starts = runs.filter("NOT test_mode").select("run_id", "started_at")
    hits_with_start = size_aware_lookup(
        hits, run_starts, ["run_id"], "inner", costly_rows=True
    )
    return lookup(hits_with_start, recorded_ids, ["id"]).selectExpr(
        *hits.columns,
        "stored_at",
        "(in_ledger OR stored_at < started_at) IS NOT TRUE AS pending",
    )


def get_pending_ids_per_run(
    hits: DataFrame, runs: DataFrame, recorded_ids: DataFrame
) -> DataFrame:
    """Return the work list of each non-test run as ``run_id`` and ``id``."""
    flagged_hits = mark_pending(
        hits.select("run_id", "id").distinct(), runs, recorded_ids
    )
    return flagged_hits.filter("pending").select("run_id", "id")


def get_test_run_ids(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each test run's IDs as entered, including duplicates, or the ledger sample if it specifies none."""
    sample_ids = sample_ledger_ids(ledger).agg(collect_list("id")).scalar()
    selected_ids = when(F.size("test_ids") > 0, col("test_ids")).otherwise(sample_ids)
    return (
        runs.filter("test_mode")
        .select("run_id", selected_ids.alias("ids"))
        .selectExpr("run_id", "explode(ids) AS id")
    )
