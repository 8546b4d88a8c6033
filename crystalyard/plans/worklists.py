"""Jobs that build the worklists for upcoming requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crystalyard.operators import coverage, patterns, search, worklist
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.workspace import Workspace


def ledger_scan(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Return the distinct IDs in the workspace's text ledger, which is seeded from the landing zone's ledger lines."""
    return (
        Workspace(spark, workspace)
        .ledger(LandingZone(spark, data_dir).ledger_lines)
        .ids()
    )


def sample_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = worklist.SAMPLE_SIZE,
    workspace: str | None = None,
) -> DataFrame:
    """Return the sample of ledger IDs that a test run uses when no IDs are specified."""
    return worklist.sample_ledger_ids(
        LandingZone(spark, data_dir).current_ledger(workspace), size
    )


def valid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed IDs from the unvalidated inputs: ledger lines and user-supplied test IDs."""
    landing = LandingZone(spark, data_dir)
    test_ids_df = landing.runs.filter("test_mode").selectExpr(
        "explode(test_ids) AS id", "'test_run' AS source"
    )
    return worklist.filter_valid_ids(
        test_ids_df.distinct().union(landing.ledger.selectExpr("id", "'ledger'"))
    )


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs found across all searches."""
    return worklist.deduplicate_ids(
        search.parse_search_hits(LandingZone(spark, data_dir).searches)
    )


def pending_ids(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Return the worklist: the IDs found by searches that are not in the ledger.

    If a workspace is given, the list shrinks as jobs record their downloads there.
    """
    landing = LandingZone(spark, data_dir)
    return worklist.pending_ids(
        search.parse_search_hits(landing.searches), landing.current_ledger(workspace)
    )


def run_pending_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each normal run's worklist, accounting for the shared ledger growing with every stored CIF."""
    landing = LandingZone(spark, data_dir)
    hits_df = search.parse_search_hits(landing.searches)
    return worklist.get_pending_ids_per_run(hits_df, landing.runs, landing.recorded)


def id_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = worklist.BATCH_SIZE,
    workspace: str | None = None,
) -> DataFrame:
    """Split the pending IDs into numbered download batches."""
    return worklist.assign_id_batches(
        pending_ids(spark, data_dir, workspace=workspace), size
    )


def property_chunks(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = worklist.CHUNK_SIZE,
    workspace: str | None = None,
) -> DataFrame:
    """Group the pending IDs into ordered chunks for property requests and save them as a snapshot."""
    chunks_df = worklist.build_property_chunks(
        pending_ids(spark, data_dir, workspace=workspace), size
    )
    snapshot_df = (
        Workspace(spark, workspace).snapshots("property_requests").save(chunks_df)
    )
    return snapshot_df.selectExpr(
        "chunk_no", "size(ids) AS n_ids", "array_join(ids, ' ') AS id_list"
    )


def pattern_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's powder-pattern parameters, with its JSON overrides applied to the defaults."""
    return patterns.explode_pattern_params(
        patterns.resolve_pattern_settings(LandingZone(spark, data_dir).runs)
    )


def pattern_requests(
    spark: SparkSession, data_dir: str, *, save_work: bool = False
) -> DataFrame:
    """Build one powder-pattern request per run, ID and requested kind, with its parameters and target path."""
    landing = LandingZone(spark, data_dir)
    worklist_df = run_pending_ids(spark, data_dir).union(
        worklist.get_test_run_ids(landing.runs, landing.ledger).distinct()
    )
    return patterns.pattern_requests(
        worklist_df, patterns.resolve_pattern_settings(landing.runs), save_work
    )


def search_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a large download as a short sequence of searches, using greedy set cover."""
    landing = LandingZone(spark, data_dir)
    pending_df = landing.catalog.join(landing.recorded, "id", "left_anti")
    return coverage.greedy_search_cover(
        search.catalog_search(pending_df, search.build_search_grid(landing.runs))
    )
