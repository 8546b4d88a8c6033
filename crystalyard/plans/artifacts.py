"""Jobs that store downloaded files and keep the ledger in sync with them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from crystalyard.functions.paths import ARTIFACT_FILES
from crystalyard.functions.payloads import fingerprint
from crystalyard.operators import artifacts, patterns, worklist
from crystalyard.operators.responses import get_download_outcomes
from crystalyard.operators.search import parse_search_hits
from crystalyard.operators.skew import counted, lookup, repartition_evenly
from crystalyard.plans.worklists import pattern_requests
from crystalyard.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    checkpoint,
    default_settings,
    run_concurrently,
    checkpoint_to_parquet,
)
from crystalyard.sources import files
from crystalyard.sources.artifact_folder import (
    LISTING_SCHEMA,
    list_artifact_folder,
    with_payloads,
    write_artifact_folder,
)
from crystalyard.sources.artifact_store import ArtifactStore
from crystalyard.sources.key_index import IndexLookup
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.ledger import Ledger, parse_ledger_entries
from crystalyard.sources.workspace import Workspace

ALL_KINDS = tuple(ARTIFACT_FILES)
MANIFEST_COLUMNS = ["id", "kind", "path", "response_id", "n_bytes", "sha256"]


def collect_structures(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Store the CIF of each pending ID, record it in the ledger, and report why other IDs remain pending.

    The job is safe to restart at any point: it never overwrites a stored file, and it also records
    files that an earlier attempt stored but did not record.
    """
    landing_zone = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)
    ledger = output.ledger(landing_zone.ledger_lines)
    store = output.artifacts()
    pending_ids = store_pending_structures(
        landing_zone.searches, landing_zone.downloads, ledger, store
    )
    ledger.append(store.structure_ids(among=pending_ids))

    attempts = get_download_outcomes(
        landing_zone.downloads.filter("kind = 'cif'")
    ).drop("kind", "run_id")
    final_attempts = artifacts.select_final_attempts(
        attempts, ["id"], count("*").alias("attempts")
    )
    stored_files = store.manifest(["cif"]).select("id", "path", "sha256")
    return (
        ledger.mark(pending_ids, "in_ledger")
        .join(final_attempts, "id", "left")
        .join(stored_files, "id", "left")
        .fillna({"attempts": 0, "outcome": "no_response"})
        .select("id", "attempts", "outcome", "path", "sha256", "in_ledger")
    )


def store_pending_structures(
    searches: DataFrame, downloads: DataFrame, ledger: Ledger, store: ArtifactStore
) -> DataFrame:
    """Run the storage step of ``collect_structures`` without updating the ledger, and return the pending IDs."""
    pending_ids = checkpoint(
        worklist.pending_ids(parse_search_hits(searches), ledger.ids())
    )
    cif_downloads = _get_cif_downloads(downloads)
    entries = artifacts.get_latest_artifacts(
        artifacts.hash_payloads(cif_downloads)
    ).join(pending_ids, "id")
    store.add_missing(entries, cif_downloads)
    return pending_ids


def export_patterns(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Store each run's powder images and XY exports with their paths and parameters.

    A failed request is recorded without a payload and never overwrites an earlier success. Patterns from
    other runs stay in the archive, and identical payloads are deduplicated across runs. Runs whose image
    overrides contain an unknown key get no images and are written to the ``refused_overrides`` report.
    """
    landing_zone = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)
    rejected_overrides = patterns.resolve_pattern_settings(landing_zone.runs).filter(
        "refused_key IS NOT NULL"
    )
    downloads = artifacts.with_row_location(landing_zone.downloads).filter(
        col("kind").isin(*patterns.PATTERN_KINDS)
    )
    archive = output.patterns()
    request_outcomes = patterns.join_request_outcomes(
        pattern_requests(spark, data_dir), downloads
    )
    stored_patterns, _ = run_concurrently(
        spark,
        lambda: archive.record(
            request_outcomes, artifacts.get_successful_downloads(downloads)
        ),
        lambda: output.report(
            "refused_overrides",
            rejected_overrides.select("run_id", "kind", "refused_key"),
        ),
    )
    return archive.manifest(stored_patterns).select(
        *patterns.REQUEST_KEY, "path", "outcome", "n_bytes", "sha256"
    )


def artifact_store(
    spark: SparkSession,
    data_dir: str,
    *,
    kinds: Sequence[str] = ALL_KINDS,
    workspace: str | None = None,
) -> DataFrame:
    """Store the latest successful download per ID and kind, and return the store's manifest.

    Successful downloads with a malformed ID are written to the ``malformed_ids`` report.
    """
    output = Workspace(spark, workspace)
    downloads = LandingZone(spark, data_dir).downloads.filter(col("kind").isin(*kinds))
    store = output.artifacts()
    run_concurrently(
        spark,
        lambda: store.ingest(
            artifacts.get_successful_downloads(artifacts.with_row_location(downloads))
        ),
        lambda: output.report(
            "malformed_ids", artifacts.get_malformed_id_downloads(downloads)
        ),
    )
    return store.manifest(kinds).select(MANIFEST_COLUMNS)


def cif_ingest(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Store only the structure files."""
    return artifact_store(spark, data_dir, kinds=["cif"], workspace=workspace)


def image_ingest(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Store only the powder-pattern images."""
    return artifact_store(spark, data_dir, kinds=["image"], workspace=workspace)


def xy_ingest(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Store only the XY exports."""
    return artifact_store(spark, data_dir, kinds=["xy"], workspace=workspace)


def ledger_append(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Store every downloaded CIF, with or without a search hit, then update the ledger. Returns the appended IDs."""
    landing_zone = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)
    ledger = output.ledger(landing_zone.ledger_lines)
    store = output.artifacts()
    existing_ids = ledger.ids()
    store.ingest(_get_cif_downloads(landing_zone.downloads))
    ledger.record(store.structure_ids())
    return ledger.ids().join(existing_ids, "id", "left_anti")


def import_artifact_folder(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Import a download folder with one file per artifact into the store, and return the store's manifest.

    Here ``data_dir`` is that folder. The ``seen_files`` table tracks each file's size and modification time,
    so later imports read only new or changed files. A file overwrites a previously imported artifact, but
    never a download from the landing zone. Empty files are skipped.
    """
    output = Workspace(spark, workspace)
    store = output.artifacts()
    source_dir = files.qualify_path(spark, data_dir)
    seen_files = output.keyed_table(
        "seen_files", f"{LISTING_SCHEMA}, source string", ["path", "source"]
    )
    with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        listing = list_artifact_folder(spark, data_dir).withColumn(
            "source", lit(source_dir)
        )
        changed_files = counted(
            lookup(
                listing,
                seen_files.load().filter(col("source") == source_dir),
                listing.columns,
                "left_anti",
            )
        )
        if changed_files.n_rows:
            payloads = with_payloads(
                repartition_evenly(
                    changed_files.rows.filter("n_bytes > 0").drop("n_bytes")
                ),
                data_dir,
            )
            payloads = checkpoint_to_parquet(
                payloads.select("*", *fingerprint("payload")).filter("n_bytes > 0"),
                compact=True,
            )
            overwrite_condition = expr(
                "stored.response_id IS NULL AND stored.sha256 != sha256"
            )
            store.put(payloads, payloads, overwrite_condition, origin=["path"])
            seen_files.upsert(changed_files.rows)
    return store.manifest().select("path", "kind", "id", "n_bytes", "sha256")


def export_artifact_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    kinds: Sequence[str] = ALL_KINDS,
    workspace: str | None = None,
) -> DataFrame:
    """Write the latest downloads as individual files under ``files``, for tools that need that layout.

    If IDs collide on a file name, the latest download is kept. Returns one row per file, read back after writing.
    """
    downloads = LandingZone(spark, data_dir).downloads.filter(col("kind").isin(*kinds))
    latest_files = artifacts.get_latest_files(
        artifacts.get_successful_downloads(downloads)
    )
    export_dir = Workspace(spark, workspace).path("files")
    written_files = write_artifact_folder(
        latest_files, export_dir, keep=["id", "kind", "response_id"]
    )
    return artifacts.hash_payloads(with_payloads(written_files, export_dir)).select(
        MANIFEST_COLUMNS
    )


def ledger_rebuild(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Reconcile the ledger with the stored CIFs, and rewrite it without duplicate or malformed entries.

    Landing-zone CIFs missing from the store are ingested first, so that no ID is added without its file.
    """
    landing_zone = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)
    ledger = output.ledger()
    store = output.artifacts()
    entries = parse_ledger_entries(
        ledger.lines() if ledger.exists() else landing_zone.ledger_lines
    )
    store.ingest(_get_cif_downloads(landing_zone.downloads))
    findings = checkpoint(
        artifacts.reconcile_ledger(entries, store.structure_ids(), landing_zone.catalog)
    )
    ledger.replace(findings.filter("finding != 'malformed'").selectExpr("id AS line"))
    return ledger.mark(findings, "in_new_ledger")


def artifact_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file saved by the runs, including overwrites and file name collisions between IDs."""
    landing_zone = LandingZone(spark, data_dir)
    return artifacts.summarize_saved_files(landing_zone.downloads, landing_zone.runs)


def suspect_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely invalid artifacts: empty files, and error pages saved under many IDs."""
    return artifacts.find_suspect_artifacts(LandingZone(spark, data_dir).downloads)


def _get_cif_downloads(downloads: DataFrame) -> DataFrame:
    return artifacts.get_successful_downloads(
        artifacts.with_row_location(downloads).filter("kind = 'cif'")
    )
