"""Select the source response and output path for each downloaded file, and flag suspect payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    concat_ws,
    count,
    expr,
    isnotnull,
    when,
    xxhash64,
)

from crystalyard.functions.ids import is_entry_id
from crystalyard.functions.paths import artifact_path, run_folder
from crystalyard.functions.payloads import fingerprint, payload
from crystalyard.operators.responses import filter_accepted_responses
from crystalyard.operators.skew import newest, size_aware_lookup, with_group_size
from crystalyard.session import checkpoint

ARTIFACT_KEY = ["id", "kind"]
ARRIVAL_ORDER = ["received_at", "response_id"]
# Join key from a stored file to its single source row. Unique even if the response was ingested twice.
ORIGIN = ["place", "response_id"]


def with_row_location(downloads: DataFrame) -> DataFrame:
    """Add ``place``, a hash of file path and row index, to rows read directly from Parquet. Supports streaming."""
    return downloads.withColumn(
        "place", xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def get_successful_downloads(downloads: DataFrame) -> DataFrame:
    """Return the successful responses for well-formed IDs, with their ``payload``. Duplicates are kept."""
    return (
        filter_accepted_responses(downloads)
        .filter(is_entry_id("id"))
        .withColumn("payload", payload())
        .drop("run_id", "status", "body", "content")
    )


def get_malformed_id_downloads(downloads: DataFrame) -> DataFrame:
    """Return the successful responses that cannot be stored because their ID is not numeric."""
    malformed = filter_accepted_responses(downloads).filter(~is_entry_id("id"))
    return malformed.select("response_id", "run_id", *ARTIFACT_KEY).distinct()


def get_latest_artifacts(
    successful_downloads: DataFrame, keys: Sequence[str] = ARTIFACT_KEY
) -> DataFrame:
    """Return the latest download per ID and kind, with its ``path``.

    For downloads of a single kind, ``keys`` can be the ID alone, so that a later join on ID needs no extra shuffle.
    """
    return newest(successful_downloads, keys, ARRIVAL_ORDER).withColumn(
        "path", artifact_path()
    )


def get_latest_files(successful_downloads: DataFrame) -> DataFrame:
    """Return the latest download per ``path``. Pattern files share a path if their IDs differ only in leading zeros."""
    return newest(
        successful_downloads.withColumn("path", artifact_path()),
        ["path"],
        ARRIVAL_ORDER,
    )


def hash_payloads(df: DataFrame) -> DataFrame:
    """Replace ``payload`` with its ``n_bytes`` and ``sha256``."""
    return df.select("*", *fingerprint("payload")).drop("payload")


def select_final_attempts(
    attempts: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest attempt per key whose ``outcome`` is ``ok``, or the latest attempt if none succeeded."""
    flagged = attempts.withColumn("_succeeded", expr("outcome = 'ok'"))
    return newest(flagged, keys, ["_succeeded", *ARRIVAL_ORDER], *extra_aggs).drop(
        "_succeeded"
    )


def summarize_saved_files(downloads: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each full path written by ``runs``, with its latest write and its counts of writes and distinct IDs."""
    writes = (
        filter_accepted_responses(downloads)
        .filter(is_entry_id("id"))
        .select("run_id", *ARTIFACT_KEY, *ARRIVAL_ORDER)
        .distinct()
    )
    folders = runs.select("run_id", run_folder().alias("folder"))
    writes_with_path = size_aware_lookup(
        writes, folders, ["run_id"], "inner", costly_rows=True
    ).select(concat_ws("/", "folder", artifact_path()).alias("path"), *writes.columns)
    latest_per_id = newest(
        writes_with_path, ["path", "id"], ARRIVAL_ORDER, count("*").alias("n_own")
    )
    counts = [F.sum("n_own").alias("n_writes"), count("*").alias("n_ids")]
    return newest(latest_per_id, ["path"], ARRIVAL_ORDER, *counts).select(
        "path", "kind", "id", "run_id", "response_id", "n_writes", "n_ids"
    )


def find_suspect_artifacts(downloads: DataFrame) -> DataFrame:
    """Return the latest artifacts that are empty or have the same payload as another ID of the same kind.

    Payloads are hashed during the scan to avoid shuffling them.
    """
    latest = newest(
        hash_payloads(get_successful_downloads(downloads)), ARTIFACT_KEY, ARRIVAL_ORDER
    )
    latest = checkpoint(latest.drop(*ARRIVAL_ORDER))
    return (
        with_group_size(latest, ["kind", "sha256"], ["id"], "n_sharing")
        .filter("n_bytes = 0 OR n_sharing > 1")
        .selectExpr(
            *ARTIFACT_KEY,
            "IF(n_bytes = 0, 'empty', 'shared_payload') AS reason",
            "n_bytes",
            "sha256",
            "n_sharing",
        )
    )


def reconcile_ledger(
    ledger_entries: DataFrame, stored_ids: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per ID that is in the ledger or has a stored CIF, with its status in ``finding``."""
    ledger_rows = ledger_entries.selectExpr("id", "1 AS line_count", "false AS stored")
    finding = when(~is_entry_id("id"), "malformed").otherwise(
        expr("IF(n_lines = 0, 'added', IF(stored, 'downloaded_again', 'kept'))")
    )
    return (
        ledger_rows.union(stored_ids.selectExpr("id", "0", "true"))
        .groupBy("id")
        .agg(F.sum("line_count").alias("n_lines"), bool_or("stored").alias("stored"))
        .join(catalog.selectExpr("id", "true AS listed"), "id", "left")
        .select(
            "id",
            finding.alias("finding"),
            "n_lines",
            isnotnull("listed").alias("in_catalog"),
        )
    )
