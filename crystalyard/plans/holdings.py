"""Jobs that summarize, export and audit a workspace's accumulated data, and import older datasets into it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, count, explode, isnull, lit, when

from crystalyard.functions.ids import is_entry_id
from crystalyard.operators.artifacts import ARTIFACT_KEY, hash_payloads
from crystalyard.operators.datasets import DATASET_COLUMNS
from crystalyard.operators.formulas import (
    apply_per_distinct_formula,
    with_reduced_formula,
)
from crystalyard.operators.holdings import build_audit_findings
from crystalyard.operators.properties import VALUES
from crystalyard.operators.skew import newest
from crystalyard.plans.artifacts import ALL_KINDS
from crystalyard.session import checkpoint_to_parquet
from crystalyard.sources.dataset_csv import read_dataset_csv
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.ledger import parse_ledger_entries
from crystalyard.sources.workspace import Workspace


def formula_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, rows and entries without a collection code per compound in the accumulated dataset.

    ``data_dir`` is the workspace. The counts are saved and updated incrementally, so the next run reads only the
    dataset buckets that have changed. Entries that were harvested without a formula are counted under null.
    """
    output = Workspace(spark, data_dir)
    census = output.census()
    census.update(output.dataset())
    return census.load()


def dataset_files(
    spark: SparkSession,
    data_dir: str,
    *,
    ids: Sequence[str] = (),
    formulas: Sequence[str] = (),
    kinds: Sequence[str] = ALL_KINDS,
) -> DataFrame:
    """Export dataset entries joined to their stored files as a single table for training or sharing.

    ``data_dir`` is the workspace. ``ids`` and reduced ``formulas`` filter the entries, and a selective filter reads
    only a small part of the store. The ``dataset_files`` table has one row per entry and kind, with the bytes in
    ``payload``; the result has their size and digest as read back. The ``missing_files`` report lists absent files.
    """
    output = Workspace(spark, data_dir)
    entries = output.dataset().entries(
        spark.range(1).select(_explode_distinct(ids, "id")) if ids else None
    )
    if formulas:
        entries = entries.filter(col("reduced_formula").isin(*formulas))
    columns = [*DATASET_COLUMNS, "kind", "path", "params"]
    files_df = output.artifacts().read(
        *kinds, among=entries.select(DATASET_COLUMNS), columns=columns
    )
    export_df = files_df.select(*columns, "payload")
    saved_df = output.snapshots("dataset_files").save(export_df, partition_by=["kind"])
    output.report(
        "missing_files",
        entries.select("id", _explode_distinct(kinds, "kind")).join(
            saved_df, ARTIFACT_KEY, "left_anti"
        ),
    )
    return hash_payloads(saved_df.drop("params"))


def audit_workspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the checksum of every stored file, and cross-check the ledger, the store and the accumulated dataset.

    ``data_dir`` is the workspace. Only the ``audit`` report is written, with one row per ``finding``:

    - ``lost_file``, ``damaged_file``, ``empty_file``: the payload of that ``kind`` is missing, corrupted or empty;
    - ``recorded_without_file``: no harvest will fetch this CIF; ``import_artifact_folder`` adds older downloads;
    - ``recorded_without_row``: no harvest will fetch these properties; ``import_dataset_csv`` adds older datasets;
    - ``unrecorded_file``, ``malformed_line``: the ledger is incorrect; ``ledger_rebuild`` repairs it.
    """
    output = Workspace(spark, data_dir)
    verified_df = checkpoint_to_parquet(
        output.artifacts().verified([*ARTIFACT_KEY, "n_bytes"])
    )
    findings = build_audit_findings(
        parse_ledger_entries(output.ledger().lines()),
        verified_df,
        output.dataset().entries(),
    )
    return output.snapshots("reports/audit").save(findings)


def import_dataset_csv(
    spark: SparkSession, data_dir: str, *, csv_files: Sequence[str], workspace: str
) -> DataFrame:
    """Import CSV datasets written by any tool into the accumulated dataset, and return all of its entries.

    ``csv_files`` are files or folders, oldest first. Rows are deduplicated by ID, keeping the most frequent valid row
    from the latest input that has one. Reduced formulas are recomputed so that their notation is consistent. Existing
    entries are never overwritten. The ``unusable_rows`` report lists rows with a malformed ID or an invalid formula.
    """
    output = Workspace(spark, workspace)
    input_dfs = (
        read_dataset_csv(spark, [path]).withColumn("file", lit(n))
        for n, path in enumerate(csv_files, 1)
    )
    distinct_df = checkpoint_to_parquet(
        reduce(DataFrame.union, input_dfs)
        .groupBy("file", "id", *VALUES)
        .agg(count("*").alias("n_hits"))
    )
    reason = when(isnull("id") | ~is_entry_id("id"), "malformed_id")
    reason = reason.when(isnull("reduced_formula"), "invalid_formula")
    reduced_df = apply_per_distinct_formula(
        with_reduced_formula, distinct_df, LandingZone(spark, data_dir).elements
    )
    validated_df = checkpoint_to_parquet(reduced_df.withColumn("reason", reason))
    output.report("unusable_rows", validated_df.filter("reason IS NOT NULL"))

    deduplicated_df = newest(
        validated_df.filter("reason IS NULL"), ["id"], ["file", "n_hits", *VALUES]
    )
    output.dataset().add_missing(
        deduplicated_df.select(*DATASET_COLUMNS, "n_hits"), source="csv"
    )
    return output.dataset().entries().select(*DATASET_COLUMNS, "n_hits", "source")


def _explode_distinct(values: Sequence[str], name: str) -> Column:
    return explode(array_distinct(lit(list(values)))).alias(name)
