"""Build datasets by enriching search hits with their properties and a reduced formula."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count, expr, lit

from crystalyard.functions.elements import PeriodicTable
from crystalyard.functions.ids import is_entry_id
from crystalyard.functions.tsv import STANDARD_PROPERTIES, Property
from crystalyard.operators.formulas import (
    drop_invalid_formulas,
    with_composition,
    with_reduced_formula,
)
from crystalyard.operators.properties import (
    VALUES,
    get_latest_properties,
    add_missing_properties,
    select_properties,
)
from crystalyard.operators.skew import repeat_rows, salted_lookup, repartition_evenly
from crystalyard.session import checkpoint

DATASET_COLUMNS = ["id", *VALUES, "reduced_formula"]
DATASET_SCHEMA = "id string, collection_code bigint, structured_formula string, reduced_formula string"

_NULL_REDUCED_FORMULA = [Property("reduced_formula")]


def join_properties(hits: DataFrame, properties: DataFrame) -> DataFrame:
    """Left-join ``properties`` to the hits on ID. ``properties`` must have one row per ID."""
    return salted_lookup(hits, properties, ["id"])


def build_dataset_entries(
    found_ids: DataFrame, properties: DataFrame, elements: PeriodicTable
) -> DataFrame:
    """Build a normal run's dataset from ``aggregate_found_ids`` output, keeping ``pending`` IDs with a valid formula.

    Each row represents ``n_hits`` dataset rows. If ``properties`` has no formula column, validation is skipped and
    every ID is kept. IDs already in the ledger then have null properties, since a run does not request them.
    """
    if "structured_formula" in properties.columns:
        enriched = repartition_evenly(
            found_ids.filter("pending").join(properties, "id")
        )
        return drop_invalid_formulas(with_reduced_formula(enriched, elements))
    enriched = found_ids.join(
        properties.withColumn("pending", lit(True)), ["id", "pending"], "left"
    )
    return add_missing_properties(enriched, _NULL_REDUCED_FORMULA)


def build_preview_dataset(
    ids: DataFrame, properties: DataFrame, elements: PeriodicTable, any_arrived: bool
) -> DataFrame:
    """Build a test run's dataset from the IDs with a valid formula, ignoring the ledger.

    If no properties or no formulas were received at all, every ID is kept with nulls so that the failure is visible.
    """
    hit_counts = ids.groupBy("id").agg(
        count("*").alias("n_hits"), lit(True).alias("pending")
    )
    entries = build_dataset_entries(
        hit_counts,
        properties if any_arrived else properties.drop("structured_formula"),
        elements,
    )
    return repeat_rows(
        checkpoint(
            add_missing_properties(entries.drop("pending"), STANDARD_PROPERTIES)
        ),
        "n_hits",
    )


def classify_hits(
    hits: DataFrame, ledger: DataFrame, properties: DataFrame, elements: PeriodicTable
) -> DataFrame:
    """Return every hit with its properties and a ``fate`` column: ``kept``, or the reason the dataset excludes it."""
    formula_status = """CASE
        WHEN structured_formula IS NULL THEN 'no_formula'
        WHEN reduced_formula IS NULL THEN 'invalid_formula'
        ELSE 'kept'
    END AS verdict"""
    classified_ids = (
        with_reduced_formula(repartition_evenly(properties), elements)
        .selectExpr("*", formula_status)
        .join(ledger.selectExpr("id", "'in_ledger' AS skipped"), "id", "full")
    )
    hit_status = expr("coalesce(skipped, verdict, 'no_properties')")
    return (
        join_properties(hits, classified_ids)
        .withColumn("fate", hit_status)
        .drop("skipped", "verdict")
    )


def build_backfill_rows(
    downloaded_ids: DataFrame,
    chunks: DataFrame,
    catalog: DataFrame,
    elements: PeriodicTable,
) -> DataFrame:
    """Backfill dataset rows from the catalog for downloaded IDs without a usable formula, with the ``reason``."""
    received = with_composition(
        repartition_evenly(get_latest_properties(chunks)), elements
    ).selectExpr("id", "composition IS NOT NULL AS usable")
    request_status = (
        chunks.selectExpr("explode(ids) AS id", "boolean(NULL) AS usable")
        .union(received)
        .groupBy("id")
        .agg(bool_or("usable").alias("usable"))
        .withColumn("requested", lit(True))
    )
    reason = "IF(requested IS NULL, 'never_requested', IF(usable IS NULL, 'chunk_rejected', 'bad_formula'))"
    ids_to_backfill = (
        downloaded_ids.filter(is_entry_id("id"))
        .join(request_status, "id", "left")
        .filter("usable IS NOT TRUE")
        .selectExpr("id", f"{reason} AS reason")
    )
    backfilled = with_reduced_formula(
        repartition_evenly(
            ids_to_backfill.join(select_properties(catalog), "id", "left")
        ),
        elements,
    )
    return backfilled.select(*DATASET_COLUMNS, "reason")
