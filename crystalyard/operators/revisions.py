"""Reconcile saved dataset entries with the catalog and format change records for dataset consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct

from crystalyard.functions.elements import PeriodicTable
from crystalyard.operators.datasets import DATASET_COLUMNS
from crystalyard.operators.formulas import with_reduced_formula
from crystalyard.operators.properties import VALUES


def find_catalog_mismatches(
    entries: DataFrame, catalog: DataFrame, elements: PeriodicTable
) -> DataFrame:
    """Return the saved entries that differ from the catalog, with the catalog's values and a ``finding``.

    ``finding`` is ``unlisted`` if the ID is not in the catalog, ``invalid_formula`` if the catalog has a different
    formula that cannot be reduced, and ``corrected`` otherwise. Nulls in the catalog are not mismatches. IDs are
    unique on both sides, so the join has no hot key. Only the formulas that differ are parsed.
    """
    catalog_values = catalog.select("id", struct(*VALUES).alias("listed"))
    is_mismatch = " OR ".join(
        f"listed.{name} IS NOT NULL AND listed.{name} IS DISTINCT FROM {name}"
        for name in VALUES
    )
    mismatches = (
        entries.join(catalog_values, "id", "left")
        .filter(f"listed IS NULL OR {is_mismatch}")
        .withColumn(
            "new_formula", expr("nullif(listed.structured_formula, structured_formula)")
        )
        .withColumnRenamed("reduced_formula", "old_reduction")
    )
    finding_sql = """CASE
        WHEN listed IS NULL THEN 'unlisted'
        WHEN new_formula IS NOT NULL AND reduced_formula IS NULL THEN 'invalid_formula'
        ELSE 'corrected'
    END"""
    updates = {name: coalesce(f"listed.{name}", name) for name in VALUES}
    updates |= {
        "reduced_formula": coalesce("reduced_formula", "old_reduction"),
        "finding": expr(finding_sql),
    }
    reduced = with_reduced_formula(mismatches, elements, "new_formula")
    return reduced.withColumns(updates).select(*entries.columns, "finding")


def flatten_changes(changes: DataFrame) -> DataFrame:
    """Select ``id``, ``change``, and the old (prefixed with ``old_``) and new value of each dataset column."""
    column_names = [*DATASET_COLUMNS[1:], "n_hits"]
    pairs = (
        (col("old")[name].alias(f"old_{name}"), col("new")[name].alias(name))
        for name in column_names
    )
    return changes.select(
        "id", "change", *(column for pair in pairs for column in pair)
    )
