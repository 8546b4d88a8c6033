"""Workspace inventory: per-compound counts and reconciliation of the ledger, stored files and dataset."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    explode,
    isnull,
    lit,
    when,
)

from crystalyard.functions.ids import is_entry_id

# Each entry's contribution to each count. All counts are additive, so a removed entry can be subtracted.
_COUNT_EXPRESSIONS = {
    "n_entries": "1",
    "n_rows": "entry.n_hits",
    "n_uncoded": "int(entry.collection_code IS NULL)",
}
CENSUS_SCHEMA = ", ".join(
    ["reduced_formula string", *(f"{name} bigint" for name in _COUNT_EXPRESSIONS)]
)


def census_changes(changes: DataFrame) -> DataFrame:
    """Compute per-compound count deltas from a dataset's ``changes``, adding new entries and subtracting old ones."""
    signed_entries = changes.selectExpr(
        "stack(2, -1L, old, 1L, new) AS (sign, entry)"
    ).filter("entry IS NOT NULL")
    delta_exprs = (
        f"sign * {expr} AS {name}" for name, expr in _COUNT_EXPRESSIONS.items()
    )
    return sum_count_deltas(
        signed_entries.selectExpr("entry.reduced_formula", *delta_exprs)
    )


def sum_count_deltas(deltas: DataFrame) -> DataFrame:
    """Sum count deltas per compound, dropping compounds whose totals are all zero."""
    totals = deltas.groupBy("reduced_formula").agg(
        *(F.sum(name).alias(name) for name in _COUNT_EXPRESSIONS)
    )
    return totals.filter(" OR ".join(f"{name} != 0" for name in _COUNT_EXPRESSIONS))


def build_audit_findings(
    recorded_ids: DataFrame, verified_files: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return one row per ``id`` and ``finding``, and per ``kind`` for findings about a stored file.

    ``recorded_ids`` holds the ledger's IDs, ``verified_files`` the store's index with ``is_intact``, and ``entries``
    the dataset. They are unioned and aggregated once, so a heavily duplicated ledger line does not become a hot key.
    """
    sources = {
        "in_ledger": recorded_ids,
        "has_file": verified_files.filter("kind = 'cif'"),
        "has_row": entries,
    }
    tagged_ids = (
        df.select("id", lit(name).alias("holder")) for name, df in sources.items()
    )
    flag_exprs = (bool_or(col("holder") == name).alias(name) for name in sources)
    presence_flags = reduce(DataFrame.union, tagged_ids).groupBy("id").agg(*flag_exprs)

    is_recorded = col("in_ledger") & is_entry_id("id")
    id_findings = _explode_findings(
        malformed_line=col("in_ledger") & ~is_entry_id("id"),
        recorded_without_file=is_recorded & ~col("has_file"),
        recorded_without_row=is_recorded & ~col("has_row"),
        unrecorded_file=col("has_file") & ~col("in_ledger"),
    )
    file_findings = _explode_findings(
        lost_file=isnull("is_intact"),
        damaged_file=~col("is_intact"),
        empty_file=col("n_bytes") == 0,
    )
    return verified_files.select("id", "kind", file_findings).unionByName(
        presence_flags.select("id", id_findings), allowMissingColumns=True
    )


def _explode_findings(**conditions: Column) -> Column:
    names = array(*(when(condition, name) for name, condition in conditions.items()))
    return explode(array_compact(names)).alias("finding")
