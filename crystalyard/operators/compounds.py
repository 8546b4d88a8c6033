"""Aggregate catalog entries into compounds by reduced formula, and find relationships between compounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
)

from crystalyard.functions.elements import PeriodicTable
from crystalyard.functions.ids import numeric_sort_keys
from crystalyard.operators.components import group_connected_members
from crystalyard.operators.formulas import drop_invalid_formulas, with_formula_parts
from crystalyard.operators.skew import repartition_evenly
from crystalyard.operators.subsystems import join_subsystems
from crystalyard.session import checkpoint


def aggregate_compounds(entries: DataFrame, elements: PeriodicTable) -> DataFrame:
    """Return one row per valid ``reduced_formula``, with ``n_entries``, ``lowest_terms`` and one entry's ``composition``.

    Each distinct formula string is parsed only once.
    """
    formula_counts = repartition_evenly(
        entries.groupBy("structured_formula").agg(count("*").alias("n_entries"))
    )
    compound_columns = ["composition", "lowest_terms"]
    return (
        drop_invalid_formulas(
            with_formula_parts(
                formula_counts, elements, ["reduced_formula", *compound_columns]
            )
        )
        .groupBy("reduced_formula")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            *(any_value(column).alias(column) for column in compound_columns),
        )
    )


def chemical_system() -> Column:
    """Return the symbols of ``composition`` sorted by code point and joined with hyphens, e.g. ``Ca-O-Zr``."""
    return expr("array_join(sort_array(composition.symbol), '-')")


def formula_groups(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count entries, formula variants, codes and downloads per ``reduced_formula``, and find its smallest ID."""
    return (
        drop_invalid_formulas(entries)
        .join(ledger.withColumn("downloaded", lit(True)), "id", "left")
        .groupBy("reduced_formula")
        .agg(
            count("*").alias("n_entries"),
            count_distinct("structured_formula").alias("n_spellings"),
            count_distinct("collection_code").alias("n_codes"),
            count("downloaded").alias("n_downloaded"),
            F.min(struct(*numeric_sort_keys("id")))["id"].alias("first_id"),
        )
    )


def summarize_chemical_systems(compounds: DataFrame) -> DataFrame:
    """Count the entries and formulas of each chemical system, and the entries across all its subsystems."""
    systems = checkpoint(
        compounds.groupBy(chemical_system().alias("system")).agg(
            F.sum("n_entries").alias("n_entries"), count("*").alias("n_formulas")
        )
    )
    subsystem_totals = (
        join_subsystems(
            systems.select("system"),
            systems.selectExpr("system AS subsystem", "n_entries"),
        )
        .groupBy("system")
        .agg(F.sum("n_entries").alias("n_entries_within"))
    )
    return systems.join(subsystem_totals, "system").selectExpr(
        "system AS chemical_system",
        "size(split(system, '-')) AS n_symbols",
        "n_entries",
        "n_formulas",
        "n_entries_within",
    )


def find_substitution_families(compounds: DataFrame) -> DataFrame:
    """Group compounds with integer amounts that are transitively connected by single-element substitutions.

    Two compounds differ by one substitution if and only if they match after one symbol in each is replaced
    with a wildcard (``Ca1 *1 O3``). Using these templates as join keys avoids pairwise comparison.
    """
    members = checkpoint(
        compounds.filter(
            "size(composition) > 1 AND NOT contains(reduced_formula, '.')"
        ).select(
            col("reduced_formula").alias("member"),
            col("composition.symbol").alias("symbols"),
            col("lowest_terms").alias("amounts"),
        )
    )
    templates = (
        members.withColumn(
            "terms", expr("zip_with(symbols, amounts, (symbol, n) -> symbol || n)")
        )
        .selectExpr("member", "terms", "posexplode(amounts) AS (place, amount)")
        .selectExpr(
            "member",
            "concat_ws('', array_remove(terms, terms[place]), '*', amount) AS link",
        )
    )
    return members.join(
        group_connected_members(templates), "member", "left"
    ).selectExpr(
        "member AS reduced_formula",
        "coalesce(component, member) AS family",
        "coalesce(n_members, 1) AS family_size",
    )
