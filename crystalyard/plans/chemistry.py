"""Jobs that analyse the catalog's formulas and compounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crystalyard.models import clusters, oxidation
from crystalyard.operators import compounds, formulas, repair, solid_solutions
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.workspace import Workspace


def formula_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every formula into its elements, with amounts and atomic fractions."""
    landing_zone = LandingZone(spark, data_dir)
    return formulas.formula_elements(landing_zone.catalog, landing_zone.elements)


def reduced_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every formula to its canonical reduced form, or null if it is invalid."""
    return LandingZone(spark, data_dir).reduced_catalog.select(
        "id", "structured_formula", "reduced_formula"
    )


def drop_invalid_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries with a valid formula, the complement of ``invalid_formulas``."""
    return formulas.drop_invalid_formulas(reduced_formula(spark, data_dir))


def invalid_formulas(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Quarantine the entries excluded from datasets for an invalid formula, with the rejection reason."""
    landing_zone = LandingZone(spark, data_dir)
    entries = landing_zone.catalog.select("id", "structured_formula")
    invalid_entries = formulas.invalid_formulas(entries, landing_zone.elements)
    return Workspace(spark, workspace).snapshots("quarantine").save(invalid_entries)


def repair_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each invalid formula, with the supporting evidence and its strength."""
    landing_zone = LandingZone(spark, data_dir)
    return repair.repair_formulas(landing_zone.catalog, landing_zone.elements)


def element_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries that searches miss or misclassify because their element count or species contradict the formula."""
    landing_zone = LandingZone(spark, data_dir)
    return formulas.find_element_mismatches(landing_zone.catalog, landing_zone.elements)


def formula_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the entries that describe the same compound, and count how many are downloaded."""
    landing_zone = LandingZone(spark, data_dir)
    return compounds.formula_groups(landing_zone.reduced_catalog, landing_zone.ledger)


def chemical_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per chemical system, with and without the subsystems needed for its phase diagram."""
    return compounds.summarize_chemical_systems(
        _load_compounds(LandingZone(spark, data_dir))
    )


def solid_solution_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each doped or non-stoichiometric formula to the nearest compound with integer amounts."""
    return solid_solutions.find_solid_solution_parents(
        _load_compounds(LandingZone(spark, data_dir))
    )


def substitution_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group compounds that are connected by single-element substitutions."""
    return compounds.find_substitution_families(
        _load_compounds(LandingZone(spark, data_dir))
    )


def composition_clusters(
    spark: SparkSession, data_dir: str, *, k: int = 16
) -> DataFrame:
    """Cluster the compounds by composition, for an overview of the catalog's chemistries."""
    landing_zone = LandingZone(spark, data_dir)
    return clusters.cluster_by_composition(
        _load_compounds(landing_zone), landing_zone.elements, k
    )


def infer_oxidation_states(
    spark: SparkSession, data_dir: str, *, held_out_suffix: str = "7"
) -> DataFrame:
    """Predict oxidation states, so that an anion search can find entries without species.

    Entries whose ID ends in ``held_out_suffix`` are held out from training and used to evaluate accuracy.
    """
    landing_zone = LandingZone(spark, data_dir)
    is_held_out = col("id").endswith(held_out_suffix)
    return oxidation.infer_oxidation_states(
        landing_zone.catalog, landing_zone.elements, is_held_out
    )


def _load_compounds(landing_zone: LandingZone) -> DataFrame:
    return compounds.aggregate_compounds(landing_zone.catalog, landing_zone.elements)
