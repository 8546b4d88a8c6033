"""Jobs that parse, validate and merge property responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crystalyard.functions.tsv import (
    CELL_VOLUME,
    PLAIN_PARSER,
    SPACE_GROUP,
    STANDARD_PROPERTIES,
    TEMPERATURE,
    Property,
    TsvParser,
)
from crystalyard.operators import estimates, properties, property_checks
from crystalyard.operators.formulas import (
    apply_per_distinct_formula,
    with_reduced_formula,
)
from crystalyard.sources.landed import SCHEMAS, LandingZone
from crystalyard.sources.workspace import Workspace

RESPONSE_PROPERTIES = (*STANDARD_PROPERTIES, SPACE_GROUP, CELL_VOLUME, TEMPERATURE)


def property_rows(
    spark: SparkSession, data_dir: str, *, scanner: TsvParser = PLAIN_PARSER
) -> DataFrame:
    """Parse the responses into typed rows, resolving columns from each response's header."""
    return properties.parse_property_rows(
        LandingZone(spark, data_dir).chunks, scanner=scanner
    )


def chunk_check(
    spark: SparkSession, data_dir: str, *, scanner: TsvParser = PLAIN_PARSER
) -> DataFrame:
    """Check that each response's row count matches the number of requested IDs."""
    return properties.check_chunk_row_counts(
        LandingZone(spark, data_dir).chunks, scanner=scanner
    )


def attach_ids(
    spark: SparkSession, data_dir: str, *, scanner: TsvParser = PLAIN_PARSER
) -> DataFrame:
    """Match each row of an accepted response to its requested ID by position."""
    return properties.attach_ids(LandingZone(spark, data_dir).chunks, scanner=scanner)


def latest_properties(
    spark: SparkSession, data_dir: str, *, scanner: TsvParser = PLAIN_PARSER
) -> DataFrame:
    """Return the latest accepted properties for each ID."""
    return properties.get_latest_properties_with_lineage(
        LandingZone(spark, data_dir).chunks, scanner=scanner
    )


def select_properties(
    spark: SparkSession,
    data_dir: str,
    *,
    wanted: Sequence[Property] = STANDARD_PROPERTIES,
) -> DataFrame:
    """Select the requested properties for every catalog entry, without calling the service."""
    return properties.select_properties(LandingZone(spark, data_dir).catalog, wanted)


def null_properties(
    spark: SparkSession,
    data_dir: str,
    *,
    wanted: Sequence[Property] = STANDARD_PROPERTIES,
) -> DataFrame:
    """Return placeholder rows of typed nulls for requested IDs that have no accepted response."""
    chunks = LandingZone(spark, data_dir).chunks
    requested_ids = chunks.selectExpr("explode(ids) AS id").distinct()
    accepted_ids = (
        properties.filter_accepted_chunks(chunks)
        .selectExpr("explode(ids) AS id")
        .distinct()
    )
    return properties.add_missing_properties(
        requested_ids.join(accepted_ids, "id", "left_anti"), wanted
    )


def union_properties(
    spark: SparkSession,
    data_dir: str,
    *,
    wanted: Sequence[Property] = RESPONSE_PROPERTIES,
) -> DataFrame:
    """Union the catalog's properties and the rows of all accepted responses by column name.

    Catalog rows have a null ``chunk_id``, and columns missing from either source are filled with nulls.
    """
    landing = LandingZone(spark, data_dir)
    response_rows = properties.attach_ids(landing.chunks, wanted).drop(
        "run_id", "received_at"
    )
    return properties.union_properties(
        response_rows, properties.select_properties(landing.catalog)
    )


def property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timestamped change history of each entry's properties across downloads."""
    return property_checks.build_property_history(attach_ids(spark, data_dir))


def misaligned_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses that passed the row count check but whose rows are not in request order."""
    landing = LandingZone(spark, data_dir)
    return property_checks.find_misaligned_chunks(
        properties.attach_ids(landing.chunks), landing.catalog
    )


def salvage_rejected_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows from responses with a row count mismatch by matching on collection code instead of position."""
    landing = LandingZone(spark, data_dir)
    return property_checks.salvage_rejected_chunks(landing.chunks, landing.catalog)


def conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of IDs that are connected by shared collection codes and must be checked together."""
    landing = LandingZone(spark, data_dir)
    return property_checks.find_conflict_groups(
        landing.catalog, properties.attach_ids(landing.chunks)
    )


def catalog_upsert(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Upsert the latest properties into the workspace's catalog, which is initialized from the landing zone."""
    landing = LandingZone(spark, data_dir)
    snapshots = Workspace(spark, workspace).snapshots("catalog")
    catalog = (
        snapshots.load(SCHEMAS["crystal_entries"])
        if snapshots.exists()
        else landing.catalog
    )
    merged = snapshots.save(
        property_checks.merge_into_catalog(
            catalog, properties.get_latest_properties(landing.chunks)
        )
    )
    return merged.select(
        "id", "n_elements", "collection_name", *properties.VALUES, "merge_action"
    )


def approx_frequent_formulas(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent compounds in the downloaded properties, with approximate row counts."""
    landing = LandingZone(spark, data_dir)
    formulas_df = properties.attach_ids(landing.chunks).select(
        "chunk_id", "pos", "structured_formula"
    )
    reduced_df = apply_per_distinct_formula(
        with_reduced_formula, formulas_df, landing.elements, ["chunk_id", "pos"]
    )
    return estimates.frequent_values(reduced_df, "reduced_formula", min_share)
