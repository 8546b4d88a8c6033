"""Data quality checks for search responses: catalog consistency, drift and overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from crystalyard.functions.paths import run_folder
from crystalyard.operators.ordering import SplitWindow
from crystalyard.operators.search import SEARCH_KEY, SEARCHED_COLLECTION
from crystalyard.operators.skew import lookup, size_aware_lookup
from crystalyard.session import checkpoint


def find_unconfirmed_hits(hit_lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each search's distinct hits that fail validation against the catalog, with the first ``reason``."""
    hit_counts = (
        hit_lists.selectExpr(*SEARCH_KEY, "explode(array_distinct(ids)) AS id")
        .groupBy(*SEARCH_KEY, "id")
        .agg(count("*").alias("n_responses"))
    )
    entries = catalog.selectExpr(
        "id", "species", "n_elements", "collection_name", "true AS known"
    )
    reason_sql = f"""CASE
        WHEN known IS NULL THEN 'unknown_id'
        WHEN collection_name IS DISTINCT FROM '{SEARCHED_COLLECTION}' THEN 'other_collection'
        WHEN n_elements IS DISTINCT FROM num_elements THEN 'other_count'
        WHEN array_contains(species, anion) IS NOT TRUE THEN 'anion_absent'
    END AS reason"""
    checked_hits = lookup(hit_counts, entries, ["id"]).selectExpr(
        *SEARCH_KEY, "id", reason_sql, "n_responses"
    )
    return checked_hits.filter("reason IS NOT NULL")


def compute_search_drift(hit_lists: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each non-empty response with the previous one for the same search and folder.

    Only the response keys are sorted; the ID arrays are then joined back on ``response_id``.
    """
    responses = hit_lists.filter("size(ids) > 0")
    folders = runs.select("run_id", run_folder().alias("folder"))
    window = SplitWindow(["folder", *SEARCH_KEY], ["received_at", "response_id"])
    response_keys = window.slice(
        size_aware_lookup(responses.drop("ids"), folders, ["run_id"], "inner")
    )
    id_sets = responses.selectExpr("response_id", "array_distinct(ids) AS ids")
    return (
        window.previous(response_keys, "response_id", "previous_id")
        .join(id_sets.toDF("previous_id", "previous_ids"), "previous_id")
        .join(id_sets, "response_id")
        .withColumn("n_kept", expr("bigint(size(array_intersect(ids, previous_ids)))"))
        .selectExpr(
            "response_id",
            "previous_id",
            "folder",
            *SEARCH_KEY,
            "size(ids) - n_kept AS n_added",
            "size(previous_ids) - n_kept AS n_removed",
            "n_kept",
        )
    )


def compute_anion_overlap(hits: DataFrame) -> DataFrame:
    """Compute the set sizes and Jaccard index for each pair of anions whose searches share IDs.

    To avoid a self-join on ID, IDs are counted per combination of anions that matched them, and only
    those few combinations are exploded into pairs.
    """
    combinations = checkpoint(
        hits.select("id", "anion")
        .distinct()
        .groupBy("id")
        .agg(expr("sort_array(collect_set(anion)) AS anions"))
        .groupBy("anions")
        .agg(count("*").alias("n_ids"))
    )
    exploded_anions = combinations.selectExpr(
        "*", "posexplode(anions) AS (place, anion_a)"
    )
    sizes = exploded_anions.groupBy("anion_a").agg(F.sum("n_ids").alias("n_a"))
    pair_counts = (
        exploded_anions.selectExpr(
            "anion_a",
            "n_ids",
            "explode(slice(anions, place + 2, size(anions))) AS anion_b",
        )
        .groupBy("anion_a", "anion_b")
        .agg(F.sum("n_ids").alias("n_shared"))
    )
    pairs_with_sizes = lookup(
        lookup(pair_counts, sizes, ["anion_a"]),
        sizes.toDF("anion_b", "n_b"),
        ["anion_b"],
    )
    return pairs_with_sizes.selectExpr(
        "anion_a",
        "anion_b",
        "n_a",
        "n_b",
        "n_shared",
        "n_shared / (n_a + n_b - n_shared) AS jaccard",
    )
