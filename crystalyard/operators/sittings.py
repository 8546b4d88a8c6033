"""Incremental harvest in monthly batches, each built only from that month's responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, xxhash64

from crystalyard.functions.elements import PeriodicTable
from crystalyard.functions.outcomes import is_structure_download
from crystalyard.functions.times import utc_month
from crystalyard.operators.formulas import with_reduced_formula
from crystalyard.operators.properties import ARRIVAL_ORDER, VALUES, attach_ids
from crystalyard.operators.search import parse_search_hits
from crystalyard.operators.skew import newest, repartition_evenly

_MONTHLY_KEY = ["harvest_month", "id"]


def compute_monthly_fingerprints(
    searches: DataFrame, chunks: DataFrame, downloads: DataFrame
) -> dict[date, str]:
    """Return a fingerprint per calendar month that changes when a response is added. Does not read response bodies."""
    month = utc_month("received_at").alias("harvest_month")
    key_hashes = (
        searches.select(month, xxhash64(lit("search"), "response_id").alias("key"))
        .union(chunks.select(month, xxhash64(lit("properties"), "chunk_id")))
        .union(
            downloads.filter(is_structure_download()).select(
                month, xxhash64(lit("cif"), "response_id")
            )
        )
    )
    fingerprint = concat_ws(":", count("*"), F.sum(col("key").cast("decimal(20, 0)")))
    return dict(key_hashes.groupBy("harvest_month").agg(fingerprint).collect())


def build_monthly_results(
    searches: DataFrame,
    chunks: DataFrame,
    downloads: DataFrame,
    elements: PeriodicTable,
) -> DataFrame:
    """Aggregate each month's responses for the IDs found in that month, independently of the ledger.

    Returns one row per ``harvest_month`` and ``id`` with ``n_hits``, the month's latest properties and their
    ``reduced_formula``, and whether a CIF was downloaded in that month (``has_cif``).
    """
    month = utc_month("received_at").alias("harvest_month")
    hit_counts = (
        parse_search_hits(searches).groupBy(month, "id").agg(count("*").alias("n_hits"))
    )
    properties = attach_ids(chunks).select(month, "id", *ARRIVAL_ORDER, *VALUES)
    latest_properties = newest(properties, _MONTHLY_KEY, ARRIVAL_ORDER).drop(
        *ARRIVAL_ORDER
    )
    cif_ids = (
        downloads.filter(is_structure_download())
        .select(month, "id")
        .distinct()
        .withColumn("has_cif", lit(True))
    )
    return with_reduced_formula(
        repartition_evenly(
            hit_counts.join(latest_properties, _MONTHLY_KEY, "left").join(
                cif_ids, _MONTHLY_KEY, "left"
            )
        ),
        elements,
    )
