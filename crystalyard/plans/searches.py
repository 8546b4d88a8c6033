"""Jobs that plan searches and parse and audit their responses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crystalyard.operators import estimates, search, search_checks
from crystalyard.sources.landed import LandingZone


def search_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered searches that each normal run must send."""
    return search.build_search_grid(LandingZone(spark, data_dir).runs)


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every run's searches against the catalog, without calling the service."""
    landing = LandingZone(spark, data_dir)
    return search.catalog_search(
        landing.catalog, search.build_search_grid(landing.runs)
    )


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all search responses into entry IDs, each with its source response. Duplicates are kept."""
    hits_df = search.parse_search_hits(LandingZone(spark, data_dir).searches)
    return hits_df.select("response_id", "pos", "run_id", *search.SEARCH_KEY, "id")


def rejected_id_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in search responses that are not valid IDs, to surface dropped entries."""
    return search.count_rejected_id_tokens(LandingZone(spark, data_dir).searches)


def recover_malformed_searches(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = ("search_responses", "irregular_searches"),
) -> DataFrame:
    """Parse IDs from all responses, even those truncated or containing comments, CDATA, entities or child elements.

    ``tables`` lists the search response tables in the input folder. The ``source`` column holds each row's table.
    """
    landing = LandingZone(spark, data_dir)

    def parse_table(table_name: str) -> DataFrame:
        hits_df = search.parse_search_hits_lenient(
            landing.table(table_name, like="search_responses")
        )
        return hits_df.select(lit(table_name).alias("source"), "*")

    return reduce(DataFrame.union, map(parse_table, tables))


def union_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ID found by a catalog search or in a response, with its hit count from each source."""
    response_hits_df = search.parse_search_hits(LandingZone(spark, data_dir).searches)
    return search.union_hits(catalog_search(spark, data_dir), response_hits_df)


def search_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits that the catalog does not confirm, with the reason."""
    landing = LandingZone(spark, data_dir)
    return search_checks.find_unconfirmed_hits(
        search.parse_hit_lists(landing.searches), landing.catalog
    )


def search_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IDs added, removed and retained each time a search is repeated."""
    landing = LandingZone(spark, data_dir)
    return search_checks.compute_search_drift(
        search.parse_hit_lists(landing.searches), landing.runs
    )


def anion_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries shared by the searches for each pair of anions. Overlap causes duplicate dataset rows."""
    hits_df = search.parse_search_hits(LandingZone(spark, data_dir).searches)
    return search_checks.compute_anion_overlap(hits_df)


def approx_distinct_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct entries that searches return per anion and month, for sizing quotas."""
    return estimates.estimate_distinct_hits(
        search.parse_search_hits(LandingZone(spark, data_dir).searches)
    )
