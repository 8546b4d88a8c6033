"""Jobs that report on the health and progress of the harvest."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from crystalyard.models import failure_risk
from crystalyard.operators import coverage, downloads, estimates, responses
from crystalyard.operators.properties import filter_accepted_chunks
from crystalyard.plans.searches import catalog_search
from crystalyard.sources.landed import LandingZone

DEFAULT_TRAINING_END = datetime(2025, 5, 1, tzinfo=timezone.utc)


def accepted_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses eligible for parsing: status 200 and, for searches, an XML content type."""
    landing = LandingZone(spark, data_dir)
    lineage_columns = ["run_id", "received_at"]
    return (
        responses.filter_accepted_responses(landing.downloads)
        .select("kind", "response_id", *lineage_columns)
        .union(
            responses.filter_accepted_responses(landing.searches).selectExpr(
                "'search'", "response_id", *lineage_columns
            )
        )
        .union(
            responses.filter_accepted_responses(landing.chunks).selectExpr(
                "'properties'", "chunk_id", *lineage_columns
            )
        )
        .distinct()
    )


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as success, network or HTTP failure, quota exceeded or invalid search body."""
    landing = LandingZone(spark, data_dir)
    return responses.get_response_outcomes(
        landing.searches, landing.chunks, landing.downloads
    )


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloads that never succeeded, flagging those that a resumed run will not retry."""
    landing = LandingZone(spark, data_dir)
    return downloads.build_retry_queue(landing.downloads, landing.ledger)


def quota_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run that hit the quota: its progress, its remaining work and the run that resumed it."""
    landing = LandingZone(spark, data_dir)
    return downloads.summarize_quota_stops(
        landing.runs, landing.searches, landing.downloads, landing.recorded
    )


def daily_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's CIF downloads per day and over 30 days, with rejected and redundant requests."""
    landing = LandingZone(spark, data_dir)
    return downloads.compute_daily_quota_usage(
        landing.downloads, landing.runs, landing.ledger
    )


def harvest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage of CIFs, properties, images and XY exports per search, per anion and overall."""
    landing = LandingZone(spark, data_dir)
    return coverage.compute_harvest_coverage(
        catalog_search(spark, data_dir),
        landing.ledger,
        landing.downloads,
        filter_accepted_chunks(landing.chunks),
    )


def approx_payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and extreme file sizes per kind and month for storage capacity planning."""
    return estimates.estimate_payload_sizes(LandingZone(spark, data_dir).downloads)


def download_failure_risk(
    spark: SparkSession, data_dir: str, *, training_end: datetime = DEFAULT_TRAINING_END
) -> DataFrame:
    """Train a failure model on downloads before ``training_end`` and score every download from then on."""
    return failure_risk.predict_download_failure_risk(
        LandingZone(spark, data_dir).downloads, training_end
    )
