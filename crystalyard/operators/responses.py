"""Filter landed responses and classify their outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from crystalyard.functions.outcomes import (
    artifact_outcome,
    is_xml,
    search_outcome,
    transport_outcome,
)


def filter_accepted_responses(responses: DataFrame) -> DataFrame:
    """Keep HTTP 200 responses. If there is a ``content_type`` column, as for searches, also require XML."""
    accepted = responses.filter("status = 200")
    return (
        accepted.filter(is_xml()) if "content_type" in responses.columns else accepted
    )


def get_search_outcomes(searches: DataFrame) -> DataFrame:
    """Like ``get_response_outcomes``, but for search responses only."""
    return _select_outcome_columns(
        searches, lit("search"), "response_id", search_outcome()
    ).distinct()


def get_download_outcomes(downloads: DataFrame) -> DataFrame:
    """Return deduplicated download attempts, with an ``outcome`` in place of the status and payload."""
    outcome = artifact_outcome().alias("outcome")
    return downloads.select(
        "response_id", "run_id", "received_at", "id", "kind", outcome
    ).distinct()


def get_response_outcomes(
    searches: DataFrame, chunks: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Return one row per response across the three tables, with its ``kind`` and ``outcome``.

    Bodies are validated before deduplication, so only narrow rows are shuffled. Supports streaming DataFrames.
    """
    outcomes = (
        _select_outcome_columns(
            searches, lit("search"), "response_id", search_outcome()
        )
        .union(
            _select_outcome_columns(
                chunks, lit("properties"), "chunk_id", transport_outcome()
            )
        )
        .union(
            _select_outcome_columns(
                downloads, col("kind"), "response_id", artifact_outcome()
            )
        )
    )
    # Both drop the same rows. Deduplicating by key keeps streaming state smaller; distinct() is faster in batch.
    return (
        outcomes.dropDuplicates(["kind", "response_id"])
        if outcomes.isStreaming
        else outcomes.distinct()
    )


def _select_outcome_columns(
    responses: DataFrame, kind: Column, id_column: str, outcome: Column
) -> DataFrame:
    return responses.select(
        kind.alias("kind"),
        col(id_column).alias("response_id"),
        "run_id",
        "received_at",
        outcome.alias("outcome"),
    )
