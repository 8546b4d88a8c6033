"""Decode raw responses for a harvest, scanning each table and decoding each body only once.

Decoded rows are checkpointed with their outcome and reused by the dataset, the store and the failure report.
The metrics that a harvest needs to choose its next step are observed during the same passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, count_if, explode, lit, when

from crystalyard.functions import search_xml, tsv
from crystalyard.functions.ids import is_entry_id
from crystalyard.functions.outcomes import artifact_outcome, search_outcome, is_http_ok
from crystalyard.functions.paths import ARTIFACT_FILES, artifact_path
from crystalyard.functions.payloads import fingerprint, payload
from crystalyard.functions.tsv import (
    STANDARD_PROPERTIES,
    STRUCTURED_FORMULA,
    Property,
    TsvParser,
)
from crystalyard.operators import properties
from crystalyard.operators.artifacts import ARRIVAL_ORDER, ARTIFACT_KEY
from crystalyard.operators.search import SEARCH_KEY
from crystalyard.operators.skew import MeasuredCheckpoint, counted, newest
from crystalyard.session import checkpoint, checkpoint_to_parquet

_DOWNLOAD_PARTITION_COLUMNS = ["kind", "failed"]


@dataclass(frozen=True)
class DecodedSearches:
    """Deduplicated search responses, each with its ``outcome`` and the ``ids`` it returned."""

    answers: DataFrame

    @classmethod
    def decode(cls, searches: DataFrame) -> DecodedSearches:
        """Deduplicate and parse the raw search responses."""
        ids = when(col("outcome") == "ok", search_xml.valid_tokens("text")).alias("ids")
        lineage_columns = ["response_id", "run_id", *SEARCH_KEY]
        parsed = searches.withColumns(
            {"outcome": search_outcome(), "text": search_xml.idnums_text("body")}
        )
        return cls(
            checkpoint(
                parsed.dropDuplicates(["response_id"]).select(
                    *lineage_columns, "outcome", ids
                )
            )
        )

    def hits(self) -> DataFrame:
        """Return one row per ``id`` in the search results."""
        return self.answers.selectExpr("explode(ids) AS id")

    def unused(self) -> DataFrame:
        """Return the responses that yielded no IDs, with the reason in ``problem``."""
        return _get_failed_responses(self.answers, "'search'", "response_id", "outcome")


@dataclass(frozen=True)
class DecodedChunks:
    """Deduplicated property responses with their ``verdict``, and the latest accepted properties per ID (``newest``)."""

    checked: DataFrame
    newest: DataFrame
    n_accepted: int
    n_with_formula: int

    @classmethod
    def decode(
        cls,
        chunks: DataFrame,
        requested_properties: Sequence[Property] = STANDARD_PROPERTIES,
        scanner: TsvParser = tsv.PLAIN_PARSER,
    ) -> DecodedChunks:
        """Deduplicate, parse and validate the raw property responses."""
        is_accepted = col("verdict") == "ok"
        validated = counted(
            properties.parse_and_validate_chunks(
                chunks.dropDuplicates(["chunk_id"]), scanner
            ),
            weighed=["chunk_id"],
            n_accepted=count_if(is_accepted),
            n_with_formula=count_if(is_accepted & col("has_formula")),
        )
        rows_with_ids = properties.attach_ids_to_validated(
            validated.rows.filter(is_accepted), requested_properties, scanner
        )
        latest = properties.select_properties(
            newest(rows_with_ids, ["id"], properties.ARRIVAL_ORDER),
            requested_properties,
        )
        return cls(validated.rows, checkpoint(latest), **validated.metrics)

    def delivered(
        self, requested_properties: Sequence[Property] = STANDARD_PROPERTIES
    ) -> DataFrame:
        """Select from the latest properties, dropping the formula column if accepted responses exist but none has it."""
        is_formula_missing = self.n_accepted > 0 and self.n_with_formula == 0
        selected = properties.select_properties(self.newest, requested_properties)
        return (
            selected.drop(STRUCTURED_FORMULA.column) if is_formula_missing else selected
        )

    def unused(self) -> DataFrame:
        """Return the rejected responses, with the reason in ``problem``."""
        return _get_failed_responses(
            self.checked, "'properties'", "chunk_id", "verdict"
        )


@dataclass(frozen=True)
class DecodedDownloads:
    """Deduplicated failed attempts, plus the latest successful download and payload per requested ID and kind."""

    ORIGIN: ClassVar[list[str]] = ["response_id"]

    attempts: DataFrame

    @classmethod
    def decode(
        cls, downloads: DataFrame, requested_ids: MeasuredCheckpoint
    ) -> DecodedDownloads:
        """Decode the raw download attempts for the distinct ``requested_ids``.

        The checkpoint is partitioned by ``kind`` and ``failed``, so a store or a report scans only the partitions it needs.
        """
        final_downloads = select_final_downloads(downloads, requested_ids).select(
            "*", *fingerprint("payload")
        )
        return cls(
            checkpoint_to_parquet(
                final_downloads, partition_by=_DOWNLOAD_PARTITION_COLUMNS, compact=True
            )
        )

    def files(self) -> DataFrame:
        """Return the successful downloads with their ``path``. A store uses them as both its entries and its sources."""
        return (
            self.attempts.filter("NOT failed")
            .drop("run_id", "failed")
            .withColumn("path", artifact_path())
        )

    def failed(self) -> DataFrame:
        """Return the failed attempts for all IDs, whether requested or not."""
        return self.attempts.filter("failed")

    def unused(self) -> DataFrame:
        """Return the failed attempts, with the reason in ``problem``."""
        return _get_failed_responses(self.failed(), "kind", "response_id", "outcome")


def select_final_downloads(
    downloads: DataFrame, requested_ids: MeasuredCheckpoint
) -> DataFrame:
    """Select the rows for ``DecodedDownloads``, shuffling payloads only once.

    The requested IDs are unioned into the aggregation as marker rows instead of being joined. A marker has no arrival
    time, so any real download outranks it. If the IDs can be broadcast, other payloads are dropped before the shuffle.
    """
    ids = requested_ids.rows.select("id")
    attempts = downloads.filter(~is_http_ok() | is_entry_id("id")).select(
        *ARTIFACT_KEY,
        *ARRIVAL_ORDER,
        "run_id",
        artifact_outcome().alias("outcome"),
        (~is_http_ok()).alias("failed"),
        when(~is_http_ok(), col("response_id")).alias("failure"),
        when(is_http_ok(), payload()).alias("payload"),
    )
    if requested_ids.is_small:
        attempts = attempts.join(
            broadcast(ids.withColumn("wanted", lit(True))), "id", "left"
        )
        attempts = attempts.filter("wanted OR failure IS NOT NULL")
    else:
        markers = ids.withColumns(
            {"kind": explode(lit(list(ARTIFACT_FILES))), "wanted": lit(True)}
        )
        attempts = attempts.unionByName(
            markers.withColumn("failed", lit(False)), allowMissingColumns=True
        )
    # The aggregation output is sorted by its grouping keys, so the partitioned write needs no extra sort.
    latest = newest(
        attempts,
        [*_DOWNLOAD_PARTITION_COLUMNS, "id", "failure"],
        ARRIVAL_ORDER,
        bool_or("wanted").alias("marked"),
    )
    return latest.filter("failure IS NOT NULL OR marked AND outcome = 'ok'").drop(
        "failure", "wanted", "marked"
    )


def classify_downloads(downloads: DataFrame) -> DataFrame:
    """Add ``outcome``, ``failed`` and, on success, ``payload`` to each raw attempt. Duplicates are kept."""
    outcome_columns = {
        "outcome": artifact_outcome(),
        "failed": ~is_http_ok(),
        "payload": when(is_http_ok(), payload()),
    }
    return downloads.withColumns(outcome_columns).drop("status", "body", "content")


def unused_responses(searches: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the ``unused`` search and property responses from raw input, keeping duplicates. Supports streaming."""
    return (
        DecodedSearches(searches.withColumn("outcome", search_outcome()))
        .unused()
        .union(
            _get_failed_responses(
                properties.parse_and_validate_chunks(chunks),
                "'properties'",
                "chunk_id",
                "verdict",
            )
        )
    )


def _get_failed_responses(
    responses: DataFrame, kind_expr: str, id_column: str, outcome_column: str
) -> DataFrame:
    labelled = responses.selectExpr(
        f"{kind_expr} AS kind",
        f"{id_column} AS response_id",
        "run_id",
        f"{outcome_column} AS problem",
    )
    return labelled.filter("problem != 'ok'")
