"""Archive of every run's powder patterns: a narrow request table referencing the workspace's content-addressed payloads."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, struct

from crystalyard.operators.artifacts import ARRIVAL_ORDER, ORIGIN
from crystalyard.operators.patterns import PATTERN_KINDS
from crystalyard.operators.skew import counted
from crystalyard.sources.artifact_store import PayloadStore, measure_payloads
from crystalyard.sources.key_index import IndexLookup
from crystalyard.sources.versions import KeyedTable

# The ID comes first because indexes are bucketed by the first column, and requests may be heavily skewed by run.
_REQUEST_KEY = ["id", "run_id", "kind"]
_REQUEST_COLUMN_TYPES = {
    "id": "string",
    "run_id": "bigint",
    "kind": "string",
    "params": "string",
    "path": "string",
    "received_at": "timestamp",
    "response_id": "bigint",
    "outcome": "string",
    "n_bytes": "bigint",
    "sha256": "string",
}


class PatternArchive:
    """A table with one row per run, ID and kind, holding the request's ``params``, ``path`` and ``outcome``.

    The artifact store holds each entry's current pattern, while this archive holds what each run received. Both
    share the same ``payloads``, so a pattern fetched by many runs, or already stored by a harvest, is stored once.
    """

    def __init__(self, spark: SparkSession, path: str, payloads: PayloadStore):
        self.table = KeyedTable(
            spark,
            path,
            ", ".join(map(" ".join, _REQUEST_COLUMN_TYPES.items())),
            _REQUEST_KEY,
        )
        self.payloads = payloads

    def record(self, requests_df: DataFrame, sources_df: DataFrame) -> DataFrame:
        """Upsert requests, copy new payloads from ``sources_df``, and return the stored rows for those requests.

        ``requests_df`` is the output of ``join_request_outcomes`` with payload digests. A success takes priority
        over a failure; otherwise the latest response wins. Only changed rows are written, and they are committed
        only after their payloads are saved.
        """
        requests_df = requests_df.select(
            *dict.fromkeys([*_REQUEST_COLUMN_TYPES, *ORIGIN])
        )
        if not self.table.exists():
            self._save(requests_df, sources_df)
            return self.table.load()
        lookup = IndexLookup(requests_df, _REQUEST_KEY)
        incoming = struct(*_REQUEST_COLUMN_TYPES)
        existing_df = self.table.load(near=lookup).select(
            *_REQUEST_KEY, incoming.alias("stored")
        )
        should_update = (
            _request_priority(incoming) >= _request_priority(col("stored"))
        ) & (incoming != col("stored"))
        self._save(
            lookup.rows.join(existing_df, _REQUEST_KEY, "left")
            .filter(isnull("stored") | should_update)
            .drop("stored"),
            sources_df,
        )
        return self.table.load(near=lookup).join(lookup.rows, _REQUEST_KEY, "left_semi")

    def read(self, kinds: Sequence[str] = PATTERN_KINDS) -> DataFrame:
        """Return requests of the given kinds with their ``payload`` (null on failure), plus ``text`` for XY exports."""
        requests_df = self.table.load().filter(col("kind").isin(*kinds))
        return _join_successful_requests(
            requests_df,
            lambda successful_df: self.payloads.attached_to(successful_df, kinds),
        )

    def manifest(self, requests_df: DataFrame) -> DataFrame:
        """Return stored requests with ``n_bytes`` and ``sha256`` computed by reading each payload back."""
        return _join_successful_requests(
            requests_df,
            lambda successful_df: self.payloads.describing(
                successful_df, PATTERN_KINDS, measure_payloads
            ),
        )

    def _save(self, changes_df: DataFrame, sources_df: DataFrame) -> None:
        is_successful = col("outcome") == "ok"
        batch = counted(changes_df, weighed=ORIGIN, n_delivered=count_if(is_successful))
        successful_batch = replace(
            batch,
            rows=batch.rows.filter(is_successful),
            n_rows=batch.metrics["n_delivered"],
        )
        if batch.n_rows:
            self.table.upsert(
                batch.rows.select(*_REQUEST_COLUMN_TYPES),
                lambda: self.payloads.add(successful_batch, sources_df),
            )


def _join_successful_requests(
    requests_df: DataFrame, join_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``join_fn`` to successful requests. Failed ones have no digest, so they bypass it to avoid null-key skew."""
    successful_df = requests_df.filter("outcome = 'ok'")
    failed_df = requests_df.filter("outcome != 'ok'")
    return join_fn(successful_df).unionByName(failed_df, allowMissingColumns=True)


def _request_priority(request: Column) -> Column:
    return struct(
        (request.outcome == "ok").alias("is_ok"),
        *(request[name].alias(name) for name in ARRIVAL_ORDER),
    )
