"""Streaming jobs that keep the work queue, the artifact store and the dataset up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from crystalyard.operators import artifacts
from crystalyard.operators.datasets import DATASET_SCHEMA
from crystalyard.operators.formulas import drop_invalid_formulas, with_reduced_formula
from crystalyard.operators.properties import ARRIVAL_ORDER, VALUES, attach_ids
from crystalyard.operators.search import parse_search_hits
from crystalyard.operators.worklist import deduplicate_ids
from crystalyard.plans.artifacts import MANIFEST_COLUMNS
from crystalyard.session import run_concurrently
from crystalyard.sources.key_index import IndexLookup
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.ledger import Ledger
from crystalyard.sources.versions import KeyedTable
from crystalyard.sources.workspace import Workspace
from crystalyard.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_pending_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Enqueue each search hit ID that is missing from the ledger exactly once, and track its hit count.

    Each micro-batch adds one directory of text files to the queue for a downloader to consume. IDs are checked
    against a snapshot of the workspace's ledger taken when the stream first started.
    """
    landing_zone = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)
    queue = output.work_queue()
    ledger = _snapshot_ledger(
        "pending_ids", output, landing_zone.current_ledger_lines(workspace)
    )
    schema = "id string, n_hits bigint, first_seen_at timestamp, last_seen_at timestamp"
    table = output.keyed_table("pending_ids", schema, ["id"])
    hit_stats_df = (
        parse_search_hits(landing_zone.stream("search_responses", trigger.max_bytes))
        .groupBy("id")
        .agg(
            count("*").alias("n_hits"),
            F.min("received_at").alias("first_seen_at"),
            F.max("received_at").alias("last_seen_at"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_lookup = IndexLookup(ledger.unrecorded(batch_df), ["id"])
        queue.publish(
            batch_id, pending_lookup.absent_from(table.load(near=pending_lookup))
        )
        table.upsert(pending_lookup.rows)

    run_stream("pending_ids", hit_stats_df, write_batch, output, trigger)
    return table.load()


def stream_artifact_store(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest downloads as they land, and record each ID in the ledger once its CIF is stored.

    The store determines which response is the latest, so payloads never enter streaming state. The ledger is
    reconciled with the full store once at startup; after that, each micro-batch records only its own IDs.
    """
    landing_zone = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)
    ledger = output.ledger(landing_zone.ledger_lines)
    store = output.artifacts()
    if store.table.exists():
        ledger.record(store.structure_ids())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.ingest(batch_df)
        ledger.record(deduplicate_ids(batch_df.filter("kind = 'cif'")))

    downloads_df = artifacts.get_successful_downloads(
        artifacts.with_row_location(
            landing_zone.stream("artifact_responses", trigger.max_bytes)
        )
    )
    run_stream("artifacts", downloads_df, write_batch, output, trigger)
    return ledger.mark(store.manifest().select(MANIFEST_COLUMNS), "in_ledger")


def stream_dataset_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one up-to-date dataset row per pending ID, whether its search hit or its properties arrive first.

    IDs are checked against a snapshot of the workspace's ledger taken when the stream first started.
    """
    landing_zone = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)
    table = stream_pending_entries(
        "live_dataset",
        landing_zone,
        output,
        landing_zone.current_ledger_lines(workspace),
        trigger,
    )
    return drop_invalid_formulas(table.load())


def stream_pending_entries(
    name: str,
    landing_zone: LandingZone,
    output: Workspace,
    ledger_lines: DataFrame,
    trigger: Pace,
) -> KeyedTable:
    """Upsert each pending ID's ``n_hits`` and latest property values into the table ``name``.

    The search and property streams are unioned and aggregated by ID, which avoids a stream-stream join and keeps
    one state row per ID. An ID whose formula is missing or invalid, or becomes so, gets a null ``reduced_formula``.
    """
    table = output.keyed_table(name, f"{DATASET_SCHEMA}, n_hits bigint", ["id"])
    ledger, _ = run_concurrently(
        landing_zone.spark,
        lambda: _snapshot_ledger(name, output, ledger_lines),
        lambda: landing_zone.elements,
    )
    hits_df = parse_search_hits(
        landing_zone.stream("search_responses", trigger.max_bytes)
    ).selectExpr("id", "1L AS hit")
    properties_df = attach_ids(
        landing_zone.stream("property_responses", trigger.max_bytes)
    ).select("id", struct(*ARRIVAL_ORDER, *VALUES).alias("observed"))
    aggregated_df = (
        hits_df.unionByName(properties_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(count("hit").alias("n_hits"), F.max("observed").alias("observed"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries_df = (
            batch_df.filter("n_hits > 0")
            .select("id", "observed.*", "n_hits")
            .drop(*ARRIVAL_ORDER)
        )
        table.upsert(
            with_reduced_formula(ledger.unrecorded(entries_df), landing_zone.elements)
        )

    run_stream(name, aggregated_df, write_batch, output, trigger)
    return table


def _snapshot_ledger(name: str, output: Workspace, ledger_lines: DataFrame) -> Ledger:
    """Return the stream's ledger snapshot, created on first start so that restarts do not change the result."""
    return output.within(f"stream_ledgers/{name}").ledger(ledger_lines)
