"""Streaming jobs that monitor the service and its runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from crystalyard.functions.outcomes import is_structure_download
from crystalyard.functions.times import DAY, utc_hour
from crystalyard.operators import follow_ups, sessions
from crystalyard.operators.properties import filter_accepted_chunks
from crystalyard.operators.responses import get_response_outcomes
from crystalyard.session import checkpoint
from crystalyard.sources.key_index import IndexLookup
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.workspace import Workspace
from crystalyard.streaming.runner import AVAILABLE_NOW, Pace, run_stream

SESSION_GAP = timedelta(minutes=10)
PROPERTY_DEADLINE = DAY

_ALERT_COLUMNS = ["response_id", "run_id", "id", "received_at"]
_ALERT_SCHEMA = (
    "response_id bigint, run_id bigint, id string, received_at timestamp, open boolean"
)


def stream_outcome_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count responses by UTC hour, request kind and outcome, with each outcome's share of its hour and kind."""
    landing_zone = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)
    keys = ["hour_start", "kind", "outcome"]
    table = output.keyed_table(
        "outcome_counts",
        "hour_start timestamp, kind string, outcome string, n bigint",
        keys,
    )
    streams = [
        landing_zone.stream(f"{name}_responses", trigger.max_bytes)
        for name in ("search", "property", "artifact")
    ]
    counts_df = (
        get_response_outcomes(*streams)
        .withColumn("hour_start", utc_hour("received_at"))
        .groupBy(keys)
        .agg(count("*").alias("n"))
    )
    run_stream(
        "outcome_counts",
        counts_df,
        lambda batch_df, batch_id: table.upsert(batch_df),
        output,
        trigger,
    )
    return table.load().withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("hour_start", "kind"))
    )


def stream_download_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each run's downloads, starting a new session after any gap longer than ``SESSION_GAP``.

    The stream aggregates by run and time slot, which avoids skew by spreading a busy run over many tasks.
    Slots are combined into sessions at read time, so a late response can merge two sessions.
    """
    landing_zone = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)
    table = output.keyed_table(
        "download_activity", sessions.ACTIVITY_SCHEMA, sessions.ACTIVITY_KEY
    )
    activity_df = sessions.aggregate_activity(
        landing_zone.stream("artifact_responses", trigger.max_bytes), SESSION_GAP
    )
    run_stream(
        "download_activity",
        activity_df,
        lambda batch_df, batch_id: table.upsert(batch_df),
        output,
        trigger,
    )
    return sessions.sessionize(table.load(), SESSION_GAP)


def stream_missing_properties(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Return open alerts for stored CIFs whose run received no properties for the ID within the deadline.

    A download opens an alert immediately. Properties received within the deadline close it, no matter how
    late their files land.
    """
    landing_zone = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)
    arrivals_table = output.keyed_table(
        "property_arrivals", follow_ups.ARRIVAL_SCHEMA, follow_ups.ARRIVAL_KEY
    )
    alerts_table = output.keyed_table("property_alerts", _ALERT_SCHEMA, ["response_id"])
    downloads_df = (
        landing_zone.stream("artifact_responses", trigger.max_bytes)
        .filter(is_structure_download())
        .select(_ALERT_COLUMNS)
    )
    arrivals_df = filter_accepted_chunks(
        landing_zone.stream("property_responses", trigger.max_bytes)
    ).selectExpr(
        "bigint(NULL) AS response_id", "run_id", "explode(ids) AS id", "received_at"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Only alerts whose run and ID appear in this micro-batch can open or close.
        batch_lookup = IndexLookup(batch_df, ["id", "run_id"])
        batch_df = batch_lookup.rows
        existing_spans_df = checkpoint(arrivals_table.load(near=batch_lookup))
        new_spans_df = follow_ups.aggregate_arrival_spans(
            batch_df.filter("response_id IS NULL"), PROPERTY_DEADLINE
        )
        spans_df = existing_spans_df.unionByName(
            arrivals_table.upsert(
                follow_ups.merge_spans(new_spans_df, existing_spans_df)
            )
        )
        new_downloads_df = batch_df.filter("response_id IS NOT NULL")
        open_alerts_df = (
            alerts_table.load(near=batch_lookup).filter("open").drop("open")
        )
        alerts_table.upsert(
            follow_ups.compute_alert_changes(
                new_downloads_df, open_alerts_df, spans_df, PROPERTY_DEADLINE
            )
        )

    run_stream(
        "property_alerts", downloads_df.union(arrivals_df), write_batch, output, trigger
    )
    return alerts_table.load().filter("open").select(_ALERT_COLUMNS)
