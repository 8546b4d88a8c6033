"""Check whether a run received an ID's properties within a deadline after its download, without a range join.

Time is bucketed into slots as long as the deadline, so the interval after a download spans at most its own slot
and the next. The deadline is met if the last arrival in the same slot is not before the download, or the first
arrival in the next slot is not after the deadline. One equi-join thus replaces comparing every download with
every arrival.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from crystalyard.functions.times import to_micros, time_bucket
from crystalyard.operators.skew import lookup

ARRIVAL_KEY = ["run_id", "id", "slot"]
ARRIVAL_SCHEMA = (
    "run_id bigint, id string, slot bigint, first_at timestamp, last_at timestamp"
)


def aggregate_arrival_spans(arrivals: DataFrame, deadline: timedelta) -> DataFrame:
    """Return the earliest and latest ``received_at`` per run, ID and slot."""
    return arrivals.groupBy(
        "run_id", "id", time_bucket("received_at", deadline).alias("slot")
    ).agg(F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))


def merge_spans(spans: DataFrame, existing_spans: DataFrame) -> DataFrame:
    """Extend each row of ``spans`` to cover the span with the same key in ``existing_spans``."""
    existing_bounds = existing_spans.selectExpr(
        *ARRIVAL_KEY, "first_at AS known_first", "last_at AS known_last"
    )
    return spans.join(existing_bounds, ARRIVAL_KEY, "left").selectExpr(
        *ARRIVAL_KEY,
        "least(first_at, known_first) AS first_at",
        "greatest(last_at, known_last) AS last_at",
    )


def with_follow_up(
    downloads: DataFrame, spans: DataFrame, deadline: timedelta
) -> DataFrame:
    """Add ``followed_up``, which is true if an arrival falls between the download and its deadline, inclusive."""
    same_slot = spans.selectExpr(*ARRIVAL_KEY, "last_at", "timestamp(NULL) AS next_at")
    from_next_slot = spans.selectExpr("run_id", "id", "slot - 1", "NULL", "first_at")
    slot_bounds = (
        same_slot.union(from_next_slot)
        .groupBy(ARRIVAL_KEY)
        .agg(F.max("last_at").alias("last_at"), F.min("next_at").alias("next_at"))
    )
    within_deadline = f"last_at >= received_at OR unix_micros(next_at) - unix_micros(received_at) <= {to_micros(deadline)}"
    bucketed_downloads = downloads.withColumn(
        "slot", time_bucket("received_at", deadline)
    )
    return lookup(bucketed_downloads, slot_bounds, ARRIVAL_KEY).selectExpr(
        *downloads.columns, f"({within_deadline}) IS TRUE AS followed_up"
    )


def compute_alert_changes(
    downloads: DataFrame, open_alerts: DataFrame, spans: DataFrame, deadline: timedelta
) -> DataFrame:
    """Return the alerts to open (new downloads with no follow-up) or close (now followed up), flagged by ``open``."""
    candidates = (
        downloads.withColumn("was_open", lit(False))
        .unionByName(open_alerts.withColumn("was_open", lit(True)))
        .groupBy(downloads.columns)
        .agg(bool_or("was_open").alias("was_open"))
    )
    alert_states = with_follow_up(candidates, spans, deadline).withColumn(
        "open", ~col("followed_up")
    )
    return alert_states.filter("open != was_open").select(*downloads.columns, "open")
