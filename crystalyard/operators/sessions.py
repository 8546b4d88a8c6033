"""Sessionize downloads without sorting all of a run's responses in a single task.

Responses are pre-aggregated into time buckets as wide as the session gap. A bucket cannot span two
sessions, so only the buckets need sorting, and their number is bounded by the run's duration.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lag, unix_micros, when

from crystalyard.functions.outcomes import is_http_ok
from crystalyard.functions.payloads import payload, size_in_bytes
from crystalyard.functions.times import to_micros, time_bucket

ACTIVITY_KEY = ["run_id", "slot"]
ACTIVITY_SCHEMA = (
    "run_id bigint, slot bigint, first_at timestamp, last_at timestamp,"
    " n_responses bigint, n_ok bigint, n_bytes bigint"
)


def aggregate_activity(downloads: DataFrame, gap: timedelta) -> DataFrame:
    """Deduplicate responses and aggregate them per run and time bucket. Supports streaming DataFrames."""
    payload_size = when(is_http_ok(), size_in_bytes(payload())).alias("size")
    return (
        downloads.select("response_id", "run_id", "received_at", payload_size)
        .dropDuplicates(["response_id"])
        .groupBy("run_id", time_bucket("received_at", gap).alias("slot"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("n_responses"),
            count("size").alias("n_ok"),
            expr("sum(coalesce(size, 0)) AS n_bytes"),
        )
    )


def sessionize(buckets: DataFrame, gap: timedelta) -> DataFrame:
    """Merge buckets from ``aggregate_activity`` into sessions. Inactivity longer than ``gap`` starts a new one."""
    window = Window.partitionBy("run_id").orderBy("slot")
    idle_micros = unix_micros("first_at") - unix_micros(lag("last_at").over(window))
    return (
        buckets.withColumn("after_break", idle_micros > to_micros(gap))
        .withColumn("session", count_if("after_break").over(window))
        .groupBy("run_id", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(
                F.sum(metric).alias(metric)
                for metric in ("n_responses", "n_ok", "n_bytes")
            ),
        )
        .drop("session")
    )
