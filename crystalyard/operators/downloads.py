"""Download attempt analytics: the retry queue and quota usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, max_by, struct, unix_date

from crystalyard.functions.outcomes import (
    is_structure_download,
    quota_exceeded,
    is_http_ok,
)
from crystalyard.functions.paths import run_folder
from crystalyard.functions.times import utc_day
from crystalyard.operators.artifacts import ARRIVAL_ORDER, ARTIFACT_KEY
from crystalyard.operators.ordering import SplitWindow
from crystalyard.operators.responses import (
    filter_accepted_responses,
    get_download_outcomes,
)
from crystalyard.operators.runs import compute_run_progress
from crystalyard.operators.search import parse_search_hits
from crystalyard.operators.skew import lookup, size_aware_lookup
from crystalyard.session import checkpoint

QUOTA_WINDOW_DAYS = 30


def build_retry_queue(downloads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ID and kind pairs that were attempted but never downloaded successfully.

    ``skipped_on_resume`` flags those that a resumed run skips because the ID is considered complete.
    """
    failures = (
        get_download_outcomes(downloads.filter(~is_http_ok()))
        .groupBy(ARTIFACT_KEY)
        .agg(
            count("*").alias("attempts"),
            count_distinct("run_id").alias("n_runs"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            max_by("outcome", struct(*ARRIVAL_ORDER)).alias("last_outcome"),
        )
    )
    presence_flags = (
        filter_accepted_responses(downloads)
        .select(ARTIFACT_KEY)
        .union(ledger.selectExpr("id", "'ledger'"))
        .groupBy("id")
        .agg(
            *(
                F.expr(f"bool_or(kind = '{kind}') AS has_{kind}")
                for kind in ("ledger", "cif", "image", "xy")
            )
        )
    )
    return (
        failures.join(presence_flags, "id", "left")
        .filter(
            "CASE kind WHEN 'cif' THEN has_cif WHEN 'image' THEN has_image ELSE has_xy END IS NOT TRUE"
        )
        .selectExpr(
            *failures.columns, "(has_ledger OR has_cif) IS TRUE AS skipped_on_resume"
        )
    )


def summarize_quota_stops(
    runs: DataFrame, searches: DataFrame, downloads: DataFrame, recorded_ids: DataFrame
) -> DataFrame:
    """Return the progress, remaining IDs and successor run of each run in ``runs`` that exceeded the quota."""
    first_quota_errors = (
        downloads.filter(quota_exceeded())
        .groupBy("run_id")
        .agg(F.min("received_at").alias("stopped_at"))
    )
    stopped_runs = checkpoint(
        runs.select(
            "run_id", "started_at", "test_mode", run_folder().alias("folder")
        ).join(first_quota_errors, "run_id")
    )
    stop_times = stopped_runs.select("run_id", "stopped_at")
    structure_downloads = downloads.filter(is_structure_download()).drop(
        "body", "content"
    )
    run_downloads = size_aware_lookup(
        structure_downloads, stop_times, ["run_id"], "inner"
    )
    run_hits = parse_search_hits(
        size_aware_lookup(searches, stop_times, ["run_id"], "left_semi")
    )
    cif_counts = (
        run_downloads.selectExpr(
            "run_id", "response_id", "received_at < stopped_at AS in_time"
        )
        .distinct()
        .groupBy("run_id")
        .agg(
            F.expr("count_if(in_time) AS cifs_before"),
            F.expr("count_if(NOT in_time) AS cifs_after"),
        )
    )
    remaining_counts = compute_run_progress(
        run_hits, stopped_runs, run_downloads, recorded_ids
    ).selectExpr(
        "run_id", "n_pending - n_stored AS ids_left", "n_never_stored AS still_missing"
    )
    count_cols = ["cifs_before", "cifs_after", "ids_left", "still_missing"]
    return (
        _find_successor_runs(stopped_runs, runs)
        .join(cif_counts, "run_id", "left")
        .join(remaining_counts, "run_id", "left")
        .fillna(0, count_cols)
        .select("run_id", "stopped_at", *count_cols, "resumed_by")
    )


def _find_successor_runs(stopped_runs: DataFrame, runs: DataFrame) -> DataFrame:
    """Match each stopped run to the next non-test run in the same folder with a forward as-of join.

    On equal timestamps the start event sorts first, since a successor must start strictly after the stop.
    """
    start_events = runs.filter("NOT test_mode").select(
        run_folder().alias("folder"),
        F.expr("started_at AS at"),
        F.expr("false AS is_stop"),
        "run_id",
    )
    events = start_events.union(
        stopped_runs.selectExpr("folder", "stopped_at", "true", "run_id")
    )
    folder_window = SplitWindow(["folder"], ["at", "is_stop", "run_id"])
    sliced_events = folder_window.slice(
        events.selectExpr("*", "IF(is_stop, NULL, run_id) AS starter")
    )
    with_successor = folder_window.following(sliced_events, "starter", "resumed_by")
    return with_successor.filter("is_stop").selectExpr(
        "run_id", "at AS stopped_at", "resumed_by"
    )


def compute_daily_quota_usage(
    downloads: DataFrame, runs: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Count CIF requests per account and UTC day, with a rolling download total over ``QUOTA_WINDOW_DAYS`` days.

    Every download is a repeat except the first download of an ID that is not in the ledger. Subtracting
    the count of first downloads avoids ranking the downloads of each ID.
    """
    cif_responses = downloads.filter("kind = 'cif'")
    requests = get_download_outcomes(cif_responses).select(
        "run_id", "received_at", "outcome"
    )
    first_downloads = (
        filter_accepted_responses(cif_responses)
        .groupBy("id")
        .agg(F.min(struct(*ARRIVAL_ORDER, "run_id")).alias("first"))
        .join(ledger, "id", "left_anti")
        .selectExpr("first.run_id", "first.received_at", "'first' AS outcome")
    )
    count_exprs = {
        "n_requests": "count_if(outcome != 'first')",
        "n_downloads": "count_if(outcome = 'ok')",
        "n_refused": "count_if(outcome = 'quota_exceeded')",
        "n_repeats": "count_if(outcome = 'ok') - count_if(outcome = 'first')",
    }
    daily_run_counts = (
        requests.union(first_downloads)
        .groupBy("run_id", utc_day("received_at").alias("usage_day"))
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
    )
    quota_window = (
        Window.partitionBy("account")
        .orderBy(unix_date("usage_day"))
        .rangeBetween(1 - QUOTA_WINDOW_DAYS, 0)
    )
    return (
        lookup(daily_run_counts, runs.select("run_id", "account"), ["run_id"])
        .groupBy("account", "usage_day")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .withColumn(
            f"downloads_{QUOTA_WINDOW_DAYS}d", F.sum("n_downloads").over(quota_window)
        )
    )
