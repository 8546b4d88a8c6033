"""A job that keeps the pattern store up to date as runs request the same entries with different parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, expr

from crystalyard.functions.paths import artifact_path
from crystalyard.functions.times import utc_month
from crystalyard.operators import artifacts, patterns
from crystalyard.operators.artifacts import ARTIFACT_KEY
from crystalyard.operators.patterns import PATTERN_KINDS
from crystalyard.operators.skew import counted, newest, size_aware_lookup
from crystalyard.plans.worklists import pattern_requests
from crystalyard.session import run_concurrently, checkpoint_to_parquet
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.workspace import Workspace

_RUN_ORDER = ["started_at", "run_id"]


def pattern_reruns(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Replay all runs' pattern requests against the workspace's store and report which stored patterns are stale.

    Runs are applied in start order, and the store is committed after each UTC month. A successful request
    replaces the stored run, payload and parameters; if the bytes are identical, only the manifest changes. Failed
    requests change nothing and are written to the ``failed_requests`` report. Rerunning writes nothing to the store.

    Returns one row per requested ID and kind. ``state`` is ``current`` if the stored ``params`` match the
    ``wanted_params`` of the latest request, ``stale`` if they differ, and ``missing`` if nothing is stored.
    ``n_settings`` counts the distinct parameter sets that were downloaded successfully.
    """
    landing = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)
    store = output.artifacts()
    downloads_df = artifacts.with_row_location(landing.downloads)
    run_starts_df = landing.runs.select("run_id", "started_at")
    # Join start times while the rows are still narrow. The store derives its own paths, independent of run folders.
    raw_requests_df = pattern_requests(spark, data_dir, save_work=True).drop("path")
    dated_requests_df = size_aware_lookup(
        raw_requests_df, run_starts_df, ["run_id"], "inner", costly_rows=True
    )
    requests_df = checkpoint_to_parquet(
        patterns.join_request_outcomes(dated_requests_df, downloads_df)
    )

    def upsert_by_month() -> None:
        successful_df = requests_df.filter("outcome = 'ok'")
        successful_df = successful_df.withColumns(
            {"month": utc_month("started_at"), "path": artifact_path()}
        )
        latest = counted(
            newest(successful_df, [*ARTIFACT_KEY, "month"], _RUN_ORDER),
            months=collect_set("month"),
        )
        # Payloads do not depend on the month, so a single pass over the downloads covers all months.
        store.payloads.add(
            latest,
            artifacts.get_successful_downloads(
                downloads_df.filter(col("kind").isin(*PATTERN_KINDS))
            ),
        )
        for month in sorted(latest.metrics["months"]):
            store.upsert(latest.rows.filter(col("month") == month), sources=None)

    rejected_df = patterns.resolve_pattern_settings(landing.runs).filter(
        "refused_key IS NOT NULL"
    )
    failed_df = requests_df.filter("outcome != 'ok'").select(
        *patterns.REQUEST_KEY, "response_id", "outcome"
    )
    run_concurrently(
        spark,
        upsert_by_month,
        lambda: output.report(
            "refused_overrides", rejected_df.select("run_id", "kind", "refused_key")
        ),
        lambda: output.report("failed_requests", failed_df),
    )
    return _compute_pattern_states(requests_df, store.manifest(PATTERN_KINDS))


def _compute_pattern_states(
    requests_df: DataFrame, manifest_df: DataFrame
) -> DataFrame:
    outcomes_df = requests_df.select(*ARTIFACT_KEY, "params", "outcome", *_RUN_ORDER)
    settings_df = newest(
        outcomes_df,
        [*ARTIFACT_KEY, "params"],
        _RUN_ORDER,
        expr("bool_or(outcome = 'ok') AS delivered"),
    )
    latest_df = newest(
        settings_df, ARTIFACT_KEY, _RUN_ORDER, count_if("delivered").alias("n_settings")
    )
    state_expr = "IF(sha256 IS NULL, 'missing', IF(params = wanted_params, 'current', 'stale')) AS state"
    return (
        latest_df.selectExpr(*ARTIFACT_KEY, "n_settings", "params AS wanted_params")
        .join(manifest_df, ARTIFACT_KEY, "left")
        .selectExpr(
            *ARTIFACT_KEY,
            "run_id",
            "params",
            "sha256",
            "n_settings",
            "wanted_params",
            state_expr,
        )
    )
