"""Powder pattern parameters, requests and responses for each run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, create_map, explode, expr, lit, when

from crystalyard.functions.ids import is_entry_id
from crystalyard.functions.outcomes import artifact_outcome, is_http_ok
from crystalyard.functions.paths import artifact_path, run_folder
from crystalyard.functions.pattern_settings import (
    parse_overrides,
    refused_key,
    resolve_settings,
)
from crystalyard.functions.payloads import payload
from crystalyard.functions.sql_text import evaluate_once
from crystalyard.operators.artifacts import select_final_attempts, hash_payloads
from crystalyard.operators.skew import size_aware_lookup

PATTERN_KINDS = ("image", "xy")
REQUEST_KEY = ["run_id", "id", "kind"]

_PARAMS_SQL = "array_join(transform(settings, item -> item.param || '=' || item.setting), '&') AS params"


def resolve_pattern_settings(runs: DataFrame) -> DataFrame:
    """Return one row per run and requested ``kind``, with its ``folder`` and resolved ``settings``.

    ``refused_key`` is an override key that the kind does not support; rows that have one produce no requests.
    """
    unpivot_sql = "stack(2, 'image', want_image, image_overrides, 'xy', want_xy, xy_overrides) AS (kind, wanted, text)"
    requested_kinds = runs.select(
        "run_id", run_folder().alias("folder"), expr(unpivot_sql)
    ).filter("wanted")
    return _resolve_overrides(requested_kinds).select(
        "run_id", "kind", "folder", "settings", "refused_key"
    )


def resolve_single_run_params(
    spark: SparkSession, overrides: Mapping[str, str]
) -> DataFrame:
    """Resolve the JSON overrides of each ``kind`` into its encoded ``params`` and ``refused_key``, if any."""
    overrides_map = create_map(
        *(lit(part) for pair in overrides.items() for part in pair)
    )
    raw_overrides = spark.range(1, numPartitions=1).select(
        explode(overrides_map).alias("kind", "text")
    )
    return _resolve_overrides(raw_overrides).selectExpr(
        "kind", _PARAMS_SQL, "refused_key"
    )


def explode_pattern_params(settings: DataFrame) -> DataFrame:
    """Return one row per parameter, or a single ``error`` parameter for settings with a ``refused_key``."""
    error_sql = "array(named_struct('param', 'error', 'setting', refused_key))"
    return settings.selectExpr(
        "run_id", "kind", f"inline(IF(refused_key IS NULL, settings, {error_sql}))"
    )


def pattern_requests(
    work_items: DataFrame, settings: DataFrame, save_work: bool = False
) -> DataFrame:
    """Build one request per distinct ``run_id`` and well-formed ``id`` in ``work_items`` and kind with valid settings.

    If the settings are too large to broadcast, ``work_items`` is read twice; set ``save_work`` to compute it only once.
    """
    valid_settings = settings.filter("refused_key IS NULL").selectExpr(
        "run_id", "kind", "folder", _PARAMS_SQL
    )
    return size_aware_lookup(
        work_items.filter(is_entry_id("id")),
        valid_settings,
        ["run_id"],
        "inner",
        costly_rows=save_work,
    ).select(
        *REQUEST_KEY, "params", concat_ws("/", "folder", artifact_path()).alias("path")
    )


def join_request_outcomes(requests: DataFrame, downloads: DataFrame) -> DataFrame:
    """Join each request to the ``outcome`` of its final attempt, with ``n_bytes`` and ``sha256`` if it succeeded.

    Payloads are hashed as they are read, so they are never shuffled.
    """
    attempts = (
        downloads.filter("kind IN ('image', 'xy')")
        .withColumns(
            {"outcome": artifact_outcome(), "payload": when(is_http_ok(), payload())}
        )
        .drop("status", "body", "content")
    )
    final_attempts = select_final_attempts(hash_payloads(attempts), REQUEST_KEY)
    return requests.join(final_attempts, REQUEST_KEY, "left").fillna(
        {"outcome": "no_response"}
    )


def _resolve_overrides(raw_overrides: DataFrame) -> DataFrame:
    return raw_overrides.withColumn(
        "overrides", evaluate_once(parse_overrides("text"))
    ).withColumns(
        {
            "settings": resolve_settings("kind", "overrides"),
            "refused_key": refused_key("kind", "overrides"),
        }
    )
