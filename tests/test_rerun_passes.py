"""Tests for how many times a pattern request replay computes its worklist and merges the manifest. All payloads are synthetic."""

from __future__ import annotations

import hashlib

import pytest

from crystalyard.operators import patterns, skew
from crystalyard.plans import artifacts, reruns
from crystalyard.sources import artifact_store
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.workspace import Workspace
from tests.compare import physical_plan, rows, get_shuffled_columns, with_row_counter
from tests.tables import (
    LARGE_DATA_CONFIG,
    at,
    download,
    write_input_tables,
    run,
    search,
)


def test_worklist_is_computed_once_when_runs_cannot_be_broadcast(
    spark, inbox, as_if_large
):
    runs_df = LandingZone(
        spark, write_input_tables(inbox, runs=[run(1, want_image=True), run(2)])
    ).runs
    worklist_rows = [(1, "7"), (1, None), (2, "7"), (None, "7")]
    n_computed = spark.sparkContext.accumulator(0)
    worklist_df = with_row_counter(
        spark.createDataFrame(worklist_rows, "run_id bigint, id string"), n_computed
    )
    requests_df = patterns.pattern_requests(
        worklist_df, patterns.resolve_pattern_settings(runs_df), save_work=True
    )
    assert rows(requests_df.select(patterns.REQUEST_KEY)) == [(1, "7", "image")]
    assert n_computed.value == len(worklist_rows)


def test_artifact_store_scans_changes_and_merges_versions_once(
    spark, tmp_path, workspace, as_if_large, monkeypatch
):
    def spy_frequent_values(keys, *args):
        sketch_shuffle_columns.update(get_shuffled_columns(keys))
        return original_frequent_values(keys, *args)

    def spy_counted(changes, **kwargs):
        scan_counts.append(physical_plan(changes).count("Scan ExistingRDD"))
        return skew.counted(changes, **kwargs)

    sketch_shuffle_columns = set()
    scan_counts = []
    original_frequent_values = skew.frequent_values
    monkeypatch.setattr(skew, "frequent_values", spy_frequent_values)
    monkeypatch.setattr(artifact_store, "counted", spy_counted)
    later_downloads = [download("1", "xy", body="longer", received_at=at(days=1))]
    for name, downloads in [
        ("first", [download("1", "xy"), download("1", "image")]),
        ("later", later_downloads),
    ]:
        manifest_df = artifacts.artifact_store(
            spark,
            write_input_tables(tmp_path / name, downloads=downloads),
            workspace=workspace,
        )
    assert rows(manifest_df.select("kind", "n_bytes")) == [("image", 3), ("xy", 6)]
    assert (sketch_shuffle_columns, max(scan_counts)) == (set(), 1)


def test_salts_hot_keys_detected_in_upstream_scan(spark, as_if_large):
    source_df = spark.range(400).selectExpr("id", "IF(id % 5 = 0, 0, id) AS key")
    filtered_df = source_df.filter("id % 2 = 0")
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS value")
    joined_df = skew.salted_lookup(
        filtered_df, lookup_df, ["key"], min_rows=10, drawn_from=source_df
    )
    assert "_salt" in get_shuffled_columns(joined_df)
    assert rows(joined_df) == rows(skew.lookup(filtered_df, lookup_df, ["key"]))


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONFIG], ids=["broadcast", "shuffled"]
)
def test_reruns_handle_null_duplicate_and_unmatched_rows(
    spark, inbox, workspace, configure, settings
):
    configure(settings)
    test_mode_run = run(
        2,
        started_at=at(days=40),
        test_mode=True,
        test_ids=["1", "1", None, "", "x"],
        want_xy=True,
    )
    responses = [
        download("1", "xy", body=None),
        download("1", "xy", run_id=2, status=None),
        download(None, "xy"),
    ]
    input_dir = write_input_tables(
        inbox,
        ledger=["3", ""],
        runs=[run(1, want_xy=True, xy_overrides='{"xmax": 70}'), test_mode_run],
        searches=[
            search("1 1 2 3"),
            search(body=None),
            search("4", run_id=9),
            search("4", run_id=None),
        ]
        * 2,
        downloads=[*responses, download("4", "xy", run_id=9)] * 2,
    )
    states_df = reruns.pattern_reruns(spark, input_dir, workspace=workspace)
    assert rows(states_df.select("id", "run_id", "sha256", "n_settings", "state")) == [
        ("1", 1, hashlib.sha256(b"").hexdigest(), 1, "stale"),
        ("2", None, None, 0, "missing"),
    ]
    failure_report = Workspace(spark, workspace).snapshots("reports/failed_requests")
    assert rows(failure_report.load("run_id bigint, outcome string")) == [
        (1, "no_response"),
        (2, "network_error"),
    ]
