"""Tests for content-addressed storage, reruns with changed parameters and folder imports. All payloads are synthetic."""

from __future__ import annotations

import hashlib
import os
import re
from pathlib import Path

from crystalyard.plans import artifacts, harvests, reruns
from crystalyard.sources import artifact_store
from crystalyard.sources.artifact_store import PayloadStore
from crystalyard.sources.versions import KeyedTable
from crystalyard.sources.workspace import Workspace
from tests.compare import rows, count_shuffled_rows, get_shuffled_columns
from tests.stops import crash_after
from tests.tables import at, download, write_input_tables, run, search

WIDTH_EXPR = "regexp_extract(params, 'width=([0-9]+)')"


def list_parquet_files(*path_parts: str) -> set[Path]:
    return set(Path(*path_parts).rglob("*.parquet"))


def test_payloads_are_deduplicated_and_not_shuffled_on_read(
    spark, tmp_path, workspace, as_if_large
):
    error_pages = [
        download(str(entry_id), body="<html>sorry</html>") for entry_id in range(30)
    ]
    later_downloads = [
        download("0", body="real", received_at=at(days=1)),
        download("30", body="<html>sorry</html>"),
    ]
    for name, downloads in [("first", error_pages * 2), ("later", later_downloads)]:
        manifest_df = artifacts.cif_ingest(
            spark,
            write_input_tables(tmp_path / name, downloads=downloads),
            workspace=workspace,
        )

    store = Workspace(spark, workspace).artifacts()
    assert rows(store.payloads.load().select("payload")) == [
        (b"<html>sorry</html>",),
        (b"real",),
    ]
    assert rows(manifest_df.groupBy("n_bytes").count()) == [(4, 1), (18, 30)]
    lengths_df = store.derive(
        ["cif"],
        lambda payloads_df: payloads_df.selectExpr("content_key", "length(text)"),
    )
    assert len(store.table.versions.current()) == 2
    for df in (manifest_df, lengths_df, store.index()):
        assert "id" in get_shuffled_columns(df) and not {
            "payload",
            "text",
        } & get_shuffled_columns(df)


def test_entry_is_committed_only_after_its_payload_is_written(spark, inbox, workspace):
    input_dir = write_input_tables(inbox, downloads=[download("1", "xy")])
    store = Workspace(spark, workspace).artifacts()
    with crash_after(PayloadStore, "add"):
        artifacts.xy_ingest(spark, input_dir, workspace=workspace)
    assert rows(store.index()) == []
    artifacts.xy_ingest(spark, input_dir, workspace=workspace)
    assert (
        rows(store.read("xy").select("id", "text")) == [("1", "xy 1\n")]
        and store.payloads.load().count() == 1
    )


def test_trial_with_changed_overrides_updates_only_manifest(spark, inbox, workspace):
    def run_trial_and_get_widths(width: int) -> list[tuple]:
        options = {
            "ids": ["1"],
            "kinds": ["image"],
            "image_overrides": f'{{"width": {width}}}',
        }
        saved_df = harvests.trial_harvest(
            spark, input_dir, workspace=workspace, **options
        )
        return rows(
            saved_df.selectExpr("image_params AS params").selectExpr(WIDTH_EXPR)
        )

    input_dir = write_input_tables(inbox, downloads=[download("1", "image")])
    assert run_trial_and_get_widths(640) == [("640",)]
    payload_files = list_parquet_files(
        workspace, harvests.TEST_MODE_FOLDER, "artifacts", "payloads"
    )
    assert run_trial_and_get_widths(999) == [("999",)]
    assert (
        list_parquet_files(
            workspace, harvests.TEST_MODE_FOLDER, "artifacts", "payloads"
        )
        == payload_files
        != set()
    )


def test_params_are_backfilled_on_stored_patterns_and_cleared_when_payload_changes(
    spark, inbox, workspace
):
    input_dir = write_input_tables(
        inbox,
        searches=[search("1 2")],
        downloads=[download("1", "image"), download("2", "image")],
    )
    store = Workspace(spark, workspace).artifacts()
    artifacts.image_ingest(spark, input_dir, workspace=workspace)
    harvests.full_harvest(
        spark, input_dir, image_overrides='{"width": 640}', workspace=workspace
    )
    assert rows(store.index().selectExpr("id", WIDTH_EXPR)) == [
        ("1", "640"),
        ("2", "640"),
    ]

    next_day = {"received_at": at(days=1)}
    write_input_tables(
        inbox,
        downloads=[
            download("1", "image", **next_day),
            download("2", "image", content=b"other", **next_day),
        ],
    )
    artifacts.image_ingest(spark, input_dir, workspace=workspace)
    assert rows(store.index().selectExpr("id", WIDTH_EXPR)) == [
        ("1", "640"),
        ("2", None),
    ]


def test_reruns_upsert_patterns_in_run_start_order(spark, inbox, workspace):
    def make_trial_run(run_id: int, day: int, overrides: str, *ids: str) -> dict:
        options = {
            "test_mode": True,
            "test_ids": ids,
            "want_image": True,
            "image_overrides": overrides,
        }
        return run(run_id, started_at=at(days=day), **options)

    runs = [
        make_trial_run(9, 0, '{"width": 1}', "1", "2", "3", "4"),
        make_trial_run(2, 40, '{"width": 2}', "1", "2", "3"),
    ]
    responses = [
        download(entry_id, "image", run_id=9, received_at=at(days=50))
        for entry_id in "123"
    ]
    responses += [
        download("1", "image", run_id=2),
        download("2", "image", run_id=2, content=b"new"),
    ]
    responses += [download("3", "image", run_id=2, status=500)]
    input_dir = write_input_tables(
        inbox,
        runs=[*runs, make_trial_run(3, 41, '{"zoom": 2}', "1")],
        downloads=responses * 2,
    )
    with crash_after(KeyedTable, "upsert"):
        reruns.pattern_reruns(spark, input_dir, workspace=workspace)
    states_df = reruns.pattern_reruns(spark, input_dir, workspace=workspace)
    assert rows(
        states_df.selectExpr("id", "run_id", WIDTH_EXPR, "n_settings", "state")
    ) == [
        ("1", 2, "2", 2, "current"),
        ("2", 2, "2", 2, "current"),
        ("3", 9, "1", 1, "stale"),
        ("4", None, None, 0, "missing"),
    ]
    output = Workspace(spark, workspace)
    written_files = list_parquet_files(workspace, "artifacts")
    assert (
        dict(rows(output.artifacts().read("image").select("id", "payload")))["2"]
        == b"new"
    )
    failed_df = output.snapshots("reports/failed_requests").load(
        "id string, outcome string"
    )
    assert rows(failed_df) == [("3", "http_error"), ("4", "no_response")]
    assert rows(
        output.snapshots("reports/refused_overrides").load("refused_key string")
    ) == [("zoom",)]

    assert rows(reruns.pattern_reruns(spark, input_dir, workspace=workspace)) == rows(
        states_df
    )
    assert (
        list_parquet_files(workspace, "artifacts") == written_files
        and not output.ledger().exists()
    )


def test_incremental_import_reads_only_new_and_changed_files(
    spark, inbox, tmp_path, workspace, monkeypatch
):
    def import_and_get_read_paths(**contents: bytes) -> list[str]:
        for name, content in contents.items():
            Path(source_dir, "cifs", f"{name[1:]}.cif").write_bytes(content)
        read_paths.clear()
        artifacts.import_artifact_folder(spark, str(source_dir), workspace=workspace)
        return read_paths

    def spy_with_payloads(listing_df, folder):
        read_paths.extend(path for (path,) in rows(listing_df.select("path")))
        return original_with_payloads(listing_df, folder)

    source_dir = tmp_path / "saved"
    read_paths = []
    original_with_payloads = artifacts.with_payloads
    (source_dir / "cifs").mkdir(parents=True)
    monkeypatch.setattr(artifacts, "with_payloads", spy_with_payloads)
    artifacts.cif_ingest(
        spark,
        write_input_tables(inbox, downloads=[download("4", body="landed")]),
        workspace=workspace,
    )
    assert import_and_get_read_paths(n1=b"a\xff", n2=b"half", n3=b"", n4=b"d") == [
        "cifs/1.cif",
        "cifs/2.cif",
        "cifs/4.cif",
    ]
    assert import_and_get_read_paths() == []
    assert import_and_get_read_paths(n2=b"half and half", n3=b"c", n5=b"c") == [
        "cifs/2.cif",
        "cifs/3.cif",
        "cifs/5.cif",
    ]

    store = Workspace(spark, workspace).artifacts()
    texts = dict(rows(store.read("cif").select("id", "text")))
    assert texts == {
        "1": "a\N{REPLACEMENT CHARACTER}",
        "2": "half and half",
        "3": "c",
        "4": "landed",
        "5": "c",
    }
    assert rows(store.manifest().select("id", "sha256"))[0] == (
        "1",
        hashlib.sha256(b"a\xff").hexdigest(),
    )


def test_large_import_shuffles_only_duplicate_payloads(
    spark, inbox, tmp_path, workspace, configure, monkeypatch
):
    def spy_write(payloads_df, folder):
        shuffled_row_counts.append(count_shuffled_rows(payloads_df))
        original_write(payloads_df, folder)

    texts = {
        str(entry_id): f"cif {entry_id}" if entry_id % 100 else "error page"
        for entry_id in range(500)
    } | {"2": "landed"}
    (tmp_path / "cifs").mkdir()
    for entry_id, text in texts.items():
        (tmp_path / "cifs" / f"{entry_id}.cif").write_text(text)
    artifacts.cif_ingest(
        spark,
        write_input_tables(inbox, downloads=[download("1", body="landed")]),
        workspace=workspace,
    )
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "1k",
        }
    )
    shuffled_row_counts = []
    original_write = artifact_store._write
    monkeypatch.setattr(artifact_store, "_write", spy_write)
    artifacts.import_artifact_folder(spark, str(tmp_path), workspace=workspace)

    store = Workspace(spark, workspace).artifacts()
    expected = texts | {"1": "landed"}
    assert rows(store.read("cif").select("id", "text")) == sorted(expected.items())
    assert rows(store.payloads.load().selectExpr("string(payload)")) == sorted(
        set(zip(expected.values()))
    )
    assert len(shuffled_row_counts) == 1 and shuffled_row_counts[0] < 20


def make_image_runs(*run_ids: int) -> list[dict]:
    return [
        run(run_id, test_mode=True, test_ids=["7"], want_image=True)
        for run_id in run_ids
    ]


def test_pattern_payload_is_deduplicated_across_runs_and_not_shuffled(
    spark, inbox, workspace, as_if_large
):
    downloads = [download("7", "image", run_id=run_id) for run_id in range(20)]
    input_dir = write_input_tables(
        inbox, runs=make_image_runs(*range(21)), downloads=downloads * 2
    )
    output = Workspace(spark, workspace)
    exported_df = artifacts.export_patterns(spark, input_dir, workspace=workspace)
    assert not {"payload", "content", "body"} & get_shuffled_columns(exported_df)

    written_files = list_parquet_files(
        workspace, "pattern_requests"
    ) | list_parquet_files(workspace, "artifacts", "payloads")
    assert rows(
        artifacts.export_patterns(spark, input_dir, workspace=workspace)
    ) == rows(exported_df)
    artifacts.image_ingest(spark, input_dir, workspace=workspace)
    assert (
        list_parquet_files(workspace, "pattern_requests")
        | list_parquet_files(workspace, "artifacts", "payloads")
        == written_files
    )
    assert output.artifacts().payloads.load().count() == 1
    expected = [
        *((run_id, downloads[0]["content"]) for run_id in range(20)),
        (20, None),
    ]
    assert rows(output.patterns().read().select("run_id", "payload")) == expected


def test_request_is_committed_only_after_its_payload_and_latest_response_wins(
    spark, inbox, workspace
):
    input_dir = write_input_tables(
        inbox,
        runs=make_image_runs(1),
        downloads=[download("7", "image", content=b"first")],
    )
    archive = Workspace(spark, workspace).patterns()
    with crash_after(PayloadStore, "add"):
        artifacts.export_patterns(spark, input_dir, workspace=workspace)
    assert rows(archive.read()) == []
    for later_downloads in (
        [],
        [download("7", "image", content=b"later", received_at=at(days=1))],
    ):
        artifacts.export_patterns(
            spark,
            write_input_tables(inbox, downloads=later_downloads),
            workspace=workspace,
        )
        assert rows(archive.read().select("payload")) == [
            (b"later" if later_downloads else b"first",)
        ]
