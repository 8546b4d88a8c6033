"""End-to-end tests for harvests and for incremental jobs that share a workspace."""

from __future__ import annotations

from pathlib import Path

import pytest

from crystalyard.functions.tsv import CELL_VOLUME, STRUCTURED_FORMULA
from crystalyard.plans import artifacts, datasets, harvests, refresh, worklists
from crystalyard.plans.harvests import Command
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.workspace import Workspace
from tests.compare import read_csv_folder, rows
from tests.tables import chunk, download, entry, write_input_tables, run, search

RESPONSE_WITH_VOLUMES = "StructuredFormula\tCellVolume\nFe O\t80.5\nFe S\t\n"


def test_full_harvest_reports_failures_and_rerun_processes_only_pending_ids(
    spark, inbox, workspace
):
    input_dir = write_input_tables(
        inbox,
        ledger=["3"],
        searches=[search("1 2 3"), search(status=500)],
        chunks=[chunk({"1": "?", "2": "Fe O"}), chunk({"2": "Cu"}, ids=["2", "1"])],
        downloads=[
            download("1"),
            download("1", "image"),
            download("2", status=None),
            download("3"),
        ],
    )
    row_without_cif = ("2", 1, None, None, None, False, 1, "FeO")
    assert rows(harvests.full_harvest(spark, input_dir, workspace=workspace)) == [
        ("1", 1, "cifs/1.cif", "images/1_powder_pattern.jpg", None, True, 0, None),
        row_without_cif,
    ]
    report_df = (
        Workspace(spark, workspace)
        .snapshots("reports/unused_responses")
        .load("kind string, problem string")
    )
    assert rows(report_df) == [
        ("cif", "network_error"),
        ("properties", "too_few_rows"),
        ("search", "http_error"),
    ]
    assert rows(harvests.full_harvest(spark, input_dir, workspace=workspace)) == [
        row_without_cif
    ]


def test_harvest_scans_each_response_table_once_without_eager_emptiness_checks(
    spark, inbox, monkeypatch
):
    tables = {
        "searches": [search("1 2")],
        "chunks": [chunk({"1": "Fe"})],
        "downloads": [download("1")],
    }
    input_dir = write_input_tables(inbox, entries=[entry("1")], **tables)
    original_table = LandingZone.table
    table_names = [
        "search_responses",
        "property_responses",
        "artifact_responses",
        "crystal_entries",
    ]
    row_counters = {name: spark.sparkContext.accumulator(0) for name in table_names}

    def read_instrumented_table(landing_zone: LandingZone, name: str):
        def count_rows(batches):
            for batch in batches:
                row_counters[name].add(len(batch))
                yield batch

        df = original_table(landing_zone, name)
        return df.mapInArrow(count_rows, df.schema) if name in table_names else df

    monkeypatch.setattr(LandingZone, "table", read_instrumented_table)
    for action in ("isEmpty", "count", "first"):
        monkeypatch.setattr(type(spark.range(1)), action, None)
    assert len(rows(harvests.full_harvest(spark, input_dir))) == 2
    assert len(rows(datasets.build_dataset(spark, input_dir))) == 1
    assert [counter.value for counter in row_counters.values()] == [1, 1, 1, 1]
    assert rows(
        harvests.harvest_campaign(spark, input_dir).select("command_no", "id")
    ) == [(1, "1"), (1, "2"), (2, "2")]
    assert [counter.value for counter in row_counters.values()] == [2, 2, 2, 1]


def test_harvest_filters_by_search_and_artifact_kind(spark, inbox, workspace):
    input_dir = write_input_tables(
        inbox,
        searches=[search("1"), search("2", anion="S-2")],
        chunks=[chunk({"1": "Fe O", "2": "Fe S"})],
        downloads=[
            download(entry_id, kind) for entry_id in "12" for kind in ("cif", "xy")
        ],
    )
    manifest_df = harvests.full_harvest(
        spark,
        input_dir,
        anions=["S-2"],
        element_counts=[3],
        kinds=["cif"],
        workspace=workspace,
    )
    assert rows(manifest_df) == [("2", 1, "cifs/2.cif", None, None, True, 1, "FeS")]
    assert read_csv_folder(Path(workspace, "S-2_elements_3"))[1] == [
        ["2", "902", "Fe S", "FeS"]
    ]
    with pytest.raises(ValueError, match="element counts"):
        harvests.full_harvest(spark, input_dir, anions=["S-2"])


def test_worklists_exclude_recorded_downloads(spark, inbox, workspace):
    input_dir = write_input_tables(
        inbox,
        entries=[entry("1"), entry("2")],
        searches=[search("1 2")],
        chunks=[chunk({"1": "Fe", "2": "Cu"})],
        downloads=[download("1"), download("2", status=500)],
    )
    assert rows(worklists.id_batches(spark, input_dir, workspace=workspace)) == [
        ("1", 1, 1),
        ("2", 1, 2),
    ]
    artifacts.collect_structures(spark, input_dir, workspace=workspace)

    assert rows(worklists.id_batches(spark, input_dir, workspace=workspace)) == [
        ("2", 1, 1)
    ]
    assert rows(worklists.property_chunks(spark, input_dir, workspace=workspace)) == [
        (1, 1, "2")
    ]
    for job in (
        datasets.build_dataset_from_responses,
        datasets.custom_property_dataset,
        refresh.refresh_dataset,
    ):
        assert rows(job(spark, input_dir, workspace=workspace).select("id")) == [("2",)]
    assert rows(
        datasets.build_dataset(spark, input_dir, base_folder=workspace).select("id")
    ) == [("2",)]
    assert rows(worklists.pending_ids(spark, input_dir)) == [("1",), ("2",)]


def test_harvest_leaves_stored_artifacts_from_other_searches_pending(
    spark, inbox, workspace
):
    input_dir = write_input_tables(
        inbox,
        searches=[search("1"), search("2", anion="S-2")],
        chunks=[chunk({"1": "Fe O", "2": "Fe S"})],
        downloads=[download("1"), download("2")],
    )
    artifacts.artifact_store(spark, input_dir, workspace=workspace)
    for anion, expected in [("S-2", ("2", True, "FeS")), ("O-2", ("1", True, "FeO"))]:
        manifest_df = harvests.full_harvest(
            spark, input_dir, anions=[anion], element_counts=[3], workspace=workspace
        )
        assert rows(manifest_df.select("id", "in_ledger", "reduced_formula")) == [
            expected
        ]


def test_harvest_accepts_custom_properties_and_pattern_overrides(
    spark, inbox, workspace
):
    input_dir = write_input_tables(
        inbox,
        searches=[search("1")],
        chunks=[chunk({}, ids=["1", "2"], body=RESPONSE_WITH_VOLUMES)],
        downloads=[download("1", kind) for kind in ("cif", "image", "xy")],
    )
    overrides = {
        "image_overrides": '{"zoom": 2}',
        "xy_overrides": '{"lambda_val": 0.71, "zoom": 2}',
    }
    harvests.full_harvest(
        spark, input_dir, wanted=[CELL_VOLUME], workspace=workspace, **overrides
    )

    output = Workspace(spark, workspace)
    assert read_csv_folder(workspace) == (
        ["id", "CellVolume", "reduced_formula"],
        [["1", "80.5", ""]],
    )
    params_by_kind = dict(rows(output.artifacts().index().select("kind", "params")))
    assert (
        params_by_kind.keys() == {"cif", "xy"}
        and params_by_kind["cif"] is None
        and "&lambda=0.71&" in params_by_kind["xy"]
    )
    rejected_df = output.snapshots("reports/refused_overrides").load(
        "kind string, refused_key string"
    )
    assert rows(rejected_df) == [("image", "zoom")]


def test_campaign_shares_ledger_and_writes_one_directory_per_command(
    spark, inbox, workspace
):
    input_dir = write_input_tables(
        inbox,
        searches=[search("1 2"), search("1 2", anion="S-2")],
        chunks=[chunk({}, ids=["1", "2"], body=RESPONSE_WITH_VOLUMES)],
        downloads=[download("2"), download("1", status=403), download("1", "xy")],
    )
    commands = [
        Command(["O-2"], [3], xy_overrides='{"xmax": 70}'),
        Command(
            ["S-2"],
            [3],
            wanted=[STRUCTURED_FORMULA, CELL_VOLUME],
            xy_overrides='{"xmax": 80}',
        ),
    ]
    manifest_df = harvests.harvest_campaign(
        spark, input_dir, commands=commands, base_folder="b", workspace=workspace
    )
    xmax_expr = "regexp_extract(params, 'xmax=([0-9]+)')"
    assert rows(
        manifest_df.selectExpr(
            "command_no", "id", "cif_path", "pattern_path", xmax_expr, "cell_volume"
        )
    ) == [
        (1, "1", None, "b/O-2_elements_3/xy_exports/1_xy_export.csv", "70", None),
        (1, "2", "b/O-2_elements_3/cifs/2.cif", None, None, None),
        (2, "1", None, "b/S-2_elements_3/xy_exports/1_xy_export.csv", "80", 80.5),
    ]
    output = Workspace(spark, workspace)
    assert (
        rows(output.ledger().lines())
        == rows(output.artifacts().read("cif", "xy").select("id"))
        == [("2",)]
    )
    assert rows(output.dataset().rows().select("id", "reduced_formula")) == [
        ("1", "FeO"),
        ("2", "FeS"),
    ]
    assert [
        len(read_csv_folder(command_dir)[1])
        for command_dir in sorted(Path(workspace, "b").iterdir())
    ] == [2, 1]


def test_trial_harvest_writes_rows_and_patterns_only_for_requested_ids(
    spark, inbox, workspace
):
    input_dir = write_input_tables(
        inbox,
        ledger=["1"],
        chunks=[chunk({"1": "Fe", "2": "?", "3": "Cu"})],
        downloads=[
            download(entry_id, kind)
            for entry_id in ("1", "2", "3", "x")
            for kind in ("cif", "image")
        ]
        + [download(entry_id, "xy", status=500) for entry_id in "13"],
    )
    manifest_df = harvests.trial_harvest(
        spark, input_dir, ids=["1", "1", "2", "x"], workspace=workspace
    )
    assert rows(
        manifest_df.selectExpr(
            "id", "dataset_rows", "image_path", "left(image_params, 10)", "xy_path"
        )
    ) == [
        ("1", 2, "images/1_powder_pattern.jpg", "color=true", None),
        ("2", 0, "images/2_powder_pattern.jpg", "color=true", None),
        ("x", 0, None, None, None),
    ]
    output = Workspace(spark, workspace).within(harvests.TEST_MODE_FOLDER)
    artifacts_df = output.artifacts().read("cif", "image", "xy")
    assert rows(artifacts_df.select("id", "payload")) == [
        ("1", b"\xff\xd81"),
        ("2", b"\xff\xd82"),
    ]
    report_df = output.snapshots("reports/unused_responses").load(
        "kind string, problem string"
    )
    assert rows(report_df) == [("xy", "http_error")]
    assert read_csv_folder(workspace)[1] == [["1", "901", "Fe", "Fe"]] * 2
    assert [path.name for path in Path(workspace).iterdir()] == [
        harvests.TEST_MODE_FOLDER
    ]


def test_trial_harvest_falls_back_to_ledger_and_writes_nothing_without_ids(
    spark, inbox, workspace
):
    assert (
        rows(
            harvests.trial_harvest(
                spark, write_input_tables(inbox), workspace=workspace
            )
        )
        == []
    )
    assert not Path(workspace).exists()
    sampled_df = harvests.trial_harvest(
        spark, write_input_tables(inbox, ledger=["5", "note"]), kinds=[]
    )
    assert rows(sampled_df) == [("5", 1, None, None, None, None, None)]


def test_patterns_accumulate_and_persist_after_later_failure(
    spark, tmp_path, workspace
):
    def run_export(name: str, runs: list[dict], downloads: list[dict]) -> list[tuple]:
        input_dir = write_input_tables(tmp_path / name, runs=runs, downloads=downloads)
        return rows(
            artifacts.export_patterns(spark, input_dir, workspace=workspace).select(
                "run_id", "outcome"
            )
        )

    def make_trial_run(run_id: int, overrides: str) -> dict:
        return run(
            run_id,
            test_mode=True,
            test_ids=["7"],
            want_image=True,
            image_overrides=overrides,
        )

    first_run = make_trial_run(1, '{"width": 10}')
    second_run = make_trial_run(2, '{"width": 20}')
    rejected_run = make_trial_run(3, '{"depth": 1}')
    assert run_export("first", [first_run], [download("7", "image")]) == [(1, "ok")]
    assert run_export("again", [first_run], []) == [(1, "ok")]
    assert run_export(
        "second",
        [second_run, rejected_run],
        [download("7", "image", run_id=2, status=500)],
    ) == [(2, "http_error")]

    output = Workspace(spark, workspace)
    patterns_df = output.patterns().read()
    assert rows(
        patterns_df.selectExpr(
            "run_id", "regexp_extract(params, 'width=([0-9]+)')", "payload"
        )
    ) == [
        (1, "10", b"\xff\xd87"),
        (2, "20", None),
    ]
    report_df = output.snapshots("reports/refused_overrides").load(
        "run_id bigint, refused_key string"
    )
    assert rows(report_df) == [(3, "depth")]
